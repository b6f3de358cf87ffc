"""Postcode lookup requests. Input may contain duplicates and raw user-entered postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from surgery_atlas.functions.pages import normalize_postcode


def normalize_postcodes(requests: DataFrame) -> DataFrame:
    """Remove spaces from the ``postcode`` column."""
    return requests.withColumn("postcode", normalize_postcode())


def filter_nonempty_postcodes(requests: DataFrame) -> DataFrame:
    """Normalize postcodes and drop rows where the postcode is null or empty."""
    return normalize_postcodes(requests).filter(col("postcode") != "")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Normalize postcodes and deduplicate requests."""
    return (
        normalize_postcodes(requests)
        .select("request_id", "postcode", "requested_at")
        .distinct()
    )


def requested_postcodes(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty postcodes from any table with a ``postcode`` column."""
    return filter_nonempty_postcodes(requests).select("postcode").distinct()


def postcode_demand(requests: DataFrame) -> DataFrame:
    """Return the distinct request count and latest request time for each postcode."""
    return (
        filter_nonempty_postcodes(requests)
        .groupBy("postcode")
        .agg(
            count_distinct("request_id").alias("num_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
