"""Reconcile listings across postcodes into one record per surgery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from surgery_atlas.operators.skew import skew_join

LISTED_FIELDS = ("name", "nhs_url", "address", "phone_number")
REGISTER_FIELDS = (*LISTED_FIELDS, "website")


def recover_ids(listings: DataFrame) -> DataFrame:
    """Backfill null ids where the listing's ``nhs_url`` maps to exactly one known id.

    Backfilled rows are flagged with ``is_recovered``. Rows still missing an id are dropped.
    """
    with_id = listings.filter(isnotnull("id"))
    unique_id = when(F.min("id") == F.max("id"), F.min("id")).alias("id")
    url_ids = with_id.groupBy("nhs_url").agg(unique_id).dropna()
    recovered = skew_join(
        listings.filter(isnull("id")).drop("id"), url_ids, ["nhs_url"], "inner"
    )
    return with_id.withColumn("is_recovered", lit(False)).unionByName(
        recovered.withColumn("is_recovered", lit(True))
    )


def build_surgery_register(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Select the most frequent value of each field per listed surgery and report conflicts.

    Nulls and empty strings are ignored. Ties are broken by ascending value.
    """
    listings = recover_ids(listings)
    unpivoted = listings.unpivot("id", list(LISTED_FIELDS), "field", "value").union(
        details.unpivot("id", "website", "field", "value")
    )
    value_counts = (
        unpivoted.filter(col("value") != "").groupBy("id", "field", "value").count()
    )

    def field_mode(field: str) -> Column:
        sort_key = when(col("field") == field, struct(-col("count"), "value"))
        return min_by("value", sort_key).alias(field)

    conflicts = (
        when(count_if(col("field") == name) > 1, name) for name in REGISTER_FIELDS
    )
    reconciled = value_counts.groupBy("id").agg(
        *map(field_mode, REGISTER_FIELDS),
        concat_ws(",", *conflicts).alias("conflicting_fields"),
    )
    listing_stats = listings.groupBy("id").agg(
        count_distinct("postcode").alias("num_postcodes"),
        count_if("is_recovered").alias("num_recovered"),
    )
    return reconciled.join(listing_stats, "id", "right").fillna(
        {"conflicting_fields": ""}
    )
