"""Streaming queries for running review metrics per surgery and for deduplicated new reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from surgery_atlas.functions.text import fingerprint
from surgery_atlas.operators.extraction import parse_review_pages, review_values
from surgery_atlas.operators.summary import fill_missing_metrics, metric_aggregates
from surgery_atlas.schemas import REVIEW_KEY_FIELDS
from surgery_atlas.sources.versions import append_version, read_appended
from surgery_atlas.streaming.deduplication import deduplicate_stream
from surgery_atlas.streaming.sinks import (
    read_upserted,
    start,
    upsert_into,
    fan_out_batch,
)


def maintain_review_metrics(
    reviews: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert metrics into ``<output>/review_metrics`` for each surgery that receives a review.

    Missing metrics are zero-filled after aggregation, so those zeros never enter the state store.
    """
    metrics = (
        reviews.filter(isnotnull("id"))
        .groupBy("id")
        .agg(*metric_aggregates(), F.max("collected_at").alias("last_collected_at"))
    )
    writer = fill_missing_metrics(metrics).writeStream.outputMode("update")
    upsert = upsert_into(f"{output}/review_metrics", ["id"])
    return start(writer.foreachBatch(upsert), output, "review_metrics", interval)


def stored_review_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current metrics written by ``maintain_review_metrics``."""
    return read_upserted(spark, f"{output}/review_metrics", ["id"])


def append_new_reviews(
    fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each review to ``<output>/new_reviews`` the first time it appears in a fetch.

    Rejected responses are deduplicated and appended to ``<output>/rejected_review_pages``. The
    state store holds one fingerprint per review rather than the review text.
    """
    parsed = parse_review_pages(fetches, REVIEW_KEY_FIELDS)
    is_rejected = isnotnull("reason")
    rejection = when(is_rejected, struct("fetch_id", "fetched_at", "status", "reason"))
    items = parsed.select(
        "url", rejection.alias("rejection"), explode_outer("review_items").alias("item")
    )
    records = items.select(
        "url", "rejection", *review_values(col("item"), REVIEW_KEY_FIELDS)
    )
    dedup_key = fingerprint("url", "rejection.fetch_id", *REVIEW_KEY_FIELDS)
    new_records = deduplicate_stream(
        records.withColumn("identity", dedup_key), "identity"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviews = batch_df.select("url", *REVIEW_KEY_FIELDS).dropna(
            "all", subset=REVIEW_KEY_FIELDS
        )
        rejected = batch_df.filter(isnotnull("rejection")).select("url", "rejection.*")
        fan_out_batch(
            batch_df,
            partial(append_version, reviews, f"{output}/new_reviews", batch_id),
            partial(
                append_version, rejected, f"{output}/rejected_review_pages", batch_id
            ),
        )

    return start(
        new_records.writeStream.foreachBatch(write_batch),
        output,
        "new_reviews",
        interval,
    )


def stored_new_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the reviews written by ``append_new_reviews``."""
    return read_appended(spark, f"{output}/new_reviews")
