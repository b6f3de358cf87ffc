"""Streaming jobs over the fetch log: latest contact details and fetch health metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from surgery_atlas.functions.pages import http_status, newest_first, page_kind
from surgery_atlas.functions.times import utc_date
from surgery_atlas.operators.extraction import clean_details, parse_details_pages
from surgery_atlas.operators.skew import first_per_key
from surgery_atlas.operators.summary import flatten_opening_times
from surgery_atlas.schemas import CONTACT_FIELDS
from surgery_atlas.streaming.deduplication import deduplicate_stream
from surgery_atlas.streaming.sinks import (
    read_upserted,
    start,
    upsert_batch,
    upsert_into,
    fan_out_batch,
)

_HEALTH_KEYS = ("fetch_date", "page_kind")


def maintain_latest_details(
    fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each details page's latest accepted response into ``<output>/latest_details``.

    The upsert is ordered by fetch time, so a late or failed response never overwrites a row and the
    stream is stateless. Rejected responses are deduplicated and written to
    ``<output>/rejected_details_pages``; read that table with ``read_upserted``.
    """
    response_columns = ("url", "fetched_at", "fetch_id", "status", "reason")
    details = clean_details(parse_details_pages(fetches), response_columns)
    table = f"{output}/latest_details"
    quarantine_table = f"{output}/rejected_details_pages"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        columns = ("url", "fetch_id", "fetched_at", *CONTACT_FIELDS, "opening_times")
        accepted = batch.filter(isnull("reason")).select(*columns)
        latest = first_per_key(accepted, ["url"], newest_first())
        rejected = (
            batch.filter(isnotnull("reason")).select(*response_columns).distinct()
        )
        fan_out_batch(
            batch,
            partial(upsert_batch, latest, batch_id, table, ["url"], newest_first()),
            partial(upsert_batch, rejected, batch_id, quarantine_table, ["fetch_id"]),
        )

    return start(
        details.writeStream.foreachBatch(write_batch),
        output,
        "latest_details",
        interval,
    )


def stored_latest_details(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of ``maintain_latest_details``, with a column for each weekday."""
    details = read_upserted(spark, f"{output}/latest_details", ["url"], newest_first())
    return flatten_opening_times(details)


def maintain_fetch_health(
    fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily fetch counts by page kind and outcome into ``<output>/fetch_health``."""
    status = http_status()
    outcomes = {
        "throttled": status == 429,
        "client_errors": status.between(400, 499),
        "server_errors": status.between(500, 599),
        "no_body": isnull("html"),
        "ok": lit(True),
    }
    classified = fetches.select(
        "fetch_id",
        utc_date("fetched_at").alias("fetch_date"),
        page_kind().alias("page_kind"),
        coalesce(*(when(cond, name) for name, cond in outcomes.items())).alias(
            "outcome"
        ),
    )
    counts = (
        count_if(col("outcome") == name).alias(f"num_{name}") for name in outcomes
    )
    health = (
        deduplicate_stream(classified, "fetch_id")
        .groupBy(*_HEALTH_KEYS)
        .agg(count("*").alias("num_fetches"), *counts)
        .withColumn(
            "failure_rate", (col("num_fetches") - col("num_ok")) / col("num_fetches")
        )
    )
    upsert = upsert_into(f"{output}/fetch_health", _HEALTH_KEYS)
    writer = health.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, output, "fetch_health", interval)


def stored_fetch_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of ``maintain_fetch_health``."""
    return read_upserted(spark, f"{output}/fetch_health", _HEALTH_KEYS)
