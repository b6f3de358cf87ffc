"""Registry of the streaming jobs and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from surgery_atlas.sources.tables import read_tables, table_path
from surgery_atlas.streaming import fetches, requests, reviews, summary
from surgery_atlas.streaming.sources import stream_folder


class StreamJob(NamedTuple):
    """A job's start function, output reader, and streaming and static inputs in argument order."""

    start: Callable[..., StreamingQuery]
    stored: Callable[[SparkSession, str], DataFrame]
    streamed: tuple[str, ...]
    fixed: tuple[str, ...] = ()


_REVIEWS = ("saved_reviews",)
_FETCHES = ("page_refetches",)
_REQUESTS = ("postcode_requests",)
STREAMS = {
    "review-metrics": StreamJob(
        reviews.maintain_review_metrics, reviews.stored_review_metrics, _REVIEWS
    ),
    "new-reviews": StreamJob(
        reviews.append_new_reviews, reviews.stored_new_reviews, _FETCHES
    ),
    "latest-details": StreamJob(
        fetches.maintain_latest_details, fetches.stored_latest_details, _FETCHES
    ),
    "summary": StreamJob(
        summary.maintain_summary,
        summary.stored_summary,
        _FETCHES,
        fixed=("site_pages",),
    ),
    "fetch-health": StreamJob(
        fetches.maintain_fetch_health, fetches.stored_fetch_health, _FETCHES
    ),
    "request-answers": StreamJob(
        requests.answer_requests,
        requests.stored_answers,
        _REQUESTS,
        fixed=("saved_listings",),
    ),
    "fetch-delays": StreamJob(
        requests.match_requests_to_fetches,
        requests.stored_fetch_delays,
        _REQUESTS + _FETCHES,
    ),
}


def run_stream_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on unprocessed files and return its output table once it terminates."""
    job = STREAMS[name]
    streams = [
        stream_folder(spark, table_path(data_dir, table), table)
        for table in job.streamed
    ]
    static_tables = read_tables(spark, data_dir, *job.fixed)
    job.start(*streams, *static_tables, output, interval).awaitTermination()
    return job.stored(spark, output)
