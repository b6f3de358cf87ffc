"""Queries that run the streaming jobs to completion by replaying tables in micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.functions.pages import SEARCH_PREFIX
from surgery_atlas.plans.shared_sql import (
    FETCHES_CTE,
    IS_OK_EXPR,
    PAGE_KIND_EXPR,
    REQUESTS_CTE,
)
from surgery_atlas.sources.tables import read_table
from surgery_atlas.streaming import fetches, requests, reviews, summary
from surgery_atlas.streaming.sources import split_into_files, replay_folder
from surgery_atlas.workspace import scratch_folder

NUM_BATCHES = 3


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream a table in several micro-batches, splitting it first as it may be a single file."""
    input_dir = split_into_files(
        read_table(spark, data_dir, table).select(*columns), NUM_BATCHES
    )
    return replay_folder(spark, input_dir, table, NUM_BATCHES).select(*columns)


def stream_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each surgery's review metrics from the review stream."""
    output_dir = scratch_folder(spark, "stream")
    review_stream = _replay_table(
        spark, data_dir, "saved_reviews", ["id", "rating", "collected_at"]
    )
    reviews.maintain_review_metrics(review_stream, output_dir).awaitTermination()
    return reviews.stored_review_metrics(spark, output_dir)


STREAM_REVIEW_METRICS_SQL = """
SELECT id, count(*) AS num_reviews, coalesce(avg(rating), 0) AS avg_rating,
       coalesce(min(rating), 0) AS min_rating, coalesce(max(rating), 0) AS max_rating,
       max(collected_at) AS last_collected_at
FROM saved_reviews WHERE id IS NOT NULL GROUP BY id
"""


def stream_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews from the fetch stream, deduplicating across repeated fetches of a page."""
    output_dir = scratch_folder(spark, "stream")
    fetch_stream = _replay_table(spark, data_dir, "page_refetches")
    reviews.append_new_reviews(fetch_stream, output_dir).awaitTermination()
    return reviews.stored_new_reviews(spark, output_dir)


def stream_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest contact details and opening times from the fetch stream."""
    output_dir = scratch_folder(spark, "stream")
    fetch_stream = _replay_table(spark, data_dir, "page_refetches")
    fetches.maintain_latest_details(fetch_stream, output_dir).awaitTermination()
    return fetches.stored_latest_details(spark, output_dir)


def stream_summary_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each postcode's summary from the page store and the fetch stream."""
    output_dir = scratch_folder(spark, "stream")
    fetch_stream = _replay_table(spark, data_dir, "page_refetches")
    pages = read_table(spark, data_dir, "site_pages")
    summary.maintain_summary(fetch_stream, pages, output_dir).awaitTermination()
    return summary.stored_summary(spark, output_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and failed responses per day and page kind."""
    output_dir = scratch_folder(spark, "stream")
    fetch_stream = _replay_table(spark, data_dir, "page_refetches")
    fetches.maintain_fetch_health(fetch_stream, output_dir).awaitTermination()
    return fetches.stored_fetch_health(spark, output_dir)


STREAM_FETCH_HEALTH_SQL = f"""
WITH {FETCHES_CTE}
SELECT utc::DATE AS fetch_date, {PAGE_KIND_EXPR} AS page_kind, count(*) AS num_fetches,
       count(*) FILTER (status = 429) AS num_throttled,
       count(*) FILTER (status BETWEEN 400 AND 499 AND status <> 429) AS num_client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS num_server_errors,
       count(*) FILTER (html IS NULL AND coalesce(status, 200) NOT BETWEEN 400 AND 599)
           AS num_no_body,
       count(*) FILTER ({IS_OK_EXPR}) AS num_ok, (num_fetches - num_ok) / num_fetches AS failure_rate
FROM fetches GROUP BY 1, 2
"""


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer incoming postcode requests from the saved listings and queue unmatched ones."""
    output_dir = scratch_folder(spark, "stream")
    request_stream = _replay_table(spark, data_dir, "postcode_requests")
    listings = read_table(spark, data_dir, "saved_listings")
    requests.answer_requests(request_stream, listings, output_dir).awaitTermination()
    return requests.stored_answers(spark, output_dir)


STREAM_REQUEST_ANSWERS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, r.postcode,
       CASE WHEN coalesce(r.postcode, '') = '' THEN 'invalid'
            WHEN count(position) > 0 THEN 'saved' ELSE 'queued' END AS outcome,
       count(position) AS num_listings, count(*) FILTER (is_in_catchment) AS num_in_catchment,
       first(name ORDER BY distance_miles NULLS LAST, position)
           FILTER (is_in_catchment) AS nearest_name
FROM requests r LEFT JOIN saved_listings l ON l.postcode = nullif(r.postcode, '')
GROUP BY 1, 2
"""


def stream_request_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to their search page fetches within the next hour and return the delays."""
    output_dir = scratch_folder(spark, "stream")
    request_stream = _replay_table(spark, data_dir, "postcode_requests")
    fetch_stream = _replay_table(spark, data_dir, "page_refetches")
    requests.match_requests_to_fetches(
        request_stream, fetch_stream, output_dir
    ).awaitTermination()
    return requests.stored_fetch_delays(spark, output_dir)


STREAM_REQUEST_FETCH_DELAY_SQL = f"""
WITH {REQUESTS_CTE}, {FETCHES_CTE}
SELECT request_id, fetch_id, postcode,
       (epoch_us(f.utc) - epoch_us(r.utc)) // 1000000 AS delay_seconds, {IS_OK_EXPR} AS is_ok
FROM requests r JOIN fetches f
  ON url = '{SEARCH_PREFIX}' || postcode AND f.utc BETWEEN r.utc AND r.utc + INTERVAL 1 HOUR
WHERE postcode <> ''
"""
