"""Queries that build the surgery summary from the saved tables, a raw folder or stored pages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from surgery_atlas.jobs import summarise as jobs
from surgery_atlas.jobs.result import PROCESSED_FOLDER, RAW_FOLDER
from surgery_atlas.operators import summary
from surgery_atlas.plans.raw_files import restore_output_folder
from surgery_atlas.plans.shared_sql import (
    METRICS_CTE,
    REQUESTS_CTE,
    UNIQUE_DETAILS_CTE,
    WEEKDAY_HOURS_EXPRS,
)
from surgery_atlas.schemas import METRIC_COLUMNS
from surgery_atlas.sources.summary_folder import read_summary_files
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import scratch_folder

SAVED_TABLES = ("saved_listings", "saved_details", "saved_reviews")
_FILLED_METRICS = ", ".join(f"coalesce({name}, 0) AS {name}" for name in METRIC_COLUMNS)


def surgery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postcode's surgeries with contact details, opening times and review metrics."""
    tables = read_tables(spark, data_dir, *SAVED_TABLES)
    return jobs.summarise_saved_tables(*tables, scratch_folder(spark, "summary")).rows


SURGERY_SUMMARY_SQL = f"""
WITH {UNIQUE_DETAILS_CTE}, {METRICS_CTE},
listed_once AS (SELECT * FROM saved_listings QUALIFY count(*) OVER (PARTITION BY postcode, id) = 1)
SELECT l.*, d.website, {WEEKDAY_HOURS_EXPRS}, {_FILLED_METRICS}
FROM listed_once l JOIN sole_details d USING (id) LEFT JOIN metrics USING (id)
"""


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean, minimum and maximum rating per reviewed surgery."""
    return summary.review_metrics(read_table(spark, data_dir, "saved_reviews"))


REVIEW_METRICS_SQL = f"""
WITH {METRICS_CTE} SELECT id, num_reviews, avg_rating, min_rating, max_rating FROM metrics
"""


def flatten_opening_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the opening times of each saved details record into one column per weekday."""
    return summary.flatten_opening_times(read_table(spark, data_dir, "saved_details"))


FLATTEN_OPENING_TIMES_SQL = (
    f"SELECT id, name, address, website, {WEEKDAY_HOURS_EXPRS} FROM saved_details"
)


def join_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each postcode's listings to their website and opening times, without review metrics."""
    listings, details = read_tables(spark, data_dir, "saved_listings", "saved_details")
    return summary.join_details(listings, summary.surgery_contacts(details))


JOIN_DETAILS_SQL = f"""
SELECT * EXCLUDE (num_reviews, avg_rating, min_rating, max_rating) FROM ({SURGERY_SUMMARY_SQL})
"""


def join_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join review metrics to all saved listings, including those excluded from the summary."""
    listings, reviews = read_tables(spark, data_dir, "saved_listings", "saved_reviews")
    return summary.join_review_metrics(listings, reviews)


JOIN_REVIEW_METRICS_SQL = f"""
WITH {METRICS_CTE} SELECT l.*, {_FILLED_METRICS} FROM saved_listings l LEFT JOIN metrics USING (id)
"""


def summarise_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each postcode in the archived raw folder from its three input files."""
    output_dir = restore_output_folder(spark, data_dir)
    result = jobs.summarise_raw_folder(
        spark, f"{output_dir}/{RAW_FOLDER}", output=output_dir
    )
    return result.rows.drop("position")


def summary_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each requested postcode directly from the stored pages."""
    requests = read_table(spark, data_dir, "postcode_requests")
    pages = read_table(spark, data_dir, "site_pages")
    return jobs.summarise_pages(requests, pages, scratch_folder(spark, "summary")).rows


def strict_summary_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only postcodes passing join key and field consistency checks; return all results."""
    tables = read_tables(spark, data_dir, *SAVED_TABLES)
    return jobs.publish_strict_summary(*tables, scratch_folder(spark, "summary")).rows


STRICT_SUMMARY_GATE_SQL = f"""
WITH summary AS ({SURGERY_SUMMARY_SQL}),
per_listing AS (
    SELECT l.postcode, l.id, count(d.id) AS matches,
           count(*) FILTER (l.name <> d.name OR l.address <> d.address) AS disagreements,
           count(*) OVER (PARTITION BY l.postcode, l.id) AS times_listed
    FROM saved_listings l LEFT JOIN saved_details d ON l.id = d.id
    GROUP BY l.postcode, l.position, l.id),
verdicts AS (
    SELECT postcode, count(*) AS num_listings, sum(matches)::BIGINT AS num_matches,
           sum(disagreements)::BIGINT AS num_disagreements,
           num_matches = num_listings AND num_disagreements = 0 AS totals_pass,
           count(*) FILTER (id IS NULL OR times_listed > 1 OR matches <> 1) AS num_bad_keys,
           num_bad_keys = 0 AND num_disagreements = 0 AS published
    FROM per_listing GROUP BY postcode)
SELECT v.*, (SELECT coalesce(sum(num_reviews), 0)::BIGINT FROM summary s
             WHERE s.postcode = v.postcode AND v.published) AS published_reviews
FROM verdicts v
"""


def refresh_summary_export(
    spark: SparkSession,
    data_dir: str,
    exported_at: datetime = datetime(2025, 3, 1, tzinfo=UTC),
    requested_since: datetime = datetime(2025, 6, 24, tzinfo=UTC),
) -> DataFrame:
    """Export all postcodes as of ``exported_at``, then refresh the recently requested ones.

    Return the full export, including the postcodes that were not refreshed.
    """
    listings, details, reviews = read_tables(spark, data_dir, *SAVED_TABLES)
    requests = read_table(spark, data_dir, "postcode_requests")
    output_dir = scratch_folder(spark, "export")
    jobs.export_summary(
        listings, details, reviews.filter(col("collected_at") < exported_at), output_dir
    )
    recent_requests = requests.filter(col("requested_at") >= requested_since)
    jobs.export_summary(
        listings, details, reviews, output_dir, postcodes=recent_requests
    )
    return read_summary_files(spark, f"{output_dir}/{PROCESSED_FOLDER}")


REFRESH_SUMMARY_EXPORT_SQL = f"""
WITH {REQUESTS_CTE},
recent AS (SELECT postcode FROM requests WHERE utc >= '2025-06-24'),
early_reviews AS (SELECT * FROM saved_reviews WHERE collected_at < '2025-03-01 00:00:00+00'),
first_run AS ({SURGERY_SUMMARY_SQL.replace("saved_reviews", "early_reviews")}),
second_run AS ({SURGERY_SUMMARY_SQL})
SELECT * EXCLUDE (position) FROM first_run ANTI JOIN recent USING (postcode)
UNION ALL
SELECT * EXCLUDE (position) FROM second_run SEMI JOIN recent USING (postcode)
"""
