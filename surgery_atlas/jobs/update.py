"""End-to-end refresh of the saved tables and summaries from the fetch log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs.merge import (
    merge_page_store,
    merge_review_archive,
    upsert_details,
)
from surgery_atlas.jobs.result import JobResult
from surgery_atlas.jobs.summarise import export_summary, report_on_saved_tables
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.sources.versions import latest_version, read_latest
from surgery_atlas.workspace import run_concurrently


def update_directory(spark: SparkSession, data_dir: str, output: str) -> JobResult:
    """Merge the fetch log into the page store, upsert details and reviews, and export summaries.

    Each table is read from ``output`` if an earlier run published it there, otherwise from
    ``data_dir``, which is never modified. Every step is idempotent, so an interrupted job can
    simply be rerun. The result is the new summary.
    """

    def read_current(name: str) -> DataFrame:
        if latest_version(spark, f"{output}/{name}"):
            return read_latest(spark, f"{output}/{name}")
        return read_table(spark, data_dir, name)

    listings, fetch_log = read_tables(
        spark, data_dir, "saved_listings", "page_refetches"
    )
    merge_page_store(read_current("site_pages"), fetch_log, output)
    pages = read_current("site_pages")
    upsert_result, _ = run_concurrently(
        spark,
        partial(upsert_details, listings, read_current("saved_details"), pages, output),
        partial(
            merge_review_archive, listings, read_current("saved_reviews"), pages, output
        ),
    )
    details = read_current("saved_details")
    summary, reports = run_concurrently(
        spark,
        partial(
            export_summary, listings, details, read_current("saved_reviews"), output
        ),
        partial(report_on_saved_tables, listings, details, output),
    )
    return JobResult(summary, upsert_result.reports | reports)
