"""Load one kind of file from a raw folder into a typed table, quarantining unreadable data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from surgery_atlas.jobs.result import JobResult
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.folders import read_files
from surgery_atlas.sources.versions import publish_reports
from surgery_atlas.workspace import stage


def load_listings(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Load all listings files using each file's own header, and report malformed records."""
    parsed = stage(
        raw_folder.parse_listings_files(read_files(spark, folder)), "listings-files"
    )
    reports = publish_reports(
        output, {"malformed_records": raw_folder.malformed_records(parsed)}
    )
    return JobResult(raw_folder.listing_rows(parsed), reports)


def _load_json(spark: SparkSession, folder: str, output: str, kind: str) -> JobResult:
    parsed = stage(
        raw_folder.parse_json_files(read_files(spark, folder), kind), f"{kind}-files"
    )
    reports = publish_reports(
        output, {"unreadable_files": raw_folder.unreadable_files(parsed)}
    )
    return JobResult(parsed, reports)


def load_details(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Load all details files with one column per weekday, and report unreadable files."""
    result = _load_json(spark, folder, output, "details")
    return JobResult(raw_folder.details_rows(result.rows), result.reports)


def load_reviews(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Load all reviews files with parsed dates, and report unreadable files."""
    result = _load_json(spark, folder, output, "reviews")
    return JobResult(raw_folder.review_rows(result.rows), result.reports)
