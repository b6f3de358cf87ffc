"""Queries that write per-postcode files and read them back to show the exported contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs.collect import write_record_files
from surgery_atlas.jobs.result import PROCESSED_FOLDER
from surgery_atlas.jobs.summarise import export_summary
from surgery_atlas.operators.collection import (
    SurgeryLinks,
    linked_details,
    linked_reviews,
)
from surgery_atlas.plans.summary import SAVED_TABLES, SURGERY_SUMMARY_SQL
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.folders import read_files
from surgery_atlas.sources.summary_folder import read_summary_files
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import scratch_folder


def write_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved listings as one CSV per postcode."""
    folder = scratch_folder(spark, "raw")
    raw_folder.write_listings_files(
        read_table(spark, data_dir, "saved_listings"), folder
    )
    return raw_folder.listing_rows(
        raw_folder.parse_listings_files(read_files(spark, folder))
    )


WRITE_LISTINGS_CSV_SQL = """
SELECT * REPLACE ((row_number() OVER (PARTITION BY postcode ORDER BY position))::INT AS position)
FROM saved_listings
"""


def _write_and_read_json_files(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    listings = read_table(spark, data_dir, "saved_listings")
    pages = read_table(spark, data_dir, "site_pages")
    links = SurgeryLinks.of(listings)
    if kind == "details":
        records = linked_details(links.details_pages(pages))
    else:
        records = linked_reviews(links.review_pages(pages))
    folder = scratch_folder(spark, "raw")
    write_record_files(listings, records, folder, kind)
    return raw_folder.parse_json_files(read_files(spark, folder), kind)


def write_details_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current details of every saved listing as one nested JSON array per postcode."""
    return raw_folder.details_rows(
        _write_and_read_json_files(spark, data_dir, "details")
    )


def write_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current reviews of every saved listing as one JSON array per postcode."""
    return raw_folder.review_rows(
        _write_and_read_json_files(spark, data_dir, "reviews")
    )


def write_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of the saved tables as one CSV per postcode."""
    output_dir = scratch_folder(spark, "export")
    export_summary(*read_tables(spark, data_dir, *SAVED_TABLES), output_dir)
    return read_summary_files(spark, f"{output_dir}/{PROCESSED_FOLDER}")


WRITE_SUMMARY_CSV_SQL = f"SELECT * EXCLUDE (position) FROM ({SURGERY_SUMMARY_SQL})"
