"""Queries that detect site changes and merge them into the saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs import merge
from surgery_atlas.jobs.update import update_directory
from surgery_atlas.operators import changes
from surgery_atlas.operators.summary import flatten_opening_times
from surgery_atlas.schemas import CONTACT_FIELDS, HOURS_COLUMNS
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.sources.versions import publish
from surgery_atlas.workspace import scratch_folder


def refresh_saved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved listings from the latest parseable search pages, where available."""
    tables = read_tables(
        spark, data_dir, "saved_listings", "site_pages", "page_refetches"
    )
    return merge.refresh_listings(*tables, scratch_folder(spark, "merged")).rows


def upsert_surgery_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert details from stored pages, keeping existing rows where no page can be parsed."""
    tables = read_tables(
        spark, data_dir, "saved_listings", "saved_details", "site_pages"
    )
    upserted = merge.upsert_details(*tables, scratch_folder(spark, "merged")).rows
    return flatten_opening_times(upserted).select(
        "id", *CONTACT_FIELDS, *HOURS_COLUMNS, "action"
    )


def merge_review_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the site's current reviews into the archive and return inserts and late replies."""
    tables = read_tables(
        spark, data_dir, "saved_listings", "saved_reviews", "site_pages"
    )
    return merge.merge_review_archive(*tables, scratch_folder(spark, "merged")).rows


def updated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetch log into pages, details and reviews, and return the updated summary."""
    return update_directory(spark, data_dir, scratch_folder(spark, "updated")).rows


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale saved listings by comparing them with each postcode's stored search page."""
    return changes.listing_changes(
        *read_tables(spark, data_dir, "saved_listings", "site_pages")
    )


def opening_times_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each surgery's opening hours history with validity periods."""
    pages, refetches = read_tables(spark, data_dir, "site_pages", "page_refetches")
    history = changes.opening_times_history(
        pages.unionByName(refetches, allowMissingColumns=True)
    )
    return publish(history, scratch_folder(spark, "hours-history"))


def review_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that were added, removed or replied to since each page was stored."""
    tables = read_tables(spark, data_dir, "site_pages", "page_refetches")
    return changes.review_page_changes(*tables)


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a review field's fill rate dropped sharply, suggesting a markup change."""
    return changes.detect_markup_drift(read_table(spark, data_dir, "page_refetches"))
