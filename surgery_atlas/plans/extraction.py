"""Queries that extract records from the entire page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull, size

from surgery_atlas.functions.fields import join_text_nodes
from surgery_atlas.operators import extraction, extraction_losses
from surgery_atlas.operators.markup import attribute, element, nodes
from surgery_atlas.schemas import CONTACT_FIELDS
from surgery_atlas.sources.tables import read_table
from surgery_atlas.sources.versions import publish
from surgery_atlas.workspace import scratch_folder


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages").select("url", "html", "status")


def _extract_details_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.details_rows(
        extraction.parse_details_pages(_read_responses(spark, data_dir))
    )


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links from arbitrary web pages using the generic extractor."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    fields = {"link_text": nodes(element("a")), "href": attribute("href", element("a"))}
    links = extraction.extract_records(pages, element("nav"), element("li"), fields)
    return links.withColumn("link_text", join_text_nodes(col("link_text")))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract surgery listings and their positions from every stored search page."""
    return extraction.listing_rows(
        extraction.parse_search_pages(_read_responses(spark, data_dir))
    )


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, address and website from every stored details page."""
    num_hours = size("opening_times").alias("num_hours")
    return _extract_details_rows(spark, data_dir).select(
        "url", *CONTACT_FIELDS, num_hours
    )


def extract_opening_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the opening hours for each day label from every stored details page."""
    entries = _extract_details_rows(spark, data_dir).select(
        "url", inline_outer("opening_times")
    )
    return entries.filter(isnotnull("day"))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's rating, title, date, text and reply from every stored reviews page."""
    return extraction.review_rows(
        extraction.parse_review_pages(_read_responses(spark, data_dir))
    )


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored pages that could not be fetched or parsed, recording the failed stage."""
    rejects = extraction.rejected_pages(_read_responses(spark, data_dir))
    return publish(rejects, scratch_folder(spark, "rejected-pages"))


def dropped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result cards on stored search pages that produce no listing, with the reason."""
    return extraction_losses.dropped_cards(_read_responses(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw distance, rating and date strings that fail to parse and become null."""
    return extraction_losses.find_unparsed_values(_read_responses(spark, data_dir))
