"""Queries that collect data for the requested postcodes from saved listings and the page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs import collect
from surgery_atlas.jobs.plan import plan_collection
from surgery_atlas.jobs.rerun import rerun_postcodes
from surgery_atlas.jobs.result import RAW_FOLDER
from surgery_atlas.operators import extraction_losses
from surgery_atlas.operators.collection import (
    SurgeryLinks,
    attach_to_listings,
    get_distinct_id_links,
    linked_details,
    search_listings,
)
from surgery_atlas.operators.requests import postcode_demand
from surgery_atlas.operators.summary import flatten_opening_times
from surgery_atlas.plans.raw_files import restore_output_folder
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import scratch_folder


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "postcode_requests", "site_pages", "saved_listings"
    )


def covering_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a small set of postcodes whose search results cover every saved surgery."""
    saved_listings = read_table(spark, data_dir, "saved_listings")
    return plan_collection(saved_listings, scratch_folder(spark, "planned")).rows


def collect_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three raw files for each requested postcode and return their record counts."""
    requests, pages, saved_listings = _read_inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "collected")
    return collect.collect_directory(requests, pages, output_dir, saved_listings).rows


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the postcodes that interrupted runs left incomplete in the archived raw folder."""
    pages = read_table(spark, data_dir, "site_pages")
    return collect.resume_collection(pages, restore_output_folder(spark, data_dir)).rows


def rerun_named_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the requested postcodes in the archived raw folder and publish the valid ones."""
    requests, pages, _ = _read_inputs(spark, data_dir)
    output_dir = restore_output_folder(spark, data_dir)
    return rerun_postcodes(
        requests, f"{output_dir}/{RAW_FOLDER}", pages, output_dir
    ).rows


def collect_surgery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect reviews once for each distinct surgery listed under the requested postcodes."""
    requests, pages, saved_listings = _read_inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "collected")
    return collect.collect_surgery_reviews(
        requests, pages, output_dir, saved_listings
    ).rows


def incremental_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested postcodes' saved listings, falling back to their search pages."""
    requests, pages, saved_listings = _read_inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "collected")
    return collect.update_listing_store(
        requests, pages, output_dir, saved_listings
    ).rows


def postcodes_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested postcodes that have no surgeries, with the reason and request count."""
    requests, pages, saved_listings = _read_inputs(spark, data_dir)
    no_results = search_listings(requests, pages, saved_listings).without_results()
    return no_results.join(postcode_demand(requests), "postcode")


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the surgeries on each requested postcode's search page, ignoring saved listings."""
    requests, pages, _ = _read_inputs(spark, data_dir)
    return extraction_losses.listing_counts(search_listings(requests, pages))


def attach_surgery_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join details from stored pages to the id of each saved surgery that links to them."""
    _, pages, saved_listings = _read_inputs(spark, data_dir)
    surgeries = get_distinct_id_links(saved_listings)
    details = linked_details(SurgeryLinks.of(surgeries).details_pages(pages))
    return flatten_opening_times(attach_to_listings(details, surgeries))
