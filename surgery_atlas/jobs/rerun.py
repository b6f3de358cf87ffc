"""Incrementally collect, validate and summarise selected postcodes in an existing raw folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    when,
)

from surgery_atlas.jobs.collect import records_per_link, write_record_files
from surgery_atlas.jobs.result import PROCESSED_FOLDER, JobResult
from surgery_atlas.operators import checks
from surgery_atlas.operators.collection import (
    SurgeryRecords,
    follow_links,
    search_listings,
)
from surgery_atlas.operators.requests import requested_postcodes
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.operators.summary import summarise
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.summary_folder import write_summary_files
from surgery_atlas.sources.versions import publish_reports
from surgery_atlas.workspace import checkpoint, run_concurrently, stage

# Reasons for rejecting a postcode, in priority order. If several apply, the first is reported.
REJECTION_REASONS = ("bad_ids", "no_details", "disagreement")


def _validate_postcodes(listings: DataFrame, records: SurgeryRecords) -> DataFrame:
    """Return each listed postcode's counts and ``outcome``: a rejection reason or 'published'."""
    join_keys = ["nhs_url"]
    cardinality_errors = checks.join_cardinality(
        listings, records.details, join_keys
    ).select(
        "postcode",
        when(col("problem") == "no_details", "no_details").otherwise("bad_ids"),
    )
    mismatches = checks.field_agreement(listings, records.details, join_keys)
    errors = mismatches.select("postcode", lit("disagreement").alias("fault")).union(
        cardinality_errors
    )
    primary_reason = min_by(
        "fault", array_position(lit(list(REJECTION_REASONS)), col("fault"))
    )
    totals = (F.sum(name).alias(name) for name in ("num_details", "num_reviews"))
    return (
        skew_join(listings, records_per_link(records), join_keys)
        .groupBy("postcode")
        .agg(count("*").alias("num_listings"), *totals)
        .join(
            errors.groupBy("postcode").agg(primary_reason.alias("outcome")),
            "postcode",
            "left",
        )
        .fillna({"outcome": "published"})
    )


def rerun_postcodes(
    postcodes: DataFrame, folder: str, pages: DataFrame, output: str
) -> JobResult:
    """Refresh the given postcodes' files in ``folder`` and summarise those that pass validation.

    An existing listings file is reused, even if empty; a missing one is built from the search page.
    Details and reviews are always re-extracted. Files for other postcodes are never listed, read or
    modified. The result has each postcode's ``outcome``: 'no_listings', one of
    ``REJECTION_REASONS``, or 'published'.
    """
    spark = pages.sparkSession
    requested = checkpoint(requested_postcodes(postcodes))
    files = stage(
        raw_folder.open_postcode_files(requested, folder, ["listings"]),
        "listings-files",
    )
    existing = raw_folder.filter_postcode_files(files).select(
        "postcode", lit("file").alias("source")
    )
    search = search_listings(requested.join(existing, "postcode", "left_anti"), pages)
    saved_listings = raw_folder.listing_rows(raw_folder.parse_listings_files(files))
    listings = stage(saved_listings.unionByName(search.extracted()), "listings")
    records, _ = run_concurrently(
        spark,
        partial(follow_links, listings, pages),
        partial(raw_folder.write_listings_files, search.extracted(), folder),
    )
    outcomes, *_ = run_concurrently(
        spark,
        partial(stage, _validate_postcodes(listings, records), "outcomes"),
        partial(write_record_files, listings, records.details, folder, "details"),
        partial(write_record_files, listings, records.reviews, folder, "reviews"),
    )

    is_published = col("outcome") == "published"
    valid_listings = skew_join(
        listings, outcomes.filter(is_published), ["postcode"], "left_semi"
    )
    summary = summarise(valid_listings, records.details, records.reviews, ["nhs_url"])
    report_dfs = {
        "refused_postcodes": outcomes.filter(~is_published).select(
            "postcode", "outcome"
        ),
        "page_problems": search.page_problems().union(records.page_problems),
    }
    reports, _ = run_concurrently(
        spark,
        partial(publish_reports, output, report_dfs),
        partial(write_summary_files, summary, f"{output}/{PROCESSED_FOLDER}"),
    )
    fallback_source = when(isnull("outcome"), "none").otherwise("page")
    result = requested.join(existing, "postcode", "left").join(
        outcomes, "postcode", "left"
    )
    result = result.withColumns(
        {
            "source": coalesce("source", fallback_source),
            "published_reviews": when(is_published, col("num_reviews")),
        }
    )
    return JobResult(result.fillna(0).fillna({"outcome": "no_listings"}), reports)
