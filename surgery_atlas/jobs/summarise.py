"""Summary jobs: validate listings against details, join review metrics and export per postcode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_set, count, explode, lit

from surgery_atlas.jobs.result import PROCESSED_FOLDER, RAW_FOLDER, JobResult
from surgery_atlas.operators import checks
from surgery_atlas.operators.collection import follow_links, search_listings
from surgery_atlas.operators.requests import normalize_postcodes, requested_postcodes
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.operators.summary import summarise
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.folders import read_files
from surgery_atlas.sources.summary_folder import (
    list_exported_postcodes,
    write_summary_files,
)
from surgery_atlas.sources.tables import postcode_table
from surgery_atlas.sources.versions import publish_reports
from surgery_atlas.workspace import run_concurrently, stage


def _build_validation_reports(
    listings: DataFrame, details: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "listings_left_out": checks.join_cardinality(listings, details, keys),
        "disagreements": checks.field_agreement(listings, details, keys),
    }


def _export_summary(
    summary: DataFrame,
    report_dfs: dict[str, DataFrame],
    output: str,
    postcodes: DataFrame | None = None,
) -> JobResult:
    def write_summary() -> DataFrame:
        staged = stage(summary, "summary")
        write_summary_files(staged, f"{output}/{PROCESSED_FOLDER}", postcodes)
        return staged

    write_reports = partial(publish_reports, output, report_dfs)
    return JobResult(
        *run_concurrently(summary.sparkSession, write_summary, write_reports)
    )


def report_on_saved_tables(
    listings: DataFrame, details: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Publish reports of listings excluded from the summary and of field mismatches."""
    return publish_reports(output, _build_validation_reports(listings, details, ["id"]))


def summarise_saved_tables(
    listings: DataFrame, details: DataFrame, reviews: DataFrame, output: str
) -> JobResult:
    """Summarise the saved tables and report excluded listings and field mismatches."""
    reports = report_on_saved_tables(listings, details, output)
    return JobResult(summarise(listings, details, reviews), reports)


def _find_file_problems(
    files: DataFrame, requested: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Return 'unreadable' files, plus those 'absent' for requested or partly present postcodes."""
    present = raw_folder.filter_postcode_files(files).select("postcode", "file_kind")
    missing_kinds = array_except(
        lit(list(raw_folder.FILE_SUFFIXES)), collect_set("file_kind")
    )
    missing_files = (
        present.unionByName(requested, allowMissingColumns=True)
        .groupBy("postcode")
        .agg(explode(missing_kinds).alias("file_kind"), lit("absent").alias("problem"))
    )
    return missing_files.union(
        unreadable.select("postcode", "file_kind", lit("unreadable"))
    )


def summarise_raw_folder(
    spark: SparkSession,
    folder: str = RAW_FOLDER,
    postcodes: Sequence[str] | None = None,
    output: str = ".",
    strict: bool = False,
) -> JobResult:
    """Summarise all or selected postcodes in the raw folder into ``<output>/processed``.

    Each postcode requires all three of its files. Missing and unreadable files are reported without
    failing the job. If ``strict``, a postcode is also skipped when any of its listings fails
    validation, and all skipped postcodes are reported as ``refused_postcodes``. Summaries are
    overwritten only for the postcodes summarised in this run. If ``postcodes`` is given, their
    files are opened directly, without listing the directory.
    """
    requested = requested_postcodes(postcode_table(spark, postcodes or ()))
    if postcodes is None:
        files = read_files(spark, folder)
    else:
        files = stage(raw_folder.open_postcode_files(requested, folder), "named-files")
    csv_records, details_files, reviews_files = run_concurrently(
        spark,
        lambda: stage(raw_folder.parse_listings_files(files), "listings-files"),
        lambda: stage(raw_folder.parse_json_files(files, "details"), "details-files"),
        lambda: stage(
            raw_folder.parse_json_files(files, "reviews", ["id", "rating"]), "ratings"
        ),
    )
    unreadable = DataFrame.union(
        *map(raw_folder.unreadable_files, (details_files, reviews_files))
    )
    reports = publish_reports(
        output, {"file_problems": _find_file_problems(files, requested, unreadable)}
    )

    keys = ["postcode", "id"]
    listings = raw_folder.listing_rows(csv_records)
    listings = skew_join(listings, reports["file_problems"], ["postcode"], "left_anti")
    details = raw_folder.details_rows(details_files)
    report_dfs = _build_validation_reports(listings, details, keys)
    if strict:
        failed_postcodes = (
            df.select("postcode") for df in (report_dfs | reports).values()
        )
        rejected = stage(
            reduce(DataFrame.union, failed_postcodes).distinct(), "refused"
        )
        listings = skew_join(listings, rejected, ["postcode"], "left_anti")
        report_dfs["refused_postcodes"] = rejected
    report_dfs["malformed_records"] = raw_folder.malformed_records(csv_records)
    summary = summarise(listings, details, raw_folder.review_rows(reviews_files), keys)
    exported = _export_summary(
        summary, report_dfs, output, listings.select("postcode").distinct()
    )
    return JobResult(exported.rows, reports | exported.reports)


def summarise_pages(postcodes: DataFrame, pages: DataFrame, output: str) -> JobResult:
    """Summarise postcodes from stored pages into ``<output>/processed``, without a raw folder."""
    search = search_listings(postcodes, pages)
    # Shared by the summary and its checks. Window partitions are bounded by one page's listings.
    listing_count = count("*").over(Window.partitionBy("postcode", "id"))
    listings = stage(
        search.extracted().withColumn("num_listings", listing_count), "listings"
    )
    records = follow_links(listings, pages, review_fields=["rating"])
    keys = ["nhs_url"]
    report_dfs = {
        "page_problems": search.page_problems().union(records.page_problems),
        "postcodes_without_results": search.without_results(),
        **_build_validation_reports(listings, records.details, keys),
    }
    summary = summarise(listings, records.details, records.reviews, keys)
    return _export_summary(
        summary, report_dfs, output, listings.select("postcode").distinct()
    )


def publish_strict_summary(
    listings: DataFrame, details: DataFrame, reviews: DataFrame, output: str
) -> JobResult:
    """Export only postcodes that pass every check, and return each postcode's validation result."""
    check_results = stage(
        checks.check_postcode_consistency(listings, details), "verdicts"
    )
    valid_listings = skew_join(
        listings, check_results.filter("published"), ["postcode"], "left_semi"
    )
    report_dfs = {"refused_postcodes": check_results.filter(~col("published"))}
    exported = _export_summary(
        summarise(valid_listings, details, reviews), report_dfs, output
    )
    totals = exported.rows.groupBy("postcode").agg(
        F.sum("num_reviews").alias("published_reviews")
    )
    return JobResult(
        check_results.join(totals, "postcode", "left").fillna(0), exported.reports
    )


def export_summary(
    listings: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    output: str,
    postcodes: DataFrame | None = None,
) -> DataFrame:
    """Refresh ``<output>/processed`` for the given ``postcodes``, or for all if omitted.

    If one of these postcodes has a file but no longer any rows, the file is truncated to its
    header. Returns the rows written.
    """
    folder = f"{output}/{PROCESSED_FOLDER}"
    if postcodes is not None:
        postcodes = normalize_postcodes(postcodes).select("postcode").distinct()
        listings = skew_join(listings, postcodes, ["postcode"], "left_semi")
    summary = stage(summarise(listings, details, reviews), "summary")
    write_summary_files(
        summary,
        folder,
        list_exported_postcodes(listings.sparkSession, folder, postcodes),
    )
    return summary
