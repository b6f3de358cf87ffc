"""Jobs that extract and save listings, details and reviews from stored pages, by postcode."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
)

from surgery_atlas.jobs.result import RAW_FOLDER, JobResult
from surgery_atlas.operators.collection import (
    SurgeryLinks,
    SurgeryRecords,
    attach_to_listings,
    follow_links,
    get_distinct_id_links,
    linked_reviews,
    page_problems,
    search_listings,
)
from surgery_atlas.operators.requests import requested_postcodes
from surgery_atlas.operators.skew import skew_join, salted_join
from surgery_atlas.schemas import REVIEW_FIELDS, REVIEW_SCHEMA
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.folders import read_files
from surgery_atlas.sources.versions import (
    append_version,
    latest_version,
    publish,
    publish_reports,
    read_appended,
    read_latest,
)
from surgery_atlas.workspace import checkpoint, run_concurrently, stage

_JSON_KINDS = ("details", "reviews")
_COUNTS = ("num_details", "num_hours", "num_reviews", "num_rated")
_LISTINGS_PER_TASK = 32_768


def write_record_files(
    listings: DataFrame, records: DataFrame, folder: str, kind: str
) -> None:
    """Write a 'details' or 'reviews' file per listed postcode, from records keyed by ``nhs_url``.

    Each surgery's records are serialised once. Each task writes a range of postcodes, and a salted
    join sends the JSON once to each task that needs it, however many of its postcodes list it.
    """
    parallelism = listings.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(listings.count() / _LISTINGS_PER_TASK))
    listing_keys = listings.select("postcode", "position", "id", "nhs_url")
    partitioned = listing_keys.repartitionByRange(num_tasks, "postcode")
    # Range boundaries are sampled, so materialise the partition ids before using them downstream.
    listing_keys = stage(partitioned.withColumn("task", spark_partition_id()), "places")

    task_keys = (
        listing_keys.select("task", "id", "nhs_url")
        .filter(isnotnull("nhs_url"))
        .distinct()
    )
    surgeries = task_keys.drop("task").distinct()
    payloads = raw_folder.serialize_records(
        skew_join(surgeries, records, ["nhs_url"], "inner"), kind
    )
    # Wrapping the key in an array makes the join null-safe on id.
    join_key = array("id", "nhs_url").alias("surgery")
    task_json = salted_join(
        task_keys.select("*", join_key), payloads.select(join_key, "json"), ["surgery"]
    )

    # Use a window to match JSON to listings within each task; a join would reshuffle by surgery.
    unioned = listing_keys.unionByName(
        task_json.drop("surgery"), allowMissingColumns=True
    )
    surgery_json = collect_list("json").over(
        Window.partitionBy("id", "nhs_url", "task")
    )
    listings_with_json = (
        unioned.repartitionById(num_tasks, "task")
        .withColumn("texts", surgery_json)
        .filter(isnull("json"))
        .select("task", "postcode", "position", explode_outer("texts").alias("json"))
    )
    raw_folder.write_json_files(listings_with_json, folder, kind, within=["task"])


def records_per_link(records: SurgeryRecords) -> DataFrame:
    """Return the details page name, website and record counts for each ``nhs_url``."""
    details = records.details.select(
        "nhs_url",
        col("name").alias("details_name"),
        "website",
        lit(1).alias("num_details"),
        array_size("opening_times").alias("num_hours"),
    )
    review_counts = records.reviews.groupBy("nhs_url").agg(
        count("*").alias("num_reviews"), count("rating").alias("num_rated")
    )
    return details.join(review_counts, "nhs_url", "full")


def _read_raw_listings(postcodes: DataFrame, folder: str) -> DataFrame:
    files = raw_folder.open_postcode_files(
        requested_postcodes(postcodes), folder, ["listings"]
    )
    return stage(
        raw_folder.listing_rows(raw_folder.parse_listings_files(files)),
        "filed-listings",
    )


def collect_directory(
    postcodes: DataFrame,
    pages: DataFrame,
    output: str,
    saved_listings: DataFrame | None = None,
) -> JobResult:
    """Write each postcode's listings, details and reviews files to ``<output>/raw``.

    Listing sources, in order of precedence, are a previous run's files in that folder,
    ``saved_listings`` and the search page. Details and reviews are always re-extracted. No files
    are written for postcodes without listings, and unrequested postcodes' files are never opened.
    Returns the stored record counts for each requested postcode.
    """
    spark = pages.sparkSession
    folder = f"{output}/{RAW_FOLDER}"
    existing = _read_raw_listings(postcodes, folder)
    file_flags = existing.select("postcode", lit(True).alias("is_filed")).distinct()
    if saved_listings is not None:
        existing = existing.unionByName(
            skew_join(saved_listings, file_flags, ["postcode"], "left_anti")
        )

    search = search_listings(postcodes, pages, existing)
    listings = stage(skew_join(search.listings(), file_flags, ["postcode"]), "listings")
    # Write the listings files first so that an interrupted run can resume from them.
    records, _ = run_concurrently(
        spark,
        partial(follow_links, listings, pages),
        partial(
            raw_folder.write_listings_files, listings.filter(isnull("is_filed")), folder
        ),
    )
    report_dfs = {
        "page_problems": search.page_problems().union(records.page_problems),
        "postcodes_without_results": search.without_results(),
    }
    reports, *_ = run_concurrently(
        spark,
        partial(publish_reports, output, report_dfs),
        partial(write_record_files, listings, records.details, folder, "details"),
        partial(write_record_files, listings, records.reviews, folder, "reviews"),
    )

    counts = (
        skew_join(listings, records_per_link(records), ["nhs_url"])
        .groupBy("postcode", "source")
        .agg(
            count("*").alias("num_listings"),
            *(F.sum(name).alias(name) for name in _COUNTS),
        )
    )
    no_results = reports["postcodes_without_results"].select(
        "postcode", lit("none").alias("source")
    )
    return JobResult(
        counts.unionByName(no_results, allowMissingColumns=True).fillna(0), reports
    )


def unfinished_listings(files: DataFrame) -> DataFrame:
    """Return listings for postcodes whose details or reviews file is missing or unreadable.

    The ``has_details`` and ``has_reviews`` flags indicate which file, if either, is readable.
    """
    details, reviews = (
        raw_folder.parse_json_files(files, kind, ["id"]) for kind in _JSON_KINDS
    )
    flags = {f"has_{kind}": bool_or(col("file_kind") == kind) for kind in _JSON_KINDS}
    file_status = (
        details.union(reviews)
        .filter(isnotnull("records"))
        .groupBy("postcode")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
    )
    listings = raw_folder.listing_rows(raw_folder.parse_listings_files(files))
    listings = listings.select("postcode", "position", "id", "nhs_url")
    flagged = skew_join(listings, file_status, ["postcode"]).fillna(False, list(flags))
    return flagged.filter(~(col("has_details") & col("has_reviews")))


def resume_collection(pages: DataFrame, output: str) -> JobResult:
    """Resume collection for postcodes that an interrupted run left incomplete in ``<output>/raw``.

    Rewrites both JSON files for each incomplete postcode from its saved listings, leaving other
    files unchanged. Returns one row per reprocessed listing.
    """
    spark = pages.sparkSession
    folder = f"{output}/{RAW_FOLDER}"
    listings = stage(
        unfinished_listings(read_files(spark, folder)), "unfinished-listings"
    )
    records = follow_links(listings, pages)

    def rewrite_files(kind: str, is_readable: bool) -> None:
        target_listings = listings.filter(col(f"has_{kind}") == is_readable)
        write_record_files(target_listings, getattr(records, kind), folder, kind)

    # Rewrite missing or unreadable files last, so a postcode stays incomplete until both are new.
    write_report = partial(
        publish_reports, output, {"page_problems": records.page_problems}
    )
    reports, *_ = run_concurrently(
        spark,
        write_report,
        *(partial(rewrite_files, kind, True) for kind in _JSON_KINDS),
    )
    run_concurrently(
        spark, *(partial(rewrite_files, kind, False) for kind in _JSON_KINDS)
    )

    resumed = skew_join(listings, records_per_link(records), ["nhs_url"]).fillna(
        {"num_reviews": 0}
    )
    columns = ("postcode", "id", "nhs_url", "details_name", "website", "num_reviews")
    return JobResult(resumed.select(*columns), reports)


def update_listing_store(
    postcodes: DataFrame,
    pages: DataFrame,
    output: str,
    saved_listings: DataFrame | None = None,
) -> JobResult:
    """Append listings for new postcodes to ``<output>/listings`` and return all requested listings.

    ``saved_listings`` seeds the store if it doesn't exist yet. Read it with ``read_appended``.
    """
    spark = pages.sparkSession
    store_path = f"{output}/listings"
    if latest_version(spark, store_path):
        saved_listings = read_appended(spark, store_path)
    elif saved_listings is not None:
        saved_listings = publish(saved_listings, store_path)
    search = search_listings(postcodes, pages, saved_listings)
    append_version(search.extracted(), store_path)
    return JobResult(search.listings())


def collect_surgery_reviews(
    postcodes: DataFrame,
    pages: DataFrame,
    output: str,
    saved_listings: DataFrame | None = None,
) -> JobResult:
    """Publish ``<output>/surgery_reviews`` as JSON Lines, storing each surgery's reviews once.

    Use this layout for bulk processing, since the raw folder duplicates reviews per postcode.
    """
    search = search_listings(postcodes, pages, saved_listings)
    surgeries = checkpoint(get_distinct_id_links(search.listings()))
    links = SurgeryLinks.of(surgeries)
    parsed_pages = stage(links.review_pages(pages), "review-pages")
    reviews = attach_to_listings(linked_reviews(parsed_pages), surgeries)
    reviews = reviews.select("id", "nhs_url", "item_no", *REVIEW_FIELDS)
    required_pages = links.needed().filter(col("page_kind") == "reviews")
    problems = search.page_problems().union(page_problems(required_pages, parsed_pages))
    _, reports = run_concurrently(
        pages.sparkSession,
        partial(
            publish,
            reviews,
            f"{output}/surgery_reviews",
            "json",
            **raw_folder.JSON_OPTIONS,
        ),
        partial(publish_reports, output, {"page_problems": problems}),
    )
    return JobResult(read_surgery_reviews(pages.sparkSession, output), reports)


def read_surgery_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version published by ``collect_surgery_reviews``."""
    schema = f"id string, nhs_url string, item_no int, {REVIEW_SCHEMA}"
    reader = (
        spark.read.format("json")
        .schema(schema)
        .option("dateFormat", raw_folder.DATE_FORMAT)
    )
    return read_latest(spark, f"{output}/surgery_reviews", reader)
