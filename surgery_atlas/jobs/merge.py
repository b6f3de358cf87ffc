"""Jobs that merge new data into the saved tables.

Each job publishes a new version of its table, so it can read that table's latest version as input
and be rerun after an interruption. Changes are computed on narrow keys first; a Bloom filter on
those keys then lets unchanged pages and reviews be written without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from surgery_atlas.functions.pages import is_ok, newest_first, extract_search_postcode
from surgery_atlas.functions.text import fingerprint
from surgery_atlas.functions.times import latest_first
from surgery_atlas.jobs.result import JobResult
from surgery_atlas.operators import extraction
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.collection import (
    SurgeryLinks,
    attach_to_listings,
    get_distinct_id_links,
    linked_details,
    linked_reviews,
)
from surgery_atlas.operators.skew import first_per_key, skew_join
from surgery_atlas.schemas import CONTACT_FIELDS, REVIEW_FIELDS, REVIEW_KEY_FIELDS
from surgery_atlas.sources import raw_folder
from surgery_atlas.sources.versions import publish, publish_reports
from surgery_atlas.workspace import run_concurrently, stage


def merge_page_store(store: DataFrame, refetches: DataFrame, output: str) -> JobResult:
    """Publish ``<output>/site_pages`` with the latest successful response for each URL.

    A failed fetch never replaces a successful one. On equal timestamps, a refetch takes precedence
    over the stored page, and a later fetch over an earlier one. The result lists the merged pages
    with a hash of each body, the selected ``fetch_id`` and the ``action``: 'inserted', 'updated' or
    'kept'.
    """
    priority = struct(is_ok().alias("is_ok"), "fetched_at")
    best_fetch = F.max(struct(priority.alias("merit"), "fetch_id"))
    candidates = refetches.groupBy("url").agg(best_fetch.alias("best"))
    joined = candidates.join(
        store.select("url", priority.alias("stored")), "url", "left"
    )
    action = when(isnull("stored"), "inserted").when(
        col("best.merit") >= col("stored"), "updated"
    )
    changes = stage(
        joined.select("url", "best.fetch_id", action.alias("action")).dropna(),
        "winners",
    )

    upserts = sparse_lookup(refetches, changes, "fetch_id", "left_semi").dropDuplicates(
        ["fetch_id"]
    )
    unchanged = sparse_lookup(store, changes, "url", "left_anti")
    merged = unchanged.unionByName(upserts.select(*store.columns))
    published = publish(merged, f"{output}/site_pages")
    manifest = published.select(
        "url", "status", "fetched_at", sha2("html", 256).alias("html_sha256")
    )
    return JobResult(manifest.join(changes, "url", "left").fillna({"action": "kept"}))


def refresh_listings(
    listings: DataFrame, store: DataFrame, refetches: DataFrame, output: str
) -> JobResult:
    """Refresh ``<output>/saved_listings`` from each postcode's latest parseable search page.

    A postcode with no such page keeps its rows, and one whose page has no listings is removed; both
    are reported. The result is the new table with the page's ``fetched_at`` and an ``action``:
    'inserted', 'replaced' or 'kept'.
    """
    responses = store.unionByName(refetches, allowMissingColumns=True)
    valid_pages = extraction.filter_accepted(extraction.parse_search_pages(responses))
    existing = listings.select("postcode", lit("replaced").alias("action")).distinct()
    latest = first_per_key(valid_pages, ["url"], newest_first())
    upserts = latest.withColumn("postcode", extract_search_postcode()).join(
        existing, "postcode", "left"
    )
    upserts = stage(upserts.fillna({"action": "inserted"}), "fresh-pages")

    unchanged = skew_join(listings, upserts, ["postcode"], "left_anti").withColumn(
        "action", lit("kept")
    )
    refreshed = extraction.listing_rows(upserts, ["action", "fetched_at"])
    refreshed = refreshed.unionByName(unchanged, allowMissingColumns=True)
    problem = (
        when(isnull("url"), "not_refreshed").otherwise("disappeared").alias("problem")
    )
    unrefreshed = existing.join(upserts, "postcode", "left").filter(
        ~extraction.has_listings()
    )
    report_dfs = {"unrenewed_postcodes": unrefreshed.select("postcode", problem)}
    _, reports = run_concurrently(
        store.sparkSession,
        partial(
            publish, refreshed.select(*listings.columns), f"{output}/saved_listings"
        ),
        partial(publish_reports, output, report_dfs),
    )
    return JobResult(refreshed, reports)


def upsert_details(
    listings: DataFrame, details: DataFrame, pages: DataFrame, output: str
) -> JobResult:
    """Publish ``<output>/saved_details`` refreshed from each listed surgery's newest details page.

    Surgeries without a readable page keep their old rows and are reported. The result is the new
    table with an ``action``: 'inserted', 'replaced' or 'kept'.
    """
    columns = ("id", *CONTACT_FIELDS, "opening_times")
    surgeries = get_distinct_id_links(listings)
    records = linked_details(
        SurgeryLinks.of(surgeries).details_pages(pages), "url", "fetched_at"
    )
    latest = first_per_key(
        attach_to_listings(records, surgeries),
        ["id"],
        [latest_first("fetched_at"), "url"],
    )
    existing = details.select("id", lit("replaced").alias("action")).distinct()
    upserts = (
        latest.select(*columns)
        .join(existing, "id", "left")
        .fillna({"action": "inserted"})
    )
    upserts = stage(upserts, "fresh-details")

    unchanged = skew_join(details.select(*columns), upserts, ["id"], "left_anti")
    merged = upserts.unionByName(unchanged.withColumn("action", lit("kept")))
    stale_ids = surgeries.select("id").distinct().join(upserts, "id", "left_anti")
    _, reports = run_concurrently(
        pages.sparkSession,
        partial(publish, merged.drop("action"), f"{output}/saved_details"),
        partial(publish_reports, output, {"not_refreshed": stale_ids}),
    )
    return JobResult(merged, reports)


def merge_review_archive(
    listings: DataFrame, archive: DataFrame, pages: DataFrame, output: str
) -> JobResult:
    """Publish ``<output>/saved_reviews`` with new reviews added once and late replies filled in.

    Nothing is deleted. An added review has no ``row_id`` yet and was collected when its page was
    fetched. The result holds only the changes, with their ``action``: 'inserted' or 'replied'.
    """
    review_key = fingerprint("id", *REVIEW_KEY_FIELDS)
    surgeries = get_distinct_id_links(listings)
    scraped_reviews = linked_reviews(
        SurgeryLinks.of(surgeries).review_pages(pages), "fetched_at"
    )
    incoming = (
        attach_to_listings(scraped_reviews, surgeries)
        .groupBy("id", *REVIEW_KEY_FIELDS)
        .agg(
            F.max("review_response").alias("reply"),
            F.min("fetched_at").alias("collected_at"),
        )
        .withColumn("identity", review_key)
    )
    keyed_archive = archive.withColumn("identity", review_key)
    is_unanswered = isnull("review_response")
    existing = keyed_archive.groupBy("identity").agg(
        bool_or(is_unanswered).alias("awaits_reply")
    )
    action = when(isnull("awaits_reply"), "inserted").when(
        col("awaits_reply") & isnotnull("reply"), "replied"
    )
    upserts = incoming.join(existing, "identity", "left").withColumn("action", action)
    upserts = stage(upserts.filter(isnotnull("action")), "review-changes")
    inserts, updates = (
        upserts.filter(col("action") == kind) for kind in ("inserted", "replied")
    )
    renames = {"reply": "review_response"}

    replies = updates.select(col("identity").alias("awaiting"), "reply")
    with_join_key = archive.withColumn("awaiting", when(is_unanswered, review_key))
    backfilled = sparse_lookup(with_join_key, replies, "awaiting")
    backfilled = backfilled.withColumn(
        "review_response", coalesce("review_response", "reply")
    )
    merged = backfilled.unionByName(
        inserts.withColumnsRenamed(renames), allowMissingColumns=True
    )
    publish(merged.select(*archive.columns), f"{output}/saved_reviews")

    unanswered = keyed_archive.filter(is_unanswered).select("identity", "row_id")
    changes = skew_join(unanswered, updates, ["identity"], "inner")
    changes = changes.unionByName(inserts, allowMissingColumns=True).withColumnsRenamed(
        renames
    )
    return JobResult(changes.select("action", "row_id", "id", *REVIEW_FIELDS))


def consolidate_review_files(files: DataFrame, output: str) -> JobResult:
    """Publish ``<output>/consolidated_reviews`` from each surgery's latest reviews file."""
    parsed = stage(raw_folder.parse_json_files(files, "reviews"), "reviews-files")
    surgery_files = parsed.select(
        explode(array_distinct("records.id")).alias("id"), "postcode", "modified_at"
    )
    latest_files = first_per_key(
        surgery_files, ["id"], [latest_first("modified_at"), "postcode"]
    )
    reviews = raw_folder.review_rows(parsed, keep=["postcode", "modified_at"])
    reviews = reviews.select(*latest_files.columns, *REVIEW_FIELDS)
    latest_reviews = skew_join(reviews, latest_files, ["id", "postcode"], "left_semi")
    published, reports = run_concurrently(
        files.sparkSession,
        partial(publish, latest_reviews, f"{output}/consolidated_reviews"),
        partial(
            publish_reports,
            output,
            {"unreadable_files": raw_folder.unreadable_files(parsed)},
        ),
    )
    return JobResult(published, reports)
