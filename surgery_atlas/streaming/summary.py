"""Incrementally update the summary as search, details and reviews pages arrive in any order.

Two tables are upserted. The first holds the fields the summary needs from each URL's latest page.
The second holds each postcode's summary rows as one array, bounded by the size of a search page, so
replacing the array also deletes stale rows. Each batch scans the first table and shuffles only the
rows needed for the affected postcodes.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from surgery_atlas.functions.pages import (
    newest_first,
    extract_search_postcode,
    explode_surgery_pages,
    extract_surgery_url,
)
from surgery_atlas.operators import extraction
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import first_per_key, skew_join
from surgery_atlas.operators.summary import summarise
from surgery_atlas.schemas import SUMMARY_COLUMNS
from surgery_atlas.sources.versions import latest_version
from surgery_atlas.streaming.sinks import (
    read_upserted,
    start,
    read_unmerged,
    upsert_batch,
)
from surgery_atlas.workspace import releasing_scratch, run_concurrently, stage

_RESPONSE_COLUMNS = ("url", "page_kind", "fetched_at", "fetch_id", "status", "reason")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses by page kind into ``listings``, website and opening times, or ``ratings``."""
    listings = extraction.page_listings()
    ratings = extraction.page_reviews(["rating"])
    details = extraction.clean_details(
        extraction.parse_details_pages(responses), _RESPONSE_COLUMNS
    )
    parsed_by_kind = (
        extraction.parse_search_pages(responses).select(
            *_RESPONSE_COLUMNS, listings.alias("listings")
        ),
        details.select(*_RESPONSE_COLUMNS, "website", "opening_times"),
        extraction.parse_review_pages(responses, ["rating"]).select(
            *_RESPONSE_COLUMNS, ratings.alias("ratings")
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parsed_by_kind
    )


def _linked_urls(pages: DataFrame) -> DataFrame:
    """Return one row per ``search_url`` and details or reviews ``url`` linked from its listings."""
    nhs_url = explode("listings.nhs_url").alias("nhs_url")
    listing_urls = pages.select(col("url").alias("search_url"), nhs_url)
    return listing_urls.select("search_url", explode_surgery_pages())


def _split_by_kind(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``pages`` into search pages and surgery (details and reviews) pages."""
    is_search = col("page_kind") == "search"
    return pages.filter(is_search), pages.filter(~is_search)


def _get_latest_pages(accepted: DataFrame) -> DataFrame:
    """Return the latest page for each URL.

    Search pages are deduplicated separately and on different keys, so they are written to separate
    files. A scan for either group can then skip the other using file statistics.
    """
    searches, surgery_pages = _split_by_kind(accepted)
    searches = first_per_key(searches, ["url"], newest_first())
    return searches.union(
        first_per_key(surgery_pages, ["page_kind", "url"], newest_first())
    )


def _get_affected_searches(searches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return all versions of the search pages that are in ``accepted`` or link to a page in it."""
    search_urls, surgery_urls = (
        pages.select("url") for pages in _split_by_kind(accepted)
    )
    affected_links = sparse_lookup(
        _linked_urls(searches), surgery_urls.distinct(), "url", "left_semi"
    )
    affected_urls = stage(
        search_urls.union(affected_links.select("search_url")).distinct(), "urls"
    )
    return sparse_lookup(searches, affected_urls, "url", "left_semi")


def _get_latest_surgery_pages(pages: DataFrame) -> DataFrame:
    """Return the latest ``details`` and ``reviews`` page per ``nhs_url``, or null if missing."""
    page_kind = col("page_kind")

    def get_latest_page(kind: str, *columns: str) -> Column:
        sort_key = when(page_kind == kind, struct(*newest_first()))
        return min_by(struct("fetched_at", *columns), sort_key).alias(kind)

    nhs_url = when(page_kind == "details", extract_surgery_url("details")).otherwise(
        extract_surgery_url("reviews")
    )
    return pages.groupBy(nhs_url.alias("nhs_url")).agg(
        get_latest_page("details", "website", "opening_times"),
        get_latest_page("reviews", "ratings"),
    )


def _build_summaries(searches: DataFrame, surgeries: DataFrame) -> DataFrame:
    """Return each search page's ``postcode`` with its summary ``rows``, or null if it has none."""
    searches = searches.select(
        extract_search_postcode().alias("postcode"), "listings", "fetched_at"
    )
    # A postcode's listings fit on one page, so a window count is safe and avoids a second scan.
    num_listings = count("*").over(Window.partitionBy("postcode", "id"))
    summary = summarise(
        searches.select("postcode", inline("listings")).withColumn(
            "num_listings", num_listings
        ),
        surgeries.filter(isnotnull("details")).select("nhs_url", "details.*"),
        surgeries.select("nhs_url", inline("reviews.ratings")),
        ["nhs_url"],
    )
    updated_at = greatest("details.fetched_at", "reviews.fetched_at").alias(
        "updated_at"
    )
    update_times = surgeries.select("nhs_url", updated_at)
    rows = collect_list(struct("position", *SUMMARY_COLUMNS, "updated_at")).alias(
        "rows"
    )
    rows_by_postcode = (
        skew_join(summary, update_times, ["nhs_url"]).groupBy("postcode").agg(rows)
    )
    return searches.drop("listings").join(rows_by_postcode, "postcode", "left")


def _ingest_responses(responses: DataFrame, version: int, output: str) -> None:
    """Write ``version`` of the pages and quarantine tables, then of the summary table."""
    spark = responses.sparkSession
    pages_table = f"{output}/current_pages"
    quarantine_table = f"{output}/rejected_responses"
    with releasing_scratch(spark):
        parsed = stage(_parse_responses(responses), "digests")
        accepted = extraction.filter_accepted(parsed).drop("status", "reason")
        rejected = (
            parsed.filter(isnotnull("reason")).select(*_RESPONSE_COLUMNS).distinct()
        )
        run_concurrently(
            spark,
            partial(
                upsert_batch,
                _get_latest_pages(accepted),
                version,
                pages_table,
                ["url"],
                newest_first(),
            ),
            partial(
                upsert_batch, rejected, version, quarantine_table, ["url", "fetch_id"]
            ),
        )
        searches, surgery_pages = _split_by_kind(read_unmerged(spark, pages_table))
        searches = searches.select("url", "fetched_at", "fetch_id", "listings")
        # The initial load (version 0) affects every postcode, so it skips the lookups.
        if version:
            searches = _get_affected_searches(searches, accepted)
        searches = stage(
            first_per_key(searches, ["url"], newest_first()), "search-pages"
        )
        if version:
            linked_urls = _linked_urls(searches).select("url").distinct()
            surgery_pages = sparse_lookup(
                surgery_pages, linked_urls, "url", "left_semi"
            )
        summaries = _build_summaries(
            searches, stage(_get_latest_surgery_pages(surgery_pages), "surgeries")
        )
        upsert_batch(summaries, version, f"{output}/live_summary", ["postcode"])


def maintain_summary(
    fetches: DataFrame, store: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``<output>/live_summary`` from the latest valid page for each URL.

    The page ``store`` is loaded once, before the first batch. Rejected responses are upserted into
    ``<output>/rejected_responses``. The query is stateless and batches are safe to replay.
    """
    if not latest_version(store.sparkSession, f"{output}/live_summary"):
        _ingest_responses(
            store.withColumn("fetch_id", lit(None).cast("bigint")), 0, output
        )
    writer = fetches.writeStream.foreachBatch(
        lambda batch_df, batch_id: _ingest_responses(batch_df, batch_id + 1, output)
    )
    return start(writer, output, "live_summary", interval)


def stored_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``maintain_summary``; ``updated_at`` is each row's latest fetch time."""
    summaries = read_upserted(spark, f"{output}/live_summary", ["postcode"])
    rows = summaries.select("postcode", "fetched_at", inline("rows"))
    return rows.withColumn("updated_at", greatest("updated_at", "fetched_at")).drop(
        "fetched_at"
    )
