"""Monitoring and maintenance queries for the page store and the fetch log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.functions.pages import SEARCH_PREFIX
from surgery_atlas.jobs import compact
from surgery_atlas.jobs.merge import merge_page_store
from surgery_atlas.operators import page_store
from surgery_atlas.plans.shared_sql import (
    FETCHES_CTE,
    IS_OK_EXPR,
    PAGE_KIND_EXPR,
    REQUESTS_CTE,
    SURGERY_PAGES,
)
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import scratch_folder

_RESPONSES_CTE = """responses AS (
    SELECT * FROM site_pages UNION ALL BY NAME SELECT * FROM page_refetches)"""


def page_store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stored page counts, sizes and fetch times by page kind and status."""
    return page_store.inventory(read_table(spark, data_dir, "site_pages"))


PAGE_STORE_INVENTORY_SQL = f"""
SELECT {PAGE_KIND_EXPR} AS page_kind, coalesce(status, 200) AS status, count(*) AS num_pages,
       count(*) - count(html) AS num_without_body,
       coalesce(sum(strlen(html)), 0)::BIGINT AS total_bytes,
       coalesce(max(strlen(html)), 0) AS max_bytes,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM site_pages GROUP BY 1, 2
"""


def resolve_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page linked from saved listings as ok, failed or missing in the store."""
    return page_store.resolve_links(
        *read_tables(spark, data_dir, "saved_listings", "site_pages")
    )


RESOLVE_LINKED_PAGES_SQL = f"""
WITH links AS (
    SELECT nhs_url || suffix AS url, page_kind, count(*) AS num_listings,
           count(DISTINCT postcode) AS num_postcodes
    FROM saved_listings, {SURGERY_PAGES} GROUP BY 1, 2)
SELECT url, page_kind,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN {IS_OK_EXPR} THEN 'ok'
            ELSE 'failed' END AS state,
       fetched_at, num_listings, num_postcodes
FROM links LEFT JOIN site_pages USING (url)
"""


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    stale_before: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """List pages the next collection needs that have no successful fetch since ``stale_before``."""
    requests, listings = read_tables(
        spark, data_dir, "postcode_requests", "saved_listings"
    )
    pages, refetches = read_tables(spark, data_dir, "site_pages", "page_refetches")
    responses = pages.unionByName(refetches.drop("fetch_id"))
    return page_store.refetch_plan(requests, listings, responses, stale_before)


REFETCH_PLAN_SQL = f"""
WITH {REQUESTS_CTE}, {_RESPONSES_CTE},
needs AS (
    SELECT request_id, postcode, nhs_url || suffix AS url, page_kind
    FROM requests JOIN saved_listings USING (postcode), {SURGERY_PAGES}
    UNION ALL
    SELECT request_id, postcode, '{SEARCH_PREFIX}' || postcode, 'search'
    FROM requests ANTI JOIN saved_listings USING (postcode)),
last_ok AS (SELECT url, max(fetched_at) AS last_ok_at FROM responses WHERE {IS_OK_EXPR} GROUP BY url)
SELECT url, page_kind, last_ok_at, count(DISTINCT request_id) AS num_requests,
       count(DISTINCT postcode) AS num_postcodes
FROM needs LEFT JOIN last_ok USING (url)
WHERE postcode <> '' AND (last_ok_at IS NULL OR last_ok_at < '2025-05-01 00:00:00+00')
GROUP BY 1, 2, 3
"""


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive fetch failures per URL to distinguish transient outages from dead links."""
    return page_store.find_fetch_outages(read_table(spark, data_dir, "page_refetches"))


FETCH_OUTAGES_SQL = f"""
WITH {FETCHES_CTE},
ordered AS (
    SELECT *, {IS_OK_EXPR} AS ok, count(*) FILTER ({IS_OK_EXPR}) OVER by_time AS successes,
           row_number() OVER by_time AS nth, lead(fetched_at) OVER by_time AS next_at
    FROM fetches WINDOW by_time AS (PARTITION BY url ORDER BY fetched_at, fetch_id))
SELECT url, first(fetch_id ORDER BY nth) AS first_fetch_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS num_failures,
       last(status ORDER BY nth) AS last_status, last(next_at ORDER BY nth) AS recovered_at
FROM ordered WHERE NOT ok GROUP BY url, successes HAVING count(*) >= 2
"""


def merge_refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetch log into the page store and return the resulting record for each URL."""
    pages, refetches = read_tables(spark, data_dir, "site_pages", "page_refetches")
    merged = merge_page_store(pages, refetches, scratch_folder(spark, "merged")).rows
    return merged.select(
        "url", "status", "fetched_at", "fetch_id", "html_sha256", "action"
    )


MERGE_REFETCHED_PAGES_SQL = f"""
WITH {_RESPONSES_CTE}
SELECT url, status, fetched_at, fetch_id, sha256(html) AS html_sha256,
       CASE WHEN url NOT IN (SELECT url FROM site_pages) THEN 'inserted'
            WHEN fetch_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM responses
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY {IS_OK_EXPR} DESC, fetched_at DESC, fetch_id DESC NULLS LAST) = 1
"""


def compact_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only responses with changed content and return each version's validity period."""
    fetch_log = read_table(spark, data_dir, "page_refetches")
    return compact.compact_fetch_log(fetch_log, scratch_folder(spark, "compacted")).rows
