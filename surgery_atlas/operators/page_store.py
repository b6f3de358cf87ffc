"""Report on the health of the page store and fetch log without parsing HTML."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)

from surgery_atlas.functions.pages import (
    http_status,
    is_ok,
    page_kind,
    search_url,
    explode_surgery_pages,
)
from surgery_atlas.functions.times import epoch_hour
from surgery_atlas.operators.requests import postcode_demand
from surgery_atlas.operators.skew import skew_join, running
from surgery_atlas.workspace import checkpoint


def inventory(pages: DataFrame) -> DataFrame:
    """Aggregate stored page counts, sizes and fetch times by page kind and HTTP status."""
    size = coalesce(octet_length("html"), lit(0)).cast("bigint")
    return pages.groupBy(
        page_kind().alias("page_kind"), http_status().alias("status")
    ).agg(
        count("*").alias("num_pages"),
        count_if(isnull("html")).alias("num_without_body"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def resolve_links(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each linked page as 'ok', 'failed' or 'missing' and count referencing listings."""
    links = listings.groupBy("nhs_url").agg(
        count("*").alias("num_listings"),
        count_distinct("postcode").alias("num_postcodes"),
    )
    page_states = pages.select(
        "url", when(is_ok(), "ok").otherwise("failed").alias("state"), "fetched_at"
    )
    return (
        links.select(explode_surgery_pages(), "num_listings", "num_postcodes")
        .join(page_states, "url", "left")
        .fillna({"state": "missing"})
        .select(
            "url", "page_kind", "state", "fetched_at", "num_listings", "num_postcodes"
        )
    )


def refetch_plan(
    requests: DataFrame,
    listings: DataFrame,
    responses: DataFrame,
    freshness_cutoff: datetime,
) -> DataFrame:
    """Return pages required by the requests with no successful fetch since ``freshness_cutoff``.

    Postcodes with saved listings require their surgeries' pages; others require their search page.
    """
    demand = postcode_demand(requests).select("postcode", "num_requests")
    links = listings.select("postcode", "nhs_url").distinct()
    required_surgery_pages = (
        skew_join(links, demand, ["postcode"], "inner")
        .groupBy("nhs_url")
        .agg(
            F.sum("num_requests").alias("num_requests"),
            count("*").alias("num_postcodes"),
        )
        .select(explode_surgery_pages(), "num_requests", "num_postcodes")
    )
    unmatched_postcodes = demand.join(
        listings.select("postcode").distinct(), "postcode", "left_anti"
    )
    required_search_pages = unmatched_postcodes.select(
        search_url(), lit("search"), "num_requests", lit(1)
    )
    last_success = (
        responses.filter(is_ok())
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    return (
        required_surgery_pages.union(required_search_pages)
        .join(last_success, "url", "left")
        .filter(isnull("last_ok_at") | (col("last_ok_at") < freshness_cutoff))
        .select("url", "page_kind", "last_ok_at", "num_requests", "num_postcodes")
    )


def find_fetch_outages(fetches: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of consecutive failed fetches per URL, with the recovery time if there is one.

    Failures are grouped into outages by the next successful fetch of the same URL.
    """
    attempts = fetches.select(
        "url", "fetched_at", "fetch_id", "status", is_ok().alias("is_ok")
    )
    sort_key = struct("fetched_at", "fetch_id")
    with_next_success = running(
        checkpoint(attempts.distinct()),
        keys=["url"],
        order=["fetched_at", "fetch_id"],
        block=epoch_hour("fetched_at"),
        totals={"next_success": (F.min, when(col("is_ok"), sort_key))},
        backwards=True,
    )
    return (
        with_next_success.filter(~col("is_ok"))
        .groupBy("url", "next_success")
        .agg(
            min_by("fetch_id", sort_key).alias("first_fetch_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_failed_at"),
            count("*").alias("num_failures"),
            max_by("status", sort_key).alias("last_status"),
        )
        .filter(col("num_failures") >= min_failures)
        .withColumn("recovered_at", col("next_success.fetched_at"))
        .drop("next_success")
    )
