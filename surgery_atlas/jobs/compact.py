"""Compact the fetch log by dropping responses whose content is unchanged.

Markup noise makes nearly every body differ, so responses are compared by a fingerprint of their
extracted content. Runs of identical content are detected on these narrow rows, and the bodies are
looked up last.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from surgery_atlas.functions.pages import is_ok, page_kind
from surgery_atlas.functions.text import fingerprint
from surgery_atlas.functions.times import epoch_hour
from surgery_atlas.jobs.result import JobResult
from surgery_atlas.operators import extraction
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import running
from surgery_atlas.schemas import CONTACT_FIELDS
from surgery_atlas.sources.versions import publish, publish_reports
from surgery_atlas.workspace import run_concurrently, stage

_RESPONSE_COLUMNS = ("fetch_id", "url", "page_kind", "status", "fetched_at", "reason")


def _fingerprint_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return one row per fetch, with its failure ``reason`` or its ``content`` fingerprint."""

    def hash_content(parsed: DataFrame, *content_cols: Column | str) -> DataFrame:
        digest = fingerprint(to_json(struct(*content_cols)))
        return parsed.select(*_RESPONSE_COLUMNS, digest.alias("content"))

    details = extraction.clean_details(
        extraction.parse_details_pages(fetch_log), _RESPONSE_COLUMNS
    )
    classified = fetch_log.withColumns(
        {"page_kind": page_kind(), "reason": when(~is_ok(), "fetch")}
    )
    fingerprints_by_kind = (
        hash_content(
            extraction.parse_search_pages(fetch_log), extraction.page_listings()
        ),
        hash_content(details, *CONTACT_FIELDS, sort_array("opening_times")),
        hash_content(
            extraction.parse_review_pages(fetch_log), extraction.page_reviews()
        ),
        hash_content(classified.filter(col("page_kind") == "other"), sha2("html", 256)),
    )
    return reduce(DataFrame.union, fingerprints_by_kind).distinct()


def _group_content_runs(fingerprints: DataFrame) -> DataFrame:
    """Group each URL's runs of equal content into numbered versions, with their first response."""
    order_cols = ["fetched_at", "fetch_id"]
    running_by_url = partial(
        running, keys=["url"], order=order_cols, block=epoch_hour("fetched_at")
    )
    lag_agg = {"previous": (F.max, struct(*order_cols, "content"))}
    lagged = stage(
        running_by_url(fingerprints, totals=lag_agg, include_own=False),
        "readings-in-order",
    )
    has_changed = ~col("content").eqNullSafe(col("previous.content"))
    return (
        running_by_url(lagged, totals={"version": (F.sum, has_changed.cast("bigint"))})
        .groupBy("url", col("version").cast("int").alias("version"), "page_kind")
        .agg(
            min_by("fetch_id", struct(*order_cols)).alias("fetch_id"),
            F.min("fetched_at").alias("fetched_at"),
            count("*").alias("num_responses"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def compact_fetch_log(fetch_log: DataFrame, output: str) -> JobResult:
    """Publish ``<output>/page_refetches`` with the first response of each run of equal content.

    Failed and unparseable responses are reported and don't end a run. Returns one row per run.
    """
    fingerprints = stage(_fingerprint_fetches(fetch_log), "readings")
    runs = stage(_group_content_runs(fingerprints.filter(isnull("reason"))), "runs")
    compacted = sparse_lookup(fetch_log, runs, "fetch_id", "left_semi").dropDuplicates(
        ["fetch_id"]
    )
    rejected = fingerprints.filter(isnotnull("reason")).select(*_RESPONSE_COLUMNS)
    published, reports = run_concurrently(
        fetch_log.sparkSession,
        partial(publish, compacted, f"{output}/page_refetches"),
        partial(publish_reports, output, {"set_aside": rejected}),
    )
    digests = published.select("fetch_id", sha2("html", 256).alias("html_sha256"))
    *base_cols, num_responses, last_seen_at = runs.columns
    joined = runs.join(digests, "fetch_id")
    return JobResult(
        joined.select(*base_cols, "html_sha256", num_responses, last_seen_at), reports
    )
