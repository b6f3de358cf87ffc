"""Expressions for postcodes, the directory's URL scheme and HTTP response validation."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    replace,
    struct,
    substr,
    when,
)

from surgery_atlas.functions.text import strip_required_suffix
from surgery_atlas.functions.times import latest_first

# The directory's URL scheme: a search page per postcode, and two pages under each surgery's URL.
SEARCH_PREFIX = "https://www.directory.example/service-search/find-a-gp/results/"
SURGERY_PAGE_SUFFIXES = {
    "details": "/contact-details-and-opening-times",
    "reviews": "/ratings-and-reviews",
}
SEARCH_PREFIX_SETTING = "spark.surgeryAtlas.searchPrefix"


def search_prefix() -> str:
    """Return the search URL prefix, which the session config can override for another site."""
    return SparkSession.active().conf.get(SEARCH_PREFIX_SETTING, SEARCH_PREFIX)


def normalize_postcode(postcode: Column | str = "postcode") -> Column:
    """Remove spaces only, since case and other characters are significant to the directory."""
    return replace(postcode, lit(" "), lit(""))


def search_url(postcode: Column | str = "postcode") -> Column:
    """Build the search page URL for a postcode."""
    return concat(lit(search_prefix()), postcode)


def extract_search_postcode() -> Column:
    """Extract the postcode from a search page's ``url``."""
    return substr("url", lit(len(search_prefix()) + 1))


def surgery_page_url(kind: str) -> Column:
    """Build the 'details' or 'reviews' page URL from ``nhs_url``, without resolving links."""
    return concat("nhs_url", lit(SURGERY_PAGE_SUFFIXES[kind]))


def extract_surgery_url(kind: str) -> Column:
    """Extract the base ``nhs_url`` from the ``url`` of a 'details' or 'reviews' page."""
    return strip_required_suffix(col("url"), SURGERY_PAGE_SUFFIXES[kind])


def explode_surgery_pages() -> Column:
    """Explode ``nhs_url`` into a ``(url, page_kind)`` row for each of its two pages."""
    pages = [
        struct(surgery_page_url(kind).alias("url"), lit(kind).alias("page_kind"))
        for kind in SURGERY_PAGE_SUFFIXES
    ]
    return inline(array(*pages))


def is_page_kind(kind: str) -> Column:
    """Check whether ``url`` matches the page kind, in a form that allows predicate pushdown."""
    is_search = col("url").startswith(search_prefix())
    if kind == "search":
        return is_search
    return ~is_search & col("url").endswith(SURGERY_PAGE_SUFFIXES[kind])


def page_kind() -> Column:
    """Classify ``url`` as 'search', 'details', 'reviews' or 'other'."""
    kind_expr = when(is_page_kind("search"), "search")
    for kind, suffix in SURGERY_PAGE_SUFFIXES.items():
        kind_expr = kind_expr.when(col("url").endswith(suffix), kind)
    return kind_expr.otherwise("other")


def http_status() -> Column:
    """Return ``status``, defaulting to 200 when null."""
    return coalesce("status", lit(200))


def is_ok() -> Column:
    """Check that the response has a non-null body and no HTTP error status."""
    return col("html").isNotNull() & ~http_status().between(400, 599)


def newest_first() -> list[Column]:
    """Return newest-first response sort keys. On ties, stored pages (null fetch id) sort last."""
    return [latest_first("fetched_at"), isnull("fetch_id"), bitwise_not("fetch_id")]
