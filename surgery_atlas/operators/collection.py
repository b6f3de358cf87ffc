"""Page store lookups: search pages by postcode, and details and reviews pages by listing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from surgery_atlas.functions.pages import (
    is_page_kind,
    search_url,
    extract_search_postcode,
    explode_surgery_pages,
    extract_surgery_url,
)
from surgery_atlas.operators import extraction
from surgery_atlas.operators.bloom import build_bloom_filter, apply_bloom_filter
from surgery_atlas.operators.requests import requested_postcodes
from surgery_atlas.operators.skew import skew_join, salted_join
from surgery_atlas.schemas import REVIEW_FIELDS
from surgery_atlas.workspace import checkpoint, run_concurrently, stage


def filter_linked_pages(
    pages: DataFrame, kind: str, bloom_filter: DataFrame
) -> DataFrame:
    """Prefilter the store to the linked pages of one kind, before parsing and without a shuffle.

    ``bloom_filter`` comes from ``build_bloom_filter``, keyed by postcode for search pages and by
    surgery URL otherwise. It has no false negatives. False positives increase as it fills up, and
    the caller's exact join removes them.
    """
    lookup_key = (
        extract_search_postcode() if kind == "search" else extract_surgery_url(kind)
    )
    return apply_bloom_filter(
        pages.filter(is_page_kind(kind)), lookup_key, bloom_filter
    )


def page_problems(required_urls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the required URLs whose page is 'missing' or was rejected at 'fetch' or 'parse'."""
    stored = parsed.select("url", "status", "reason", lit(True).alias("is_stored"))
    reason = when(isnull("is_stored"), "missing").otherwise(col("reason"))
    problems = required_urls.join(stored, "url", "left").withColumn("reason", reason)
    return problems.filter(isnotnull("reason")).select(
        "url", "page_kind", "status", "reason"
    )


@dataclass(frozen=True)
class ListingSearchResult:
    """The result of looking up listings for a set of postcodes."""

    unseen: DataFrame
    search_pages: DataFrame
    reused: DataFrame | None

    def extracted(self) -> DataFrame:
        """Return the listings extracted from the search pages of previously unseen postcodes."""
        return extraction.listing_rows(self.search_pages)

    def listings(self) -> DataFrame:
        """Return the listings for all postcodes, with their ``source``: 'saved' or 'page'."""
        listings = self.extracted().withColumn("source", lit("page"))
        if self.reused is None:
            return listings
        return listings.unionByName(self.reused.withColumn("source", lit("saved")))

    def page_problems(self) -> DataFrame:
        """Return the required search pages that are missing or rejected."""
        required_urls = self.unseen.select(
            search_url().alias("url"), lit("search").alias("page_kind")
        )
        return page_problems(required_urls, self.search_pages)

    def without_results(self) -> DataFrame:
        """Return postcodes with no listings and a reason: 'missing', 'fetch', 'parse' or 'empty'."""
        outcomes = self.search_pages.select(
            extract_search_postcode().alias("postcode"),
            coalesce("reason", lit("empty")).alias("reason"),
            extraction.has_listings().alias("has_listings"),
        )
        searched = self.unseen.join(outcomes, "postcode", "left")
        searched = searched.fillna({"reason": "missing", "has_listings": False})
        return searched.filter(~col("has_listings")).select("postcode", "reason")


def search_listings(
    postcodes: DataFrame, pages: DataFrame, saved: DataFrame | None = None
) -> ListingSearchResult:
    """Reuse ``saved`` listings, which never expire, and parse only the other postcodes' pages."""
    requested = unseen = requested_postcodes(postcodes)
    reused = None
    if saved is not None:
        reused = skew_join(saved, requested, ["postcode"], "left_semi")
        unseen = requested.join(
            saved.select("postcode").distinct(), "postcode", "left_anti"
        )
    unseen = checkpoint(unseen)
    candidate_pages = filter_linked_pages(
        pages, "search", build_bloom_filter(unseen, "postcode")
    )
    parsed = extraction.parse_search_pages(
        candidate_pages.select("url", "html", "status")
    )
    parsed = parsed.join(
        unseen, extract_search_postcode() == col("postcode"), "left_semi"
    )
    return ListingSearchResult(unseen, stage(parsed, "search-pages"), reused)


@dataclass(frozen=True)
class SurgeryLinks:
    """Surgery URLs from a set of listings, deduplicated so that each page is parsed once."""

    urls: DataFrame
    wanted: DataFrame

    @classmethod
    def of(cls, listings: DataFrame) -> SurgeryLinks:
        """Build from the listings' distinct non-null ``nhs_url`` values."""
        urls = checkpoint(listings.select("nhs_url").dropna().distinct())
        return cls(urls, build_bloom_filter(urls, "nhs_url"))

    def needed(self) -> DataFrame:
        """Return the ``url`` and ``page_kind`` of each surgery's details and reviews pages."""
        return self.urls.select(explode_surgery_pages())

    def details_pages(self, pages: DataFrame) -> DataFrame:
        """Parse the linked details pages."""
        return extraction.parse_details_pages(
            filter_linked_pages(pages, "details", self.wanted)
        )

    def review_pages(
        self, pages: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
    ) -> DataFrame:
        """Parse the linked reviews pages."""
        return extraction.parse_review_pages(
            filter_linked_pages(pages, "reviews", self.wanted), fields
        )


def linked_details(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract records from parsed details pages, keyed by the surgery's ``nhs_url``."""
    return extraction.details_rows(
        parsed, [extract_surgery_url("details").alias("nhs_url"), *passthrough_cols]
    )


def linked_reviews(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract records from parsed reviews pages, keyed by the surgery's ``nhs_url``."""
    return extraction.review_rows(
        parsed, [extract_surgery_url("reviews").alias("nhs_url"), *passthrough_cols]
    )


def get_distinct_id_links(listings: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``nhs_url``) pairs in which neither is null."""
    return listings.select("id", "nhs_url").dropna().distinct()


def attach_to_listings(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Join records to their listings on ``nhs_url``, because pages contain no surgery id.

    A URL can have very many listings and its records are wide, so the join is salted.
    """
    return salted_join(listings, records, ["nhs_url"])


@dataclass(frozen=True)
class SurgeryRecords:
    """Details and reviews keyed by ``nhs_url``, plus the missing or rejected pages."""

    details: DataFrame
    reviews: DataFrame
    page_problems: DataFrame


def follow_links(
    listings: DataFrame, pages: DataFrame, review_fields: Sequence[str] = REVIEW_FIELDS
) -> SurgeryRecords:
    """Parse each listed surgery's details and reviews pages. Either can fail independently."""
    links = SurgeryLinks.of(listings)

    def stage_linked_pages(parsed: DataFrame, kind: str) -> DataFrame:
        linked = parsed.join(
            links.urls, extract_surgery_url(kind) == col("nhs_url"), "left_semi"
        )
        return stage(linked, f"{kind}-pages")

    details, reviews = run_concurrently(
        pages.sparkSession,
        lambda: stage_linked_pages(links.details_pages(pages), "details"),
        lambda: stage_linked_pages(links.review_pages(pages, review_fields), "reviews"),
    )
    parsed = details.unionByName(reviews, allowMissingColumns=True)
    return SurgeryRecords(
        linked_details(details),
        linked_reviews(reviews),
        page_problems(links.needed(), parsed),
    )
