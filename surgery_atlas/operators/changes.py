"""Change detection between saved data and pages, and between successive fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from surgery_atlas.functions.hours import hours_for_day
from surgery_atlas.functions.pages import extract_search_postcode, extract_surgery_url
from surgery_atlas.functions.text import fingerprint
from surgery_atlas.functions.times import epoch_hour, utc_date
from surgery_atlas.operators import extraction
from surgery_atlas.operators.bloom import build_bloom_filter
from surgery_atlas.operators.collection import filter_linked_pages
from surgery_atlas.operators.listings import deduplicate_listings
from surgery_atlas.operators.skew import skew_join, running
from surgery_atlas.schemas import (
    LISTING_FIELDS,
    REVIEW_FIELDS,
    REVIEW_KEY_FIELDS,
    WEEKDAYS,
)
from surgery_atlas.workspace import checkpoint, stage

_COMPARED_FIELDS = sorted(set(LISTING_FIELDS) - {"id"})


def listing_changes(saved: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the surgeries 'added', 'removed' or 'changed' relative to the saved listings.

    Only saved postcodes with an accepted search page are compared.
    """
    postcodes = saved.select("postcode").distinct()
    candidate_pages = filter_linked_pages(
        pages, "search", build_bloom_filter(saved, "postcode")
    )
    parsed = extraction.filter_accepted(extraction.parse_search_pages(candidate_pages))
    parsed = parsed.join(
        postcodes, extract_search_postcode() == col("postcode"), "left_semi"
    )
    parsed = stage(parsed, "search-pages")
    parsed_postcodes = parsed.select(extract_search_postcode().alias("postcode"))

    def build_snapshot(listings: DataFrame, name: str) -> DataFrame:
        values = struct("position", *_COMPARED_FIELDS).alias(name)
        return deduplicate_listings(listings).select("postcode", "id", values)

    before = build_snapshot(
        skew_join(saved, parsed_postcodes, ["postcode"], "left_semi"), "old"
    )
    after = build_snapshot(extraction.listing_rows(parsed), "new")
    old, new = col("old"), col("new")
    changed_fields = (
        when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_FIELDS
    )
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changes = before.join(after, ["postcode", "id"], "full").select(
        "postcode",
        "id",
        change.alias("change"),
        when(change == "changed", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        old["position"].alias("old_position"),
        new["position"].alias("new_position"),
    )
    return changes.filter(~col("changed_fields").eqNullSafe(""))


def opening_times_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of opening hours per details page and weekday.

    ``responses`` has a ``fetch_id``, null for a stored page. The highest ``fetch_id`` breaks
    timestamp ties. Rejected responses are skipped and don't close a validity period. One scan finds
    the next observation for each row; a second counts the preceding changes to assign its version.
    """
    parsed = extraction.parse_details_pages(responses)
    details = extraction.details_rows(parsed, ["url", "fetched_at", "fetch_id"])
    week = struct(
        *(hours_for_day(col("opening_times"), day).alias(day) for day in WEEKDAYS)
    )
    latest_hours = max_by(week, struct("fetch_id")).alias("week")
    observations = checkpoint(details.groupBy("url", "fetched_at").agg(latest_hours))
    window_args = {
        "keys": ["url"],
        "order": ["fetched_at"],
        "block": epoch_hour("fetched_at"),
    }
    next_agg = {"next": (F.min, struct("fetched_at", "week"))}
    with_next = running(
        observations, **window_args, totals=next_agg, backwards=True, include_own=False
    )

    def differs_from_next(day: str) -> Column:
        return ~col("week")[day].eqNullSafe(col("next.week")[day])

    change_counts = {
        day: (F.sum, differs_from_next(day).cast("bigint")) for day in WEEKDAYS
    }
    versioned = running(
        with_next, **window_args, totals=change_counts, include_own=False
    )
    day_structs = [
        struct(
            lit(day).alias("day"),
            (coalesce(day, lit(0)) + 1).cast("int").alias("version"),
            col("week")[day].alias("hours"),
            when(differs_from_next(day), col("next.fetched_at")).alias("valid_to"),
        )
        for day in WEEKDAYS
    ]
    return (
        versioned.select("url", "fetched_at", inline(array(*day_structs)))
        .groupBy("url", "day", "version", "hours")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            count("*").alias("num_observations"),
        )
    )


def _fingerprint_page_reviews(responses: DataFrame) -> DataFrame:
    """Reduce each accepted page to fingerprints of all its ``reviews`` and those ``answered``."""
    passthrough_cols = responses.drop("html", "status").columns
    parsed = extraction.filter_accepted(extraction.parse_review_pages(responses))

    def summarise_review(review: Column) -> Column:
        review_hash = F.hex(
            fingerprint(*(review[field] for field in REVIEW_KEY_FIELDS))
        )
        is_answered = review.review_response.isNotNull()
        return struct(review_hash.alias("identity"), is_answered.alias("answered"))

    pages = parsed.withColumn(
        "items", transform(extraction.page_reviews(), summarise_review)
    )
    return pages.select(
        *passthrough_cols,
        col("items.identity").alias("reviews"),
        F.filter("items", lambda item: item.answered).identity.alias("answered"),
    )


def review_page_changes(pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """Count the added, removed, retained and newly answered reviews of each stored page.

    Each page is compared with its latest accepted refetch, provided that the refetch is newer.
    """
    latest = F.max(struct("fetched_at", "fetch_id", "reviews", "answered"))
    refetched = (
        _fingerprint_page_reviews(refetches).groupBy("url").agg(latest.alias("new"))
    )
    links = refetches.select(extract_surgery_url("reviews").alias("nhs_url"))
    stored = _fingerprint_page_reviews(
        filter_linked_pages(pages, "reviews", build_bloom_filter(links, "nhs_url"))
    )
    newly_answered = array_except("new.answered", "answered")
    review_sets = {
        "num_new": array_except("new.reviews", "reviews"),
        "num_gone": array_except("reviews", "new.reviews"),
        "num_kept": array_intersect("reviews", "new.reviews"),
        "num_newly_answered": array_intersect("reviews", newly_answered),
    }
    counts = (
        size(reviews).cast("bigint").alias(name)
        for name, reviews in review_sets.items()
    )
    page_pairs = stored.join(refetched, "url").filter(
        col("new.fetched_at") > col("fetched_at")
    )
    return page_pairs.select("url", "new.fetch_id", *counts)


def detect_markup_drift(
    fetches: DataFrame, baseline_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each review field's daily fill rate with a trailing baseline and flag drift.

    A site redesign breaks selectors silently; the only symptom is a field becoming null.
    """

    def count_non_null(field: str) -> Column:
        return size(array_compact(col("reviews")[field])).alias(field)

    parsed = extraction.parse_review_pages(fetches).filter(
        array_size("review_items") > 0
    )
    per_fetch = parsed.withColumn("reviews", extraction.page_reviews()).select(
        "fetch_id",
        utc_date("fetched_at").alias("fetch_date"),
        size("reviews").alias("num_items"),
        *map(count_non_null, REVIEW_FIELDS),
    )
    daily_counts = (
        per_fetch.distinct()
        .groupBy("fetch_date")
        .agg(*(F.sum(name).alias(name) for name in ("num_items", *REVIEW_FIELDS)))
        .unpivot(
            ["fetch_date", "num_items"], list(REVIEW_FIELDS), "field", "num_filled"
        )
        .select("fetch_date", "field", "num_items", "num_filled")
    )
    # Aggregation leaves one row per day and field, so the window partitions stay small.
    field_window = Window.partitionBy("field").orderBy(unix_date("fetch_date"))
    lookback = field_window.rangeBetween(-baseline_days, -1)
    rates = daily_counts.withColumns(
        {
            "fill_rate": col("num_filled") / col("num_items"),
            "baseline_rate": F.sum("num_filled").over(lookback)
            / F.sum("num_items").over(lookback),
        }
    )
    has_drifted = col("fill_rate") < col("baseline_rate") * min_ratio
    return rates.withColumn("drifted", coalesce(has_drifted, lit(False)))
