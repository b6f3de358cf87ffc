"""Build the summary by enriching listings with websites, opening times and review metrics.

``keys`` is the join key for details and reviews: ``id`` for the saved tables, ``postcode`` and
``id`` for per-postcode files (which repeat a surgery under every postcode that lists it), and
``nhs_url`` for records extracted directly from pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from surgery_atlas.functions.hours import weekday_hours
from surgery_atlas.operators.listings import with_listing_count
from surgery_atlas.operators.skew import skew_join, filter_unique_keys
from surgery_atlas.schemas import HOURS_COLUMNS, METRIC_COLUMNS, SUMMARY_COLUMNS


def metric_aggregates() -> list[Column]:
    """Return the review metric expressions. Only the review count includes unrated reviews."""
    return [
        count("*").alias("num_reviews"),
        avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ]


def review_metrics(reviews: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Compute the review count and the mean, min and max rating of each reviewed surgery."""
    return reviews.dropna(subset=keys).groupBy(*keys).agg(*metric_aggregates())


def fill_missing_metrics(surgeries: DataFrame) -> DataFrame:
    """Fill null metrics with 0. Filled metrics must not be aggregated again."""
    return surgeries.fillna(0, subset=METRIC_COLUMNS)


def flatten_opening_times(details: DataFrame) -> DataFrame:
    """Replace the nested ``opening_times`` with a column for each weekday."""
    return details.select("*", *weekday_hours(col("opening_times"))).drop(
        "opening_times"
    )


def surgery_contacts(details: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the website and weekday hours of each surgery with exactly one details record.

    Accepts either nested or flattened opening times.
    """
    flat = (
        flatten_opening_times(details)
        if "opening_times" in details.columns
        else details
    )
    return filter_unique_keys(flat.select(*keys, "website", *HOURS_COLUMNS), keys)


def join_review_metrics(
    surgeries: DataFrame, reviews: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Left join review metrics, keeping unreviewed surgeries and ignoring unmatched reviews."""
    return fill_missing_metrics(
        skew_join(surgeries, review_metrics(reviews, keys), keys)
    )


def join_details(
    listings: DataFrame, surgeries: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Join one row per surgery to the listings whose id is unique within their postcode."""
    with_counts = with_listing_count(listings.filter(isnotnull("id")))
    unique_listings = with_counts.filter(col("num_listings") == 1).drop("num_listings")
    return skew_join(unique_listings, surgeries, keys, "inner")


def summarise(
    listings: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Build a summary row for each listing that matches exactly one details record.

    ``checks`` reports the excluded listings. The listing's name and address take precedence on
    conflict. Details and reviews are reduced to one row per surgery first, so the listings are
    joined only once.
    """
    surgeries = join_review_metrics(surgery_contacts(details, keys), reviews, keys)
    return join_details(listings, surgeries, keys).select(
        "postcode", "position", *SUMMARY_COLUMNS
    )
