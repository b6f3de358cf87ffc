"""Rating and reply metrics per surgery, including trends and point-in-time values.

Windows here run over daily or monthly aggregates, so partition size is bounded by the date range
even when reviews are heavily skewed towards one surgery.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    max_by,
    month,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from surgery_atlas.functions.ratings import (
    STARS,
    has_reply,
    is_critical,
    is_favourable,
    has_valid_rating,
    mean_rating,
    rating_totals,
)
from surgery_atlas.functions.text import fingerprint
from surgery_atlas.functions.times import epoch_hour
from surgery_atlas.operators.listings import catchments
from surgery_atlas.operators.requests import distinct_requests
from surgery_atlas.operators.skew import skew_join, running
from surgery_atlas.operators.summary import fill_missing_metrics
from surgery_atlas.schemas import METRIC_COLUMNS, REVIEW_KEY_FIELDS


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's latest record, with its copy count and first and last collection times."""
    record = struct("row_id", "id", "rating", "review_date", "review_response")
    return (
        reviews.filter(isnotnull("id"))
        .groupBy(fingerprint("id", *REVIEW_KEY_FIELDS))
        .agg(
            max_by(record, struct("collected_at", "row_id")).alias("latest"),
            F.count("*").alias("num_copies"),
            F.min("collected_at").alias("first_collected_at"),
            F.max("collected_at").alias("last_collected_at"),
        )
        .select("latest.*", "num_copies", "first_collected_at", "last_collected_at")
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute star counts and the exact median and stddev of valid ratings for each surgery."""
    rating = col("rating")
    counts = [count_if(rating == stars) for stars in STARS]
    *cumulative_counts, total = itertools.accumulate(counts)

    def rating_at_rank(rank: Column) -> Column:
        return sum(
            ((count < rank).cast("int") for count in cumulative_counts), lit(STARS[0])
        )

    median = (
        rating_at_rank(ceil(total / 2)) + rating_at_rank(floor(total / 2) + 1)
    ) / 2
    return (
        reviews.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            *(count.alias(f"stars_{stars}") for stars, count in zip(STARS, counts)),
            count_if(~has_valid_rating()).alias("num_out_of_range"),
            count_if(rating.isNull()).alias("num_unrated"),
            when(total > 0, median).alias("median_rating"),
            stddev_samp(when(has_valid_rating(), rating)).alias("stddev_rating"),
        )
    )


def _mean_over(window: WindowSpec) -> Column:
    return try_divide(
        F.sum("rating_sum").over(window), F.sum("num_ratings").over(window)
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute each surgery's monthly, trailing 12-month and prior 12-month mean ratings."""
    monthly = (
        reviews.dropna(subset=["id", "review_date"])
        .groupBy("id", trunc("review_date", "month").alias("month"))
        .agg(*rating_totals())
    )
    window = Window.partitionBy("id").orderBy(year("month") * 12 + month("month"))
    trailing_window = window.rangeBetween(-11, 0)
    prior_window = window.rangeBetween(-23, -12)
    return monthly.select(
        "id",
        "month",
        "num_reviews",
        mean_rating().alias("avg_rating"),
        F.sum("num_ratings").over(trailing_window).alias("trailing_ratings"),
        _mean_over(trailing_window).alias("trailing_avg"),
        _mean_over(prior_window).alias("prior_year_avg"),
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 10, lookback_days: int = 90
) -> DataFrame:
    """Find days with at least ``min_reviews`` and ``factor`` times a surgery's recent daily mean."""
    daily = reviews.dropna(subset=["id", "review_date"]).groupBy("id", "review_date")
    surgery_window = Window.partitionBy("id")
    lookback = surgery_window.orderBy(unix_date("review_date")).rangeBetween(
        -lookback_days, -1
    )

    def sum_other_days(column: str) -> Column:
        return F.sum(column).over(surgery_window) - zeroifnull(column)

    other_days_avg = try_divide(
        sum_other_days("rating_sum"), sum_other_days("num_ratings")
    )
    daily_metrics = daily.agg(*rating_totals()).select(
        "id",
        "review_date",
        "num_reviews",
        coalesce(F.sum("num_reviews").over(lookback), lit(0)).alias("prior_reviews"),
        mean_rating().alias("avg_rating"),
        other_days_avg.alias("other_days_avg"),
    )
    count = col("num_reviews")
    return daily_metrics.filter(
        (count >= min_reviews)
        & (count * lookback_days >= col("prior_reviews") * factor)
    )


def reply_behaviour(reviews: DataFrame) -> DataFrame:
    """Compute each surgery's reply rates, overall and by rating band, and most frequent reply."""
    reply = when(has_reply(), col("review_response")).alias("reply")
    per_reply = (
        reviews.filter(isnotnull("id"))
        .groupBy("id", reply)
        .agg(
            F.count("*").alias("reviews"),
            count_if(is_critical()).alias("critical"),
            count_if(is_favourable()).alias("favourable"),
        )
    )

    def reply_count(count_col: str) -> Column:
        return when(isnotnull("reply"), col(count_col)).otherwise(0)

    def reply_rate(count_col: str) -> Column:
        return try_divide(F.sum(reply_count(count_col)), F.sum(count_col))

    return per_reply.groupBy("id").agg(
        F.sum("reviews").alias("num_reviews"),
        F.sum(reply_count("reviews")).alias("num_answered"),
        reply_rate("reviews").alias("reply_rate"),
        reply_rate("critical").alias("low_reply_rate"),
        reply_rate("favourable").alias("high_reply_rate"),
        F.count("reply").alias("num_distinct_replies"),
        F.min(struct(-reply_count("reviews"), "reply")).reply.alias("top_reply"),
        F.max(reply_count("reviews")).alias("top_reply_count"),
    )


def metrics_at_request_time(
    requests: DataFrame, listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute point-in-time review metrics for the catchment surgeries of each postcode lookup.

    Lookups and reviews are unioned into one timeline per surgery, and each lookup takes the
    running totals as of its timestamp. This avoids a range join between lookups and reviews.
    """
    review_events = (
        reviews.filter(isnotnull("id"))
        .groupBy("id", col("collected_at").alias("at"))
        .agg(
            *rating_totals(),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
    lookups = skew_join(
        distinct_requests(requests), catchments(listings), ["postcode"], "inner"
    )
    lookups = lookups.select("request_id", "id", col("requested_at").alias("at"))
    agg_funcs = {
        "num_reviews": F.sum,
        "num_ratings": F.sum,
        "rating_sum": F.sum,
        "min_rating": F.min,
        "max_rating": F.max,
    }
    # Reviews have a null request_id, so they sort before a lookup with the same timestamp.
    timeline = running(
        lookups.unionByName(review_events, allowMissingColumns=True),
        keys=["id"],
        order=["at", "request_id"],
        block=epoch_hour("at"),
        totals={name: (agg_func, col(name)) for name, agg_func in agg_funcs.items()},
    )
    metrics = timeline.filter(isnotnull("request_id")).withColumn(
        "avg_rating", mean_rating()
    )
    return fill_missing_metrics(metrics.select("request_id", "id", *METRIC_COLUMNS))
