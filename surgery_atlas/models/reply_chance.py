"""Estimate the probability that a surgery replies to a review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from surgery_atlas.functions.ratings import has_reply, is_critical, is_favourable
from surgery_atlas.operators.skew import skew_join

SENTIMENTS = ("critical", "favourable", "other")
# Prior weights, in review pseudo-counts, for smoothing a surgery's rates toward broader estimates.
REPLY_RATE_PRIOR = 0.5
SENTIMENT_PRIOR = 4.0


def _sentiment() -> Column:
    return (
        when(is_critical(), "critical")
        .when(is_favourable(), "favourable")
        .otherwise("other")
    )


def predict_replies(reviews: DataFrame, train_before: date) -> DataFrame:
    """Train on reviews posted before ``train_before`` and predict reply probability for later ones.

    The estimate has three levels, each shrunk toward the previous one where data is sparse: the
    global reply rate per sentiment, a per-surgery multiplier on that rate, and the surgery's own
    rate for the sentiment. Surgeries unseen in training fall back to the global rate.
    """
    labelled = reviews.dropna(subset=["id", "review_date"]).select(
        "row_id",
        "id",
        "review_date",
        _sentiment().alias("tone"),
        has_reply().alias("answered"),
    )
    training = labelled.filter(col("review_date") < train_before)
    count_aggs = (count("*").alias("seen"), count_if("answered").alias("replied"))
    num_reviews = col("seen")
    num_replies = col("replied")

    by_sentiment = (
        training.groupBy("tone")
        .agg(*count_aggs)
        .select("tone", (num_replies + 1) / (num_reviews + 2))
    )
    rates = dict.fromkeys(SENTIMENTS, 0.5) | dict(by_sentiment.take(len(SENTIMENTS)))
    base_rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[
        col("tone")
    ]

    reply_counts = training.groupBy("id", "tone").agg(*count_aggs)
    multiplier = (F.sum(num_replies) + REPLY_RATE_PRIOR) / (
        F.sum(num_reviews * base_rate) + REPLY_RATE_PRIOR
    )
    sentiment_entry = struct("tone", struct(num_reviews, num_replies))
    by_surgery = reply_counts.groupBy("id").agg(
        multiplier.alias("habit"),
        map_from_entries(collect_list(sentiment_entry)).alias("tones"),
    )

    counts = try_element_at("tones", "tone")
    prior = least(base_rate * coalesce("habit", lit(1.0)), lit(1.0))
    posterior = (counts["replied"] + SENTIMENT_PRIOR * prior) / (
        counts["seen"] + SENTIMENT_PRIOR
    )
    holdout = skew_join(
        labelled.filter(col("review_date") >= train_before), by_surgery, ["id"]
    )
    return holdout.select(
        "row_id",
        "id",
        "answered",
        coalesce(posterior, prior).alias("reply_probability"),
    )
