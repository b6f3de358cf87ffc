"""Expressions over the ``rating`` and ``review_response`` columns of reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, try_divide

STARS = range(1, 6)
NEUTRAL_RATING = 3.0


def clamp_to_scale(estimate: Column | str) -> Column:
    """Clamp a rating estimate to the 1-5 star range."""
    return least(greatest(estimate, lit(float(STARS[0]))), lit(float(STARS[-1])))


def has_valid_rating() -> Column:
    """Check that the rating is 1-5. Stored ratings are not validated and include 0 and 10."""
    return col("rating").between(STARS[0], STARS[-1])


def is_critical() -> Column:
    """Check whether the rating is one or two stars."""
    return col("rating").isin(1, 2)


def is_favourable() -> Column:
    """Check whether the rating is four or five stars."""
    return col("rating").isin(4, 5)


def has_reply() -> Column:
    """Check whether the surgery replied. Never returns null."""
    return coalesce(col("review_response") != "", lit(False))


def rating_totals() -> list[Column]:
    """Return the additive aggregates ``num_reviews``, ``num_ratings`` and ``rating_sum``."""
    return [
        count("*").alias("num_reviews"),
        count("rating").alias("num_ratings"),
        F.sum(col("rating").cast("double")).alias("rating_sum"),
    ]


def mean_rating() -> Column:
    """Compute the mean rating from one ``rating_totals`` row; null if there are no ratings."""
    return try_divide("rating_sum", "num_ratings")


def pooled_rating() -> Column:
    """Compute the pooled mean over a group of ``rating_totals`` rows, not a mean of means."""
    return try_divide(F.sum("rating_sum"), F.sum("num_ratings"))
