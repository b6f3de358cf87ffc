"""Regress surgeries' mean ratings on their opening hours and reply rates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, covar_pop, when

from surgery_atlas.functions.ratings import has_reply, has_valid_rating
from surgery_atlas.operators.opening_hours import weekly_opening_hours

PREDICTORS = ("weekly_hours", "opens_weekend", "reply_rate")
# Floating-point tolerance for detecting constant or collinear predictors.
_EPSILON = 1e-11


def surgery_observations(
    details: DataFrame, reviews: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Return the predictors and ``mean_rating`` for each surgery with enough valid ratings."""
    review_stats = reviews.groupBy("id").agg(
        count_if(has_valid_rating()).alias("num_ratings"),
        avg(when(has_valid_rating(), col("rating"))).alias("mean_rating"),
        avg(has_reply().cast("int")).alias("reply_rate"),
    )
    surgeries = weekly_opening_hours(details).join(review_stats, "id")
    return surgeries.filter(col("num_ratings") >= min_ratings).select(
        (col("weekly_minutes") / 60).alias("weekly_hours"),
        (col("weekend_minutes") > 0).cast("double").alias("opens_weekend"),
        "reply_rate",
        "mean_rating",
    )


def _solve_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> list[float] | None:
    """Return the slopes and intercept from the moments (target last), or None if not unique."""
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if (stddevs <= _EPSILON * np.abs(means[:-1])).any():
        return None
    if (
        np.linalg.eigvalsh(covariance[:-1, :-1] / np.outer(stddevs, stddevs))[0]
        < _EPSILON
    ):
        return None
    slopes = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
    return [*slopes, means[-1] - slopes @ means[:-1]]


def fit_rating_regression(observations: DataFrame) -> DataFrame:
    """Fit OLS and return a ``coefficient`` per ``term``, all null if the solution isn't unique.

    Spark aggregates the observations to one row of moments, and the driver solves the small system.
    """
    variables = (*PREDICTORS, "mean_rating")
    count, means, covariance = observations.agg(
        F.count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(x, y) for x in variables)) for y in variables)),
    ).first()
    terms = [*PREDICTORS, "intercept"]
    solution = (
        _solve_least_squares(np.array(means), np.array(covariance))
        if count >= len(terms)
        else None
    )
    result = {
        "term": terms,
        "coefficient": pa.array(solution or [None] * len(terms), pa.float64()),
        "num_surgeries": [count] * len(terms),
    }
    return observations.sparkSession.createDataFrame(pa.table(result))
