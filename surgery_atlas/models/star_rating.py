"""Predict star ratings from review text to score unrated reviews and detect anomalous ratings."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from surgery_atlas.functions.ratings import (
    NEUTRAL_RATING,
    clamp_to_scale,
    has_valid_rating,
)
from surgery_atlas.functions.text import words
from surgery_atlas.models import MAX_ITERATIONS

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 18


def with_features(reviews: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``features``, a hashed binary bag-of-words vector of the review title and content."""
    text = concat_ws(" ", "review_title", "review_content")
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(reviews.withColumn("words", words(text)))


def fit_ridge(training: DataFrame) -> LinearRegressionModel | None:
    """Regress ``rating`` on ``features`` until convergence. Return None for empty input."""
    ridge = LinearRegression(labelCol="rating", solver="l-bfgs", regParam=1.0)
    # Fitting reads its input several times, so persist it to avoid recomputing the features.
    training = training.select("rating", "features").persist()
    try:
        return (
            ridge.setMaxIter(MAX_ITERATIONS).fit(training) if training.count() else None
        )
    finally:
        training.unpersist()


def predict_ratings(
    reviews: DataFrame, train_before: date, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Fit a ridge regression on rated reviews posted before ``train_before``; score the rest."""
    featurized = with_features(
        reviews.filter(col("review_content") != ""), num_features
    )
    is_training = coalesce(
        has_valid_rating() & (col("review_date") < train_before), lit(False)
    )
    holdout = featurized.filter(~is_training)
    if model := fit_ridge(featurized.filter(is_training)):
        scored = model.transform(holdout)
    else:
        scored = holdout.withColumn("prediction", lit(NEUTRAL_RATING))
    return scored.select(
        "row_id", "rating", clamp_to_scale("prediction").alias("predicted_rating")
    )
