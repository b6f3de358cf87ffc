"""Cluster surgeries by their weekly opening hours."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_set,
    count,
    flatten,
    lit,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from surgery_atlas.functions.hours import minutes_within
from surgery_atlas.models import MAX_ITERATIONS
from surgery_atlas.operators.opening_hours import parse_weekly_hours
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import checkpoint, run_concurrently, stage


def _minutes_by_hour() -> Column:
    """Return the minutes open in each of the week's 168 hours."""

    def bucket_by_hour(day: Column) -> Column:
        starts = sequence(lit(0), lit(23 * 60), lit(60))
        return transform(
            starts, lambda start: minutes_within(day.intervals, start, start + 60)
        )

    return flatten(transform("week", bucket_by_hour)).cast("array<tinyint>")


def _squared_distance() -> Column:
    """Return the squared distance from ``minutes`` to ``centre``, both as fractions of an hour."""
    diffs = zip_with("minutes", "centre", lambda value, mean: (value - mean) / 60)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _compute_centroids(profiles: DataFrame) -> DataFrame:
    weighted_mean = Summarizer.mean(col("features"), col("surgeries"))
    centroids = profiles.groupBy("cluster").agg(
        vector_to_array(weighted_mean).alias("centre"), count("*").alias("num_profiles")
    )
    # Small enough to broadcast: one row per cluster.
    return broadcast(centroids)


def fill_empty_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the profile farthest from its centroid."""
    used_labels = profiles.agg(collect_set("cluster")).first()[0]
    for label in sorted(set(range(num_clusters)) - set(used_labels)):
        candidates = profiles.join(_compute_centroids(profiles), "cluster").filter(
            col("num_profiles") > 1
        )
        farthest = candidates.agg(
            F.max(struct(_squared_distance(), "minutes")).minutes
        ).first()[0]
        if farthest is None:
            break
        new_label = when(col("minutes") == lit(farthest), label).otherwise(
            col("cluster")
        )
        profiles = profiles.withColumn("cluster", new_label)
    return profiles


def fit_best_k_means(
    profiles: DataFrame, num_clusters: int, starts: int
) -> KMeansModel:
    """Fit k-means with ``starts`` seeds concurrently and return the lowest-cost model.

    A single initialization often ends in a poor local optimum. Each fit runs to convergence.
    """
    # The block solver fails when there are fewer profiles than clusters.
    k_means = KMeans(
        k=num_clusters, solver="row", initMode="random", maxIter=MAX_ITERATIONS
    )
    k_means.setParams(weightCol="surgeries", predictionCol="cluster")
    fit_tasks = (
        partial(k_means.fit, profiles, {k_means.seed: seed}) for seed in range(starts)
    )
    return min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def cluster_opening_weeks(
    details: DataFrame, num_clusters: int = 4, starts: int = 6
) -> DataFrame:
    """Cluster surgeries by the fraction of each hour they are open, skipping any that never open.

    Many surgeries share a schedule, so k-means runs on distinct profiles, weighted by count.
    """
    schedules = parse_weekly_hours(details).select(
        "id", _minutes_by_hour().alias("minutes")
    )
    surgeries = stage(schedules, "opening-profiles").filter(array_max("minutes") > 0)
    profiles = (
        surgeries.groupBy("minutes")
        .agg(count("*").cast("double").alias("surgeries"))
        .withColumn("features", array_to_vector(col("minutes")))
    )
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        profiles = profiles.withColumn("cluster", lit(0))
    else:
        model = fit_best_k_means(profiles, num_clusters, starts)
        profiles = fill_empty_clusters(model.transform(profiles), num_clusters)

    weekly_minutes = aggregate(
        "minutes", lit(0).cast("bigint"), lambda acc, minutes: acc + minutes
    )
    labelled = profiles.join(_compute_centroids(profiles), "cluster").select(
        "minutes",
        weekly_minutes.alias("weekly_minutes"),
        "cluster",
        _squared_distance().alias("squared_distance"),
    )
    return skew_join(surgeries, labelled, ["minutes"], "inner").drop("minutes")
