"""Test sketches against exact counts, and models against held-out rows or known synthetic data."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from surgery_atlas.models.opening_patterns import (
    fit_best_k_means,
    cluster_opening_weeks,
    fill_empty_clusters,
)
from surgery_atlas.models.rating_regression import PREDICTORS, fit_rating_regression
from surgery_atlas.models.star_rating import fit_ridge, with_features
from surgery_atlas.operators.access import estimated_reach, reach_sketches
from surgery_atlas.operators.catchment_network import catchment_communities
from surgery_atlas.operators.review_text import frequent_phrases
from surgery_atlas.plans.access import EXACT_SURGERY_REACH_SQL, SORTED_DISTANCES_SQL
from surgery_atlas.sources.tables import read_table
from tests.support import site
from tests.support.catalogue import QUERIES, SQL_STATEMENTS
from tests.support.tables import create_dataframe, read_rows, run_sql


def test_approx_reach_is_close_to_exact_count(spark, data_dir):
    exact = run_sql(data_dir, EXACT_SURGERY_REACH_SQL)
    actual = {
        row[:2]: row[2]
        for row in QUERIES["approx_surgery_reach"](spark, data_dir).collect()
    }
    expected = {(row["id"], row["period"]): row["postcodes"] for row in exact}
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_reach_sketch_stays_small_at_high_cardinality(spark):
    postcodes = spark.range(200_000).select(col("id").cast("string").alias("postcode"))
    requests = postcodes.withColumn("requested_at", lit(site.at()))
    sketches = reach_sketches(requests, postcodes.withColumn("id", lit("G1")))
    assert len(sketches.first().sketch) < 10_000
    estimates = [row.approx_postcodes for row in estimated_reach(sketches).collect()]
    assert estimates == pytest.approx([200_000] * 2, rel=0.05)


def test_distance_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(data_dir, SORTED_DISTANCES_SQL)
    groups = {(row["area"], row["is_in_catchment"]): row["miles"] for row in exact}
    actual = QUERIES["approx_distance_quantiles"](spark, data_dir).collect()
    assert {row[:2]: row.num_listings for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for area, in_catchment, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, miles in enumerate(groups[area, in_catchment], 1)
                if miles == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def assert_phrases_within_bounds(estimates, reviews):
    exact = Counter()
    for review in reviews:
        text = (
            (review["review_content"] or "").lower()
            if review["rating"] in (1, 2)
            else ""
        )
        words = "".join(char if char.isalpha() else " " for char in text).split()
        exact.update(map(" ".join, zip(words, words[1:], words[2:])))
    total = exact.total()
    estimates = dict(estimates.collect())
    frequent = {phrase for phrase, count in exact.items() if count >= 0.001 * total}
    assert frequent and frequent <= set(estimates)
    for phrase, count in estimates.items():
        assert (
            exact[phrase] >= 0.0009 * total
            and 0 <= exact[phrase] - count <= 0.0001 * total
        )


def test_frequent_phrases(spark, data_dir):
    estimates = QUERIES["approx_frequent_phrases"](spark, data_dir)
    assert_phrases_within_bounds(estimates, read_rows(data_dir, "saved_reviews"))


def test_frequent_phrases_when_summaries_overflow(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(2)
    words = [a + b for a in "abcdefghij" for b in "abcdefghij"]
    weights = [1 / rank for rank in range(1, 101)]
    texts = (
        " ".join(rng.choices(words, weights, k=rng.randint(0, 80))) for _ in range(4000)
    )
    reviews = [
        site.review(n, None, 1, review_content=text) for n, text in enumerate(texts)
    ]
    estimates = frequent_phrases(create_dataframe(spark, "saved_reviews", reviews))
    assert_phrases_within_bounds(estimates, reviews)


def test_ridge_objective_converges(spark, sample_dir):
    rated_reviews = read_table(spark, sample_dir, "saved_reviews").filter(
        "rating BETWEEN 1 AND 5"
    )
    history = fit_ridge(with_features(rated_reviews, 1 << 14)).summary.objectiveHistory
    assert history[-1] == pytest.approx(history[-3], rel=1e-6)


def test_k_means_centroids_converge_to_cluster_means(spark):
    points = spark.range(300, numPartitions=1).selectExpr(
        "double(id) x", "1d surgeries"
    )
    points = points.withColumn("features", array_to_vector(array("x")))
    model = fit_best_k_means(points, num_clusters=5, starts=1)
    means = sorted(model.transform(points).groupBy("cluster").avg("x").collect())
    assert model.summary.numIter > 8
    assert [mean for _, mean in means] == pytest.approx(
        np.ravel(model.clusterCenters())
    )


@pytest.mark.parametrize(
    "weekend", ["0.7", "id / 3 + id * id / 7"], ids=["constant", "dependent"]
)
def test_rank_deficient_regression_has_null_coefficients(spark, weekend):
    observations = spark.range(50).selectExpr("id / 10", weekend, "id * id", "sin(id)")
    fit = fit_rating_regression(observations.toDF(*PREDICTORS, "mean_rating"))
    assert fit.select("coefficient", "num_surgeries").collect() == [(None, 50)] * 4


def test_fewer_opening_weeks_than_clusters(spark):
    weeks = {
        "A": "8am to 6pm",
        "B": "8AM to 1pm 1pm to 6pm",
        "C": "9am to 1pm",
        "D": "Closed",
    }
    rows = [
        site.details(k, opening_times=[("monday", hours)]) for k, hours in weeks.items()
    ]
    a, b, c = sorted(
        cluster_opening_weeks(create_dataframe(spark, "saved_details", rows)).collect()
    )
    assert a.cluster == b.cluster != c.cluster
    assert [row.squared_distance for row in (a, b, c)] == [0, 0, 0]


@pytest.mark.parametrize("num_profiles", [2, 6])
def test_fills_empty_clusters_up_to_profile_count(spark, num_profiles):
    profiles = spark.range(num_profiles).selectExpr(
        "array(id) minutes", "1d surgeries", "2 cluster"
    )
    filled = fill_empty_clusters(
        profiles.withColumn("features", array_to_vector("minutes")), 4
    )
    assert len({row.cluster for row in filled.collect()}) == min(num_profiles, 4)


def test_remote_practice_or_single_postcode_does_not_merge_communities(spark):
    edges = [
        (f"{town}{postcode}", f"{town}{surgery}")
        for town in "ABCDEFGH"
        for postcode in range(6)
        for surgery in range(4)
        if postcode != surgery
    ]
    edges += [(postcode, "remote") for postcode in {postcode for postcode, _ in edges}]
    edges += [("A0", "B0"), ("A0", None), ("island", "Z0"), ("A1", "A0")]
    rows = [
        site.listing(postcode, n, surgery)
        for n, (postcode, surgery) in enumerate(edges)
    ]
    actual = catchment_communities(
        create_dataframe(spark, "saved_listings", rows)
    ).collect()
    expected = {name: f"{name[0]}0" for _, name in edges if name} | {"remote": "remote"}
    assert {row.id: row.community_id for row in actual} == expected
    assert [row.id for row in actual if row.self_containment < 0.5] == ["remote"]


def test_communities_subdivide_markets_and_contain_most_overlaps(spark, sample_dir):
    actual = QUERIES["catchment_communities"](spark, sample_dir).collect()
    community = {row.id: row.community_id for row in actual}
    markets = run_sql(sample_dir, SQL_STATEMENTS["catchment_markets"])
    market = {row["id"]: row["market_id"] for row in markets}
    assert {surgery: market[label] for surgery, label in community.items()} == market
    assert len(set(community.values())) > 1.5 * len(set(market.values()))
    assert statistics.mean(row.self_containment for row in actual) >= 0.9

    overlaps = Counter()
    for pair in run_sql(sample_dir, SQL_STATEMENTS["catchment_overlap"]):
        overlaps[community[pair["id_a"]] == community[pair["id_b"]]] += pair[
            "shared_postcodes"
        ]
    assert overlaps[True] > 0.75 * overlaps.total()
