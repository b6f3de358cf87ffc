import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from surgery_atlas.llm import queries
from surgery_atlas.llm.mixing import (
    DIMENSIONS,
    MixSettings,
    fit_mixture,
    keyword_topic,
    mix_documents,
    build_mixing_plan,
    rake,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    get_executed_plan,
    generate_text,
)

WEIGHT_SCHEMA = "source string, lang string, topic string, n_tokens long"


def token_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def fit_and_apply_mixture(weights, settings):
    mixture = fit_mixture(weights, settings)
    return mixture.apply(weights.withColumn("draw", lit(0.5)), lit(True)), mixture.error


def test_raking_matches_both_marginals_with_largest_feasible_sample():
    tokens = np.array([700.0, 100.0, 100.0, 100.0])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    uniform_shares = np.array([0.5, 0.5])
    rates, error = rake(tokens, levels, [uniform_shares, uniform_shares])
    assert error <= 1e-6 and rates.max() <= 1
    # The second row of the 2x2 table has only 200 tokens, which caps the sample at 400.
    assert tokens * rates == pytest.approx([100] * 4, rel=0.03)


def test_conflicting_targets_report_residual_error():
    levels = np.array([0, 1])
    shares = [np.array([0.9, 0.1]), np.array([0.1, 0.9])]
    rates, error = rake(np.array([100.0, 100.0]), [levels, levels], shares)
    assert error == pytest.approx(0.8) and rates == pytest.approx([1 / 9, 1])


def test_sample_matches_target_shares(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            generate_text(i % 50, 5 + i % 20),
            rng.choice(["en", "en", "en", "fr", None]),
            source,
        )
        for i, source in enumerate(
            rng.choices(["web", "news", "spam"], [6, 3, 1], k=12_000)
        )
    ]
    docs = documents(spark, rows).withColumn("topic", least(col("doc_id") % 3, lit(1)))
    targets = {
        "source": {"web": 1, "news": 1, "absent": 5},
        "lang": {"en": 0.5, "fr": 0.3, None: 0.2},
        "topic": {"0": 0.4, "1": 0.6},
    }
    expected = targets | {"source": {"web": 0.5, "news": 0.5, "spam": 0}}
    plan = build_mixing_plan(docs, MixSettings(targets)).collect()
    for dimension, shares in expected.items():
        fitted = token_shares(plan, dimension, lambda row: row.probability)
        sampled = token_shares(plan, dimension, lambda row: row.sampled)
        assert fitted == pytest.approx(shares, abs=1e-5)
        assert sampled == pytest.approx(shares, abs=0.02)


def test_defaults_to_temperature_sampling_without_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    for dimension in DIMENSIONS:
        smoothed = {
            name: share**0.7
            for name, share in token_shares(plan, dimension, bool).items()
        }
        expected = {
            name: weight / sum(smoothed.values()) for name, weight in smoothed.items()
        }
        fitted = token_shares(plan, dimension, lambda row: row.probability)
        assert fitted == pytest.approx(expected, abs=1e-5)


def test_long_tail_sources_are_upweighted_against_dominant_source(spark):
    sources = ["hot"] * 1000 + [f"small{i}" for i in range(1999)] + [None]
    docs = documents(
        spark, [(i, "one text", "en", name) for i, name in enumerate(sources)]
    )
    plan = build_mixing_plan(docs).collect()
    fitted = token_shares(plan, "source", lambda row: row.probability)
    assert fitted["hot"] == pytest.approx(1000**0.7 / (1000**0.7 + 2000), abs=1e-5)
    assert all(row.sampled for row in plan if row.source != "hot")


def test_raking_matches_target_shares_below_tolerance():
    tokens = np.tile([10.0, 20.0], 600_000)
    rates, _ = rake(
        tokens, [np.arange(len(tokens))], [tokens**0.7 / (tokens**0.7).sum()]
    )
    assert np.unique(rates) == pytest.approx([2**-0.3, 1])


@pytest.mark.parametrize(
    "cells, is_met",
    [
        (
            [("a", "en", 103), ("a", None, 100), ("b", "en", 100), ("c", None, 100)],
            True,
        ),
        ([("a", "en", 500), ("b", "en", 200), ("c", "en", 305), ("a", "fr", 10)], True),
        ([("a", "de", 100), ("b", None, 100)], False),
    ],
)
def test_distributed_raking_matches_in_memory_fit(spark, cells, is_met):
    weights = spark.createDataFrame(
        [(*cell[:2], "", cell[2]) for cell in cells], WEIGHT_SCHEMA
    )
    targets = {
        "source": {"a": 1, None: 1},
        "lang": {"en": 1, "de": 9, "fr": 0, None: 1},
    }
    fits = []
    for local_cells in (0, len(cells)):
        plan, error = fit_and_apply_mixture(
            weights, MixSettings(targets, local_cells=local_cells)
        )
        assert (error <= 1e-6) == is_met
        fits.append(
            [error, *(row.probability for row in plan.orderBy(*DIMENSIONS).collect())]
        )
    assert fits[0] == pytest.approx(fits[1], abs=1e-9)


def test_texts_with_same_top_keyword_share_a_topic(spark):
    texts = [f"{generate_text(i, 6)} {'astronomy ' * 7}" for i in range(20)]
    topics = documents(spark, texts).select(keyword_topic(col("text"), 8))
    assert topics.distinct().count() == 1


def test_plan_and_filter_sample_same_edge_case_rows_regardless_of_partitioning(
    odd_docs,
):
    plan = build_mixing_plan(odd_docs.repartition(5)).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.probability <= 1 if row.n_tokens else not row.sampled for row in plan
    )
    mixed = mix_documents(odd_docs)
    assert (
        mixed.dtypes == odd_docs.dtypes
        and "hashpartitioning" not in get_executed_plan(mixed)
    )
    assert set(mixed.collect()) <= set(odd_docs.collect())
    sampled_ids = [(row.doc_id,) for row in plan if row.sampled]
    assert sampled_ids and sorted_tuples(
        mixed.select("doc_id").collect()
    ) == sorted_tuples(sampled_ids)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_sample_is_empty_without_tokens(spark, texts):
    docs = documents(spark, texts)
    assert [row.sampled for row in build_mixing_plan(docs).collect()] == [False] * len(
        texts
    )
    assert mix_documents(docs).collect() == []


def test_rejects_target_for_unknown_dimension(no_docs):
    with pytest.raises(ValueError, match="language"):
        build_mixing_plan(no_docs, MixSettings({"language": {"en": 1}}))
