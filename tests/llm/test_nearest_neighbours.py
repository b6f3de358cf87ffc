import itertools
from collections import defaultdict

import numpy as np
import pytest

from surgery_atlas.llm import nearest_neighbours as search
from surgery_atlas.llm import queries
from surgery_atlas.llm.stable_hashing import HashTables
from tests.llm.support import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)


def recall(neighbours, matrix, k, stride):
    """Return the mean recall@k, asserting that every query's ranks, order and scores are correct."""
    rows_by_query, recalls = defaultdict(list), []
    for row in sorted(neighbours):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(matrix), stride))
    for query_id, rows in rows_by_query.items():
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        ranking = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert ids == sorted(set(ids), key=ranking.index)
        assert [row.score for row in rows] == scores[ids].tolist()
        recalls.append(len(set(ids) & set(ranking[:k])) / k)
    return np.mean(recalls)


def test_buckets_are_probed_in_distance_order():
    tables = HashTables(dimensions=6, max_norm=1.0, tables=2, hashes=4, probes=25)
    query = np.random.default_rng(0).standard_normal((1, 6))
    [base_buckets], [offsets], strides = tables._cells(
        tables.on_sphere(query, are_queries=True)
    )
    perturbations = np.array(list(itertools.product((-1, 0, 1), repeat=4)))
    for probes, base_bucket, offset, stride in zip(
        tables.probe_sequences(query)[0], base_buckets, offsets, strides
    ):
        costs = (
            np.select([perturbations < 0, perturbations > 0], [offset, 1 - offset]) ** 2
        ).sum(axis=1)
        assert (
            probes.tolist()
            == (base_bucket + perturbations @ stride)[np.argsort(costs)[:25]].tolist()
        )


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(queries.read_corpus(spark, sample_dir, "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    assert (
        recall(
            queries.embedding_neighbours(spark, sample_dir).collect(), matrix, 20, 20
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["clusters", "lengths", "copies"])
def test_recall_on_clustered_varying_norm_and_duplicate_vectors(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(search, "CELL_COMPONENTS", 8000)
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 16))
    if shape == "clusters":
        matrix = (
            0.1 * matrix + rng.standard_normal((50, 16))[rng.integers(50, size=3000)]
        )
    if shape == "lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    if shape == "copies":
        matrix[::3] = 2 * matrix[0]
    vectors = table(spark, matrix)
    index = search.build_index(vectors, k=10)
    assert index.tables.hashes > 0 and index.tables.probes > 1 and index.recall >= 0.95
    neighbours = index.search(vectors.filter("vec_id % 10 = 0"), 10).collect()
    assert recall(neighbours, matrix, 10, 10) >= 0.9


def test_single_bucket_split_across_cells_gives_exact_results(spark, monkeypatch):
    monkeypatch.setattr(search, "CELL_COMPONENTS", 200)
    matrix = np.random.default_rng(2).integers(1, 4, (900, 4)) / 10
    index = search.VectorIndex(table(spark, matrix), 900, HashTables(4, max_norm=1.0))
    query_vectors = index.vectors.filter("vec_id % 9 = 0")
    assert recall(index.probe(query_vectors, 20).collect(), matrix, 20, 9) == 1
    assert (
        index._dealt(query_vectors)
        .groupBy("turn")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 100
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [-1.0]),
        (2, [1.0, -1.0]),
        (1, [3.0, 0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    neighbours = search.nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 9")
    ).collect()
    assert sorted(neighbours) == [(0, 1, 1, 3.0), (0, 2, 2, -1.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("rows", [0, 1])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, rows):
    vectors = table(spark, np.ones((rows, 3)))
    assert search.nearest_neighbours(vectors, vectors).collect() == []
