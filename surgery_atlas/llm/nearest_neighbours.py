"""Approximate nearest neighbour search by inner product, using multiprobe hash tables.

The buckets of all tables are partitioned into cells of bounded size, with skewed buckets split
across several cells. Each cell's task holds its vectors in memory, streams the queries that probe
its buckets, and keeps each query's top k by exact score. The cells' candidates are then merged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    shiftright,
    sqrt,
    xxhash64,
)

from surgery_atlas.llm.stable_hashing import HashTables, tune_hash_tables
from surgery_atlas.llm.tasks import groups, concat_ranges, run_starts
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

# Target number of vector components per cell (32 MB).
CELL_COMPONENTS = 1 << 22
# Skewed buckets cannot outnumber cells, so this also bounds the size of their broadcast list.
MAX_CELLS = 1 << 21
# Number of keys, scores or components that a task processes per chunk.
VALUES_AT_ONCE = 1 << 19
# Rounding tolerance for matrix products, relative to the norms, before exact rescoring.
ROUNDING = 1e-12


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding rows to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _slice_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, VALUES_AT_ONCE // values_per_row)
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


class _BucketedVectors:
    """A cell's indexed vectors or query vectors, with the row indices of each bucket."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int) -> None:
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["embedding"], dimensions)
        keys = batch["buckets"].flatten().to_numpy()
        order = np.argsort(keys)
        row_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["buckets"]).to_numpy()
        )
        starts = run_starts(keys[order])
        self.buckets = dict(
            zip(keys[order][starts].tolist(), np.split(row_idx[order], starts[1:]))
        )

    def skip_spare_copies(self, k: int) -> None:
        """Drop excess duplicates per bucket: only the ``k + 1`` smallest ids can reach the top k."""
        as_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        group_ids = np.unique(as_bytes, return_inverse=True)[1]
        for bucket, rows in self.buckets.items():
            if len(rows) > k + 1:
                rows = rows[np.lexsort([self.ids[rows], group_ids[rows]])]
                ranks = np.arange(len(rows)) - np.searchsorted(
                    group_ids[rows], group_ids[rows]
                )
                self.buckets[bucket] = np.sort(rows[ranks <= k])


class _TopKTracker:
    """Track a cell's top ``k`` rows for each query in a batch as buckets are probed."""

    def __init__(
        self, queries: _BucketedVectors, rows: _BucketedVectors, k: int, max_norm: float
    ) -> None:
        self.queries, self.rows, self.k = queries, rows, k
        self.slack = ROUNDING * max_norm * np.linalg.norm(queries.vectors, axis=1)
        self.floors = np.full(len(queries.ids), -np.inf)
        self.found = [(np.zeros(0, np.int64), np.zeros(0))]
        self.unsorted = 0

    def visit(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score the given queries against a bucket's rows and record the top-k candidates."""
        scores = self.queries.vectors[query_idx] @ self.rows.vectors[row_idx].T
        hits = np.flatnonzero(scores >= self.floors[query_idx, None])
        query = query_idx[hits // len(row_idx)]
        row = row_idx[hits % len(row_idx)]
        not_self = self.queries.ids[query] != self.rows.ids[row]
        self.found.append(
            ((query << 32 | row)[not_self], scores.ravel()[hits][not_self])
        )
        self.unsorted += len(hits)
        if self.unsorted > 2 * self.k * len(self.floors):
            self._prune()

    def best(self) -> pa.RecordBatch:
        """Return ``query_id``, ``vec_id`` and the exact ``score`` of each query's top rows."""
        self._prune()
        [(pairs, _)] = self.found
        ids = [self.queries.ids[pairs >> 32], self.rows.ids[pairs & 0xFFFFFFFF]]
        return pa.record_batch(
            [*ids, self._exact(pairs)], ["query_id", "vec_id", "score"]
        )

    def _exact(self, pairs: np.ndarray) -> np.ndarray:
        """Compute inner products in a fixed summation order, so identical vectors always tie."""
        num_chunks = len(pairs) * self.rows.vectors.shape[1] // VALUES_AT_ONCE + 1
        products = (
            self.queries.vectors[chunk >> 32] * self.rows.vectors[chunk & 0xFFFFFFFF]
            for chunk in np.array_split(pairs, num_chunks)
        )
        return np.concatenate(
            [terms.cumsum(axis=1)[:, -1].copy() for terms in products]
        )

    def _prune(self) -> None:
        pairs, scores = map(np.concatenate, zip(*self.found))
        pairs, first_idx = np.unique(pairs, return_index=True)
        scores = scores[first_idx]
        self._top(pairs, scores)
        thresholds = self.floors[pairs >> 32]
        tolerance = self.slack[pairs >> 32]
        is_close = (scores >= thresholds) & (scores <= thresholds + 2 * tolerance)
        scores[is_close] = self._exact(pairs[is_close])
        self.found = [
            self._top(pairs[scores >= thresholds], scores[scores >= thresholds])
        ]
        self.unsorted = 0

    def _top(
        self, pairs: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` pairs and set its threshold just below the k-th score."""
        order = np.lexsort([self.rows.ids[pairs & 0xFFFFFFFF], -scores, pairs >> 32])
        pairs, scores = pairs[order], scores[order]
        query_idx = pairs >> 32
        ranks = np.arange(len(pairs)) - np.searchsorted(query_idx, query_idx) + 1
        queries_with_k = query_idx[ranks == self.k]
        self.floors[queries_with_k] = (
            scores[ranks == self.k] - self.slack[queries_with_k]
        )
        return pairs[ranks <= self.k], scores[ranks <= self.k]


@dataclass(frozen=True)
class VectorIndex:
    """Valid ``vectors`` with their count, hash tables and the recall measured during tuning."""

    vectors: DataFrame
    size: int
    tables: HashTables
    recall: float = 1.0

    def _cells(self) -> int:
        components = self.size * self.tables.tables * self.tables.dimensions
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return min(max(math.ceil(components / CELL_COMPONENTS), cores), MAX_CELLS)

    def _crowded(self, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted keys and split counts of buckets larger than a cell, plus a sentinel."""
        tables = self.tables

        def count_bucket_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, tables.dimensions):
                keys = tables.buckets(_to_matrix(batch["embedding"], tables.dimensions))
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["key", "rows"]
                )

        splits = ceil(
            F.sum("rows") * num_cells / max(self.size * tables.tables, 1)
        ).alias("parts")
        sizes = (
            self.vectors.mapInArrow(count_bucket_rows, "key long, rows long")
            .groupBy("key")
            .agg(splits)
        )
        skewed = sizes.filter(col("parts") > 1).toArrow().sort_by("key")
        keys, splits = (column.to_numpy() for column in skewed.columns)
        return np.append(keys, np.iinfo(np.int64).max), np.append(splits, 1)

    def _dealt(self, queries: DataFrame) -> DataFrame:
        """Partition vectors and queries by cell, each once per cell with its ``buckets`` there."""
        tables, num_cells = self.tables, self._cells()
        skewed = self.vectors.sparkSession.sparkContext.broadcast(
            self._crowded(num_cells)
        )

        def assign_cells(batch: pa.RecordBatch, is_query: bool) -> pa.RecordBatch:
            hash_fn = tables.probe_sequences if is_query else tables.buckets
            keys = hash_fn(_to_matrix(batch["embedding"], tables.dimensions)).ravel()
            rows = np.arange(len(keys)) // (len(keys) // len(batch))
            skewed_keys, split_counts = skewed.value
            idx = np.searchsorted(skewed_keys, keys)
            splits = np.where(skewed_keys[idx] == keys, split_counts[idx], 1)
            if is_query:
                keys = np.repeat(keys, splits)
                rows = np.repeat(rows, splits)
                salt = concat_ranges(0, splits)
            else:
                salt = batch["draw"].to_numpy()[rows] % splits
            row_cell_keys = rows * num_cells + ((keys >> 8) + salt) % num_cells
            order = np.argsort(row_cell_keys)
            starts = run_starts(row_cell_keys[order])
            rows, cell = np.divmod(row_cell_keys[order][starts], num_cells)
            buckets = pa.ListArray.from_arrays(
                np.append(starts, len(keys)), keys[order]
            )
            assigned = (
                batch.drop_columns(["draw"])
                .take(rows)
                .append_column("buckets", buckets)
            )
            return assigned.append_column("turn", pa.array(2 * cell + is_query))

        def replicate_to_cells(df: DataFrame, is_query: bool) -> DataFrame:
            keys_per_row = tables.tables * (tables.probes if is_query else 1)
            copies = min(
                num_cells,
                keys_per_row * (int(skewed.value[1].max()) if is_query else 1),
            )
            row_size = max(3 * keys_per_row, copies * tables.dimensions)
            schema = df.select(
                "*", array("vec_id").alias("buckets")
            ).schema.toNullable()
            return df.withColumn("draw", xxhash64("vec_id")).mapInArrow(
                lambda batches: (
                    assign_cells(batch, is_query)
                    for batch in _slice_batches(batches, row_size)
                ),
                schema.add("turn", "long"),
            )

        combined = replicate_to_cells(self.vectors, False).unionByName(
            replicate_to_cells(queries, True)
        )
        return combined.repartitionById(num_cells, shiftright("turn", 1).cast("int"))

    def probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` vectors from the buckets that each valid query probes."""
        tables = self.tables

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A cell's vectors have an even "turn" value, and its queries have the next odd one.
            rows, loaded_key = None, None
            for group in groups(batches, "turn"):
                first = next(group)
                sort_key, group = first["turn"][0].as_py(), itertools.chain(
                    [first], group
                )
                if sort_key % 2 == 0:
                    rows, loaded_key = (
                        _BucketedVectors(
                            pa.concat_batches(list(group)), tables.dimensions
                        ),
                        sort_key,
                    )
                    rows.skip_spare_copies(k)
                elif loaded_key == sort_key - 1:
                    yield from (_search_cell(batch, rows, k, tables) for batch in group)

        candidates = self._dealt(queries).sortWithinPartitions("turn")
        candidates = candidates.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", dense_rank().over(rank_window))
        top_k = ranked.filter(col("rank") <= k)
        return top_k.select("query_id", "rank", "vec_id", "score").distinct()

    def exact(self) -> VectorIndex:
        """Return a single-bucket index of the same vectors, for blockwise brute-force search."""
        return replace(
            self, tables=replace(self.tables, tables=1, hashes=0, probes=1), recall=1.0
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run ``probe``, falling back to exact search for queries with fewer than ``k`` results."""
        results = stage(self.probe(queries, k), "neighbours")
        complete_ids = results.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = stage(
            skew_join(queries, complete_ids, ["vec_id"], "left_anti"), "short-queries"
        )
        if fallback_queries.isEmpty():
            return results
        complete_results = skew_join(
            results,
            fallback_queries.toDF("query_id", "embedding"),
            ["query_id"],
            "left_anti",
        )
        return complete_results.unionByName(self.exact().probe(fallback_queries, k))


def _search_cell(
    batch: pa.RecordBatch, rows: _BucketedVectors, k: int, tables: HashTables
) -> pa.RecordBatch:
    queries = _BucketedVectors(batch, tables.dimensions)
    tracker = _TopKTracker(queries, rows, k, tables.max_norm)
    for bucket in sorted(queries.buckets.keys() & rows.buckets.keys()):
        query_idx = queries.buckets[bucket]
        row_idx = rows.buckets[bucket]
        # A small first chunk sets score thresholds that prune most candidates in later chunks.
        chunk_size = max(1, VALUES_AT_ONCE // len(query_idx))
        for chunk in np.split(
            row_idx, range(min(8 * k, chunk_size), len(row_idx), chunk_size)
        ):
            tracker.visit(query_idx, chunk)
    return tracker.best()


def _deduplicate_by_id(vectors: DataFrame, label: str) -> DataFrame:
    max_embedding = F.max("embedding").alias("embedding")
    return stage(
        filter_valid_vectors(vectors).groupBy("vec_id").agg(max_embedding), label
    )


def build_index(
    vectors: DataFrame,
    k: int,
    tables: int = 12,
    recall: float = 0.96,
    tuning_queries: int = 128,
    tuning_rows: int = 2048,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, tuning the hash tables for the target ``recall`` at ``k``.

    Tuning samples at most ``tuning_rows`` vectors. Ground-truth neighbours for at most
    ``tuning_queries`` of them are computed by brute force over all vectors.
    """
    vectors = _deduplicate_by_id(vectors, "vectors")
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    size, dimensions, max_norm = vectors.agg(
        count("*"), F.max(F.size("embedding")), F.max(sqrt(squared_norm))
    ).first()
    index = VectorIndex(
        vectors, size, HashTables(dimensions or 1, max_norm or 1.0, seed=seed)
    )
    if size < 2:
        return index

    sample = vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(tuning_rows).toArrow()
    query_sample = sample.slice(0, tuning_queries).sort_by("vec_id")
    ground_truth = index.probe(vectors.sparkSession.createDataFrame(query_sample), k)
    ground_truth = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    query_idx = np.searchsorted(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    queries, neighbours, sample = (
        _to_matrix(table["embedding"], dimensions)
        for table in (query_sample, ground_truth, sample)
    )
    untuned = replace(index.tables, tables=tables)
    tuned, measured_recall = tune_hash_tables(
        untuned, queries, query_idx, neighbours, sample, size, recall
    )
    return VectorIndex(vectors, size, tuned, measured_recall)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, **index_options
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, ties go to the smaller id, and a query never matches its own id. If a query has fewer
    than ``k`` candidates, all are returned. ``index_options`` are passed to ``build_index``.

    Rows with a null id, and vectors that are null, zero, or contain a null or non-finite component,
    are ignored. Rows are deduplicated by id, keeping the vector that sorts last. Short vectors are
    zero-padded. The result is empty if either input is empty.
    """
    return build_index(vectors, k, **index_options).search(
        _deduplicate_by_id(queries, "queries"), k
    )
