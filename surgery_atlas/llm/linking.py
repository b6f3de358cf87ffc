"""Build verified components from candidate buckets without enumerating a large bucket's pairs.

Each member is first compared with its bucket's pivot (the smallest node), which connects most
duplicate groups in linear time. Small buckets are compared exhaustively. A larger bucket that still
spans multiple components is split into tiles of bounded size, and only tiles that could contain an
edge between two components are compared. The result is equivalent to verifying every pair in every
bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from surgery_atlas.llm.tasks import groups
from surgery_atlas.operators.components import connected_components
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

HANDFUL = 6
EDGES_PER_TASK = 1_000_000
EDGE_COLUMNS = "node long, other long"


class Similarity(Protocol):
    """An exact similarity check that determines whether two nodes' values match."""

    def load(self, value: Column) -> Column:
        """Return the fraction of a tile side's capacity that a value uses."""

    def pairwise(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean mask of whether ``left[i]`` matches ``right[i]``."""

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix of whether ``left[i]`` matches ``right[j]``."""


def union_find(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node except the smallest in each component.

    Each task runs union-find on about ``EDGES_PER_TASK`` edges; shuffles then merge the forests.
    """
    edges = stage(edges, "links")
    return connected_components(
        edges.coalesce(math.ceil((edges.count() + 1) / EDGES_PER_TASK))
    )


def spanning_edges(
    source: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([source, other]), return_inverse=True)
    source, other = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[source] != root[other]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[other]),
            np.minimum(root[source], root[other]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _verify_pairs(
    pairs: DataFrame, values: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = similarity.pairwise(batch["value"], batch["other_value"])
            yield batch.select(["node", "other"]).filter(is_match)

    pairs = skew_join(pairs.distinct(), values, ["node"], "inner")
    pairs = skew_join(pairs, values.toDF("other", "other_value"), ["other"], "inner")
    return pairs.mapInArrow(verify, EDGE_COLUMNS)


def _build_tiles(members: DataFrame) -> DataFrame:
    """Partition buckets with multiple ``root`` values into blocks and pair the blocks into tiles.

    A bucket's largest component is assigned to its last blocks, which are never paired with each
    other. A block paired with itself is on both sides of its tile.
    """
    loads = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "root"))
    buckets = loads.groupBy("bucket").agg(
        count("*").alias("roots"),
        largest["root"].alias("main_root"),
        ceil(largest["load"]).alias("main_blocks"),
        ceil(F.sum("load") - largest["load"]).alias("other_blocks"),
    )
    buckets = stage(buckets.filter(col("roots") > 1), "open-buckets")
    node_hash = xxhash64("node")
    block = when(
        col("root") == col("main_root"),
        col("other_blocks") + pmod(node_hash, "main_blocks"),
    ).otherwise(pmod(node_hash, "other_blocks"))
    assigned = skew_join(members, buckets, ["bucket"], "inner").withColumn(
        "block", block
    )
    is_main = col("block") >= col("other_blocks")
    n_partners = col("other_blocks") + when(is_main, 0).otherwise(col("main_blocks"))
    replicated = assigned.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("int")
    return replicated.select(tile.alias("tile"), side.alias("side"), "node", "root")


def _verify_tiles(
    members: DataFrame, values: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            side = tile["side"].to_numpy()
            roots = tile["root"].to_numpy()
            left = slice(None, np.searchsorted(side, 0, "right"))
            right = slice(np.searchsorted(side, 0), None)
            is_cross_component = roots[left, None] != roots[right]
            if is_cross_component.any():
                is_match = similarity.matrix(tile["value"][left], tile["value"][right])
                left_indices, right_indices = np.nonzero(is_cross_component & is_match)
                if len(left_indices):
                    edges = spanning_edges(
                        roots[left][left_indices], roots[right][right_indices]
                    )
                    yield pa.record_batch(list(edges), ["node", "other"])

    # Pin the partition count: AQE goes by data size, which understates the cost of comparing tiles.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = skew_join(_build_tiles(members), values, ["node"], "inner").drop("node")
    tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile", "side")
    return tiles.mapInArrow(verify, EDGE_COLUMNS)


def find_bucket_edges(
    members: DataFrame,
    values: DataFrame,
    similarity: Similarity,
    known_edges: DataFrame | None = None,
) -> DataFrame:
    """Return edges with the same connected components as all matching pairs within buckets.

    ``members`` holds distinct (``bucket``, ``node``) pairs, and ``values`` holds each member's
    ``node`` and ``value``. Both are read several times, so they should be plain scans. Any
    ``known_edges`` count as matches, and tiles whose members they already connect are skipped.
    """
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    # Force a merge join: repeated buckets and nodes make millions of rows look broadcastable.
    pivot_pairs = skew_join(members, pivots.hint("merge"), ["bucket"], "inner")
    pivot_pairs = stage(pivot_pairs.filter(col("node") != col("other")), "spokes")
    small_buckets = pivot_pairs.filter(col("size").between(3, HANDFUL)).groupBy(
        "bucket"
    )
    small_buckets = small_buckets.agg(collect_list("node").alias("nodes")).withColumn(
        "node", explode("nodes")
    )
    non_pivot_pairs = small_buckets.select(
        "node", explode("nodes").alias("other")
    ).filter("other < node")
    edges = _verify_pairs(
        pivot_pairs.select("node", "other").union(non_pivot_pairs), values, similarity
    )
    forest = union_find(edges if known_edges is None else edges.union(known_edges))

    nodes = values.select("node", similarity.load(col("value")).alias("load"))
    nodes = nodes.join(forest, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unchecked = pivot_pairs.filter(col("size") > HANDFUL).select("bucket", "node")
    unchecked = skew_join(unchecked, nodes.hint("merge"), ["node"], "inner")
    unchecked = stage(unchecked, "unchecked-members")
    return _verify_tiles(unchecked, values, similarity).union(forest)
