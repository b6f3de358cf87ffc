"""Connected components of a graph given as an edge list.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose number of passes is logarithmic in component size. Before each
pass, every task also contracts the edges within its own partition, which resolves most small
components immediately.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition into stars rooted at their minimum nodes, preserving connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, BATCHES_PER_CHUNK):
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = (
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
                .unique()
                .sort()
            )
            src, dst = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                low, high = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], ["node", "parent"]
            )

    edges = edges.select("node", "parent")
    return edges.mapInArrow(contract_batches, edges.schema.toNullable())


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"])
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = skew_join(edges, _smallest_parents(edges), ["node"], "inner")
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, i.e. every node with a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("edges")
    )
    return degrees.filter((col("has_parent") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    node = greatest(*edges.columns)
    parent = least(*edges.columns)
    edges = (
        edges.filter(node != parent)
        .select(node, parent)
        .toDF("node", "parent")
        .distinct()
    )
    while not _has_converged(
        edges := stage(_contract_within_partitions(edges), "components")
    ):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("parent", "root")


def group_linked_ids(members: DataFrame, link_col: str) -> DataFrame:
    """Group ids transitively by shared ``link_col`` values, returning ``id`` and ``root``.

    Each id gets an edge only to the smallest id with the same value, avoiding an all-pairs join.
    """
    min_ids = members.groupBy(link_col).agg(F.min("id").alias("smallest_id"))
    edges = skew_join(members, min_ids, [link_col], "inner").select("id", "smallest_id")
    return connected_components(edges).withColumnRenamed("node", "id")
