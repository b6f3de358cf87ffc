"""Near-duplicate document detection using SimHash and deletion variants.

When fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment
differs by at most one bit. Each segment is therefore indexed once per bit, with that bit as a
wildcard, and fingerprints that share a variant are verified. These longer segments produce much
smaller buckets than the ``d + 1`` segments required for exact matching.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from surgery_atlas.llm.documents import document_key, keyed_rows, sanitize_text
from surgery_atlas.llm.linking import (
    EDGE_COLUMNS,
    find_bucket_edges,
    spanning_edges,
    union_find,
)
from surgery_atlas.llm.tasks import map_texts
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# A task compares up to this many fingerprints pairwise; larger buckets use tiled comparison.
TILE_SIDE = 1024
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of UTF-8 text by bitwise majority vote of its shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


@dataclass(frozen=True)
class _HammingSimilarity:
    distance: int

    def load(self, value: Column) -> Column:
        return lit(1 / TILE_SIDE)

    def pairwise(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self.is_near(left.to_numpy() ^ right.to_numpy())

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self.is_near(left.to_numpy()[:, None] ^ right.to_numpy())

    def is_near(self, diff_bits: np.ndarray) -> np.ndarray:
        return np.bitwise_count(diff_bits.view(np.uint64)) <= self.distance


def _variant_masks(max_distance: int) -> list[int]:
    """Return one signed mask per bit, selecting the other bits in its segment."""
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    masks = [
        sum(1 << bit for bit in segment.tolist() if bit != wildcard)
        for segment in segments
        for wildcard in segment
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges_in_runs(
    blocks: np.ndarray, nodes: np.ndarray, similarity: _HammingSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint, connecting near duplicates within each block."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    root = np.arange(len(unique_nodes))
    indices = np.arange(len(nodes))
    block_ends = blocks.searchsorted(blocks, "right")
    for offset in itertools.count(1):
        indices = indices[indices + offset < block_ends[indices]]
        if not len(indices):
            break
        matches = indices[similarity.is_near(nodes[indices] ^ nodes[indices + offset])]
        left_roots = root[node_indices[matches]]
        right_roots = root[node_indices[matches + offset]]
        if (needs_merge := left_roots != right_roots).any():
            leaves, roots = spanning_edges(
                left_roots[needs_merge], right_roots[needs_merge]
            )
            root[leaves] = roots
            root = root[root]
    if (is_leaf := root != np.arange(len(root))).any():
        yield pa.record_batch(
            [unique_nodes[is_leaf], unique_nodes[root[is_leaf]]], ["node", "other"]
        )


def _find_block_edges(members: DataFrame, similarity: _HammingSimilarity) -> DataFrame:
    """Return edges connecting near-duplicate ``node`` values within each size-bounded ``block``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = nodes = np.empty(0, np.int64)
        for batch in batches:
            blocks = np.append(blocks, batch["block"])
            nodes = np.append(nodes, batch["node"])
            # Buffer the last block because it may continue in the next batch.
            tail_start = blocks.searchsorted(blocks[-1])
            yield from _find_edges_in_runs(
                blocks[:tail_start], nodes[:tail_start], similarity
            )
            blocks = blocks[tail_start:]
            nodes = nodes[tail_start:]
        yield from _find_edges_in_runs(blocks, nodes, similarity)

    sorted_members = members.repartition("block").sortWithinPartitions("block")
    return sorted_members.mapInArrow(verify_candidates, EDGE_COLUMNS)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges spanning the near-duplicate components of the distinct fingerprints in ``node``.

    Variants are sorted rather than self-joined: Spark estimates them to be no larger than the
    input fingerprints and would broadcast all of them.
    """
    similarity = _HammingSimilarity(max_distance)
    masks = lit(_variant_masks(max_distance)).cast("array<bigint>")
    bucket = xxhash64("wildcard", col("node").bitwiseAND(col("mask")))
    variants = fingerprints.select("node", posexplode(masks).alias("wildcard", "mask"))
    variants = variants.select(bucket.alias("bucket"), "node")
    block_counts = variants.groupBy("bucket").agg(
        ceil(count("*") / TILE_SIDE).alias("blocks")
    )
    hot_buckets = stage(block_counts.filter(col("blocks") > 1), "crowded-variants")

    salt = pmod(xxhash64("bucket", "node"), coalesce("blocks", lit(1)))
    block = xxhash64("bucket", salt).alias("block")
    edges = _find_block_edges(
        skew_join(variants, hot_buckets, ["bucket"]).select(block, "node"), similarity
    )
    if hot_buckets.isEmpty():
        return edges

    # The block pass connects most of each near-duplicate group, so tiling only handles the rest.
    members = stage(
        skew_join(variants, hot_buckets, ["bucket"], "left_semi"), "crowded-members"
    )
    values = members.select("node", col("node").alias("value")).distinct()
    return find_bucket_edges(
        members, stage(values, "crowded-fingerprints"), similarity, edges
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and its component ``root``."""
    hash_text = functools.partial(fingerprint, shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = np.fromiter(
            map(hash_text, texts.cast(pa.binary()).to_pylist()), np.uint64
        )
        return [fingerprints.view(np.int64)]

    texts = docs.select(document_key(), sanitize_text())
    fingerprints = stage(
        map_texts(texts, compute_fingerprints, "node long"), "fingerprints"
    )
    # Each fingerprint explodes into 64 variants, so small partitions must not be coalesced.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        fingerprints.select("node")
        .distinct()
        .repartition(num_partitions, xxhash64("node"))
    )
    forest = union_find(find_fingerprint_edges(nodes, max_distance))
    return skew_join(fingerprints, forest, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for each row.

    Text is split on ASCII whitespace and only A to Z are lower-cased. Documents within Hamming
    distance ``max_distance`` are linked, and a connected component's id is its smallest ``doc_id``.

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero,
    and tied bits are zero. Text is never truncated. Duplicate rows and null ids are preserved, a
    component with only null ids has a null id, and empty input returns an empty DataFrame.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    min_ids = components.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    hex_digest = lpad(lower(F.hex("node")), BITS // 4, "0").alias("fingerprint")
    return skew_join(components, min_ids, ["root"]).select(
        "key.doc_id", hex_digest, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per component of ``simhash_components``.

    The row with the smallest id is kept, nulls last. Ties are broken by hashes of the row values.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    first_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    duplicate_groups = (
        components.groupBy("root")
        .agg(first_key, count("*").alias("rows"))
        .filter("rows > 1")
    )
    keep_flags = skew_join(components, duplicate_groups, ["root"], "inner").select(
        "key", (col("key") == col("first")).alias("stays")
    )
    keep_flags = stage(keep_flags.distinct(), "near-duplicates")
    unique_rows = sparse_lookup(keyed_rows(docs), keep_flags, "key", "left_anti")
    canonical_rows = sparse_lookup(
        keyed_rows(docs), keep_flags.filter("stays"), "key", "left_semi"
    )
    row_hash = xxhash64(col("row").cast("string"))
    canonical_rows = canonical_rows.groupBy("key").agg(
        min_by("row", row_hash).alias("row")
    )
    return unique_rows.unionByName(canonical_rows).select("row.*")
