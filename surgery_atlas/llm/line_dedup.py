"""Remove exact and near-duplicate lines across a corpus.

MinHash LSH over character shingles generates candidate pairs, which are verified by exact Jaccard
similarity. One line is kept per connected component. Identical lines share a node identified by a
64-bit hash, so only hashes and candidate texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from surgery_atlas.llm.documents import document_key, keyed_rows
from surgery_atlas.llm.linking import find_bucket_edges, union_find
from surgery_atlas.llm.tasks import (
    groups,
    concat_ranges,
    run_starts,
    stretches,
    slice_text_batches,
)
from surgery_atlas.llm.words import code_points
from surgery_atlas.operators.bloom import sparse_lookup
from surgery_atlas.operators.skew import skew_join
from surgery_atlas.workspace import stage

# Shingles are hashed in batches small enough to fit in the CPU cache.
CHARS_PER_BATCH = 1 << 15
# Approximate number of band keys per cell, the hash partition in which keys are matched.
KEYS_PER_CELL = 1 << 19
# Approximate capacity of one side of a tile, in lines or characters.
TILE_LINES = 512
TILE_CHARS = 1 << 20
MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class LineSimilarity:
    """Treat lines as duplicates if their shingle Jaccard similarity is at least ``threshold``.

    With the defaults, a pair at the threshold becomes a candidate with probability 0.998, and a
    pair with similarity 0.9 is almost never missed.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 20
    band_rows: int = 6
    seed: int = 0

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Hash each band of each line's MinHash signature. Lines must contain a full shingle."""
        rng = np.random.default_rng(self.seed)
        weights = rng.integers(1 << 64, size=self.shingle_chars, dtype=np.uint64) | 1
        permutations = rng.integers(
            1 << 32, size=self.bands * self.band_rows, dtype=np.uint32
        )
        band_weights = (
            rng.integers(1 << 64, size=(len(permutations), 1), dtype=np.uint64) | 1
        )
        signatures = np.empty((len(permutations), len(lines)), np.uint32)
        for start, stop in stretches(pc.utf8_length(lines).to_numpy(), CHARS_PER_BATCH):
            windows, lengths = self._windows(lines[start:stop])
            hashes = sum(weight * window for weight, window in zip(weights, windows))
            hashes = ((hashes ^ hashes >> 32) * weights[0] >> 32).astype(np.uint32) | 1
            self._confine(hashes, lengths)
            offsets = lengths.cumsum() - lengths
            permuted = np.empty_like(hashes)
            for signature, factor in zip(signatures, permutations | 1):
                np.multiply(hashes, factor, out=permuted)
                np.minimum.reduceat(permuted, offsets, out=signature[start:stop])
        keys = (
            (signatures * band_weights)
            .reshape(self.bands, self.band_rows, -1)
            .sum(axis=1)
        )
        return keys.T.view(np.int64)

    def load(self, value: Column) -> Column:
        """Return the fraction of a tile side's capacity that a line uses."""
        return greatest(lit(1 / TILE_LINES), octet_length(value) / TILE_CHARS)

    def pairwise(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean mask of whether ``left[i]`` is a duplicate of ``right[i]``."""
        sizes = pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy()
        is_match = np.empty(len(sizes), bool)
        for start, stop in stretches(sizes, CHARS_PER_BATCH):
            n_pairs = stop - start
            lines = pa.concat_arrays([left[start:stop], right[start:stop]])
            shingles, line_ids = self._shingles(
                lines, np.r_[0 : 2 * n_pairs : 2, 1 : 2 * n_pairs : 2]
            )
            pair_ids = line_ids >> 1
            is_shared = (shingles[1:] == shingles[:-1]) & (
                pair_ids[1:] == pair_ids[:-1]
            )
            overlap = np.bincount(pair_ids[1:][is_shared], minlength=n_pairs)
            is_match[start:stop] = (
                overlap / (np.bincount(pair_ids) - overlap) >= self.threshold
            )
        return is_match

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix of whether ``left[i]`` is a duplicate of ``right[j]``."""
        lines = pa.concat_arrays([left, right])
        n_left = len(left)
        shingles, line_ids = self._shingles(lines, np.arange(len(lines)))
        sizes = np.bincount(line_ids)
        offsets = run_starts(shingles)
        counts = np.diff(offsets, append=len(shingles))
        on_both_sides = (line_ids[offsets] < n_left) & (
            line_ids[offsets + counts - 1] >= n_left
        )
        offsets = offsets[on_both_sides]
        counts = counts[on_both_sides]
        overlap = np.zeros((n_left, len(right)))
        for start in range(0, len(offsets), MATRIX_COLUMNS):
            chunk = slice(start, start + MATRIX_COLUMNS)
            incidence = np.zeros((len(lines), len(counts[chunk])), np.float32)
            columns = np.repeat(np.arange(incidence.shape[1]), counts[chunk])
            incidence[
                line_ids[concat_ranges(offsets[chunk], counts[chunk])], columns
            ] = 1
            overlap += incidence[:n_left] @ incidence[n_left:].T
        return (
            overlap / (sizes[:n_left, None] + sizes[n_left:] - overlap)
            >= self.threshold
        )

    def _windows(self, lines: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one shifted code point array per position in a shingle, and the line lengths."""
        points, lengths = code_points(lines)
        padded = np.concatenate([points, points[: self.shingle_chars]], dtype=np.uint64)
        return [
            padded[offset:][: len(points)] for offset in range(self.shingle_chars)
        ], lengths

    def _confine(self, shingles: np.ndarray, lengths: np.ndarray) -> None:
        """Overwrite shingles that cross a line boundary with that line's last full shingle."""
        last = lengths.cumsum()[:, None] - self.shingle_chars
        shingles[last + np.arange(1, self.shingle_chars)] = shingles[last]

    def _shingles(
        self, lines: pa.Array, line_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle code, line ID) pairs. The codes are collision-free."""
        windows, lengths = self._windows(lines)
        id_bits = int(line_ids.max()).bit_length()
        codes = np.zeros_like(windows[0])
        used_bits = id_bits
        for window in windows:
            bits = int(window.max()).bit_length()
            if used_bits + bits > 63:
                codes = np.unique(codes, return_inverse=True)[1].view(np.uint64)
                used_bits = id_bits + len(codes).bit_length()
            codes = codes << bits | window
            used_bits = used_bits + bits
        self._confine(codes, lengths)
        pairs = np.sort(codes.view(np.int64) << id_bits | np.repeat(line_ids, lengths))
        pairs = pairs[run_starts(pairs)]
        return pairs >> id_bits, pairs & (1 << id_bits) - 1


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the document ``key``, ``line_no``, ``text`` and ``node`` of each non-blank line."""
    texts = docs.select(document_key(), "text")
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    is_blank = (F.ascii("text") <= ord(" ")) & ~col("text").rlike(r"\S")
    return lines.filter(~is_blank).withColumn("node", xxhash64("text"))


def _find_band_collisions(
    lines: DataFrame, n_lines: int, similarity: LineSimilarity
) -> DataFrame:
    """Return ``bucket`` and ``node`` for every band key shared by distinct lines.

    Nearly all band keys are unique, so they are shuffled as packed arrays and only collisions are
    expanded into rows. Each batch sends at most two lines per bucket to that bucket's cell. Any
    others are known collisions and are spread across cells by node to avoid skew from hot buckets.
    """
    n_cells = n_lines * similarity.bands // KEYS_PER_CELL + 1

    def partition_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            nodes, first_indices = np.unique(
                batch["node"].to_numpy(), return_index=True
            )
            keys = similarity.band_keys(batch["text"].take(first_indices)).ravel()
            order = np.argsort(keys)
            keys = keys[order]
            nodes = nodes[order // similarity.bands]
            is_known_collision = np.zeros(len(keys), bool)
            is_known_collision[2:] = keys[2:] == keys[:-2]
            cell_ids = np.where(
                is_known_collision, -1 - nodes % n_cells, (keys >> 16) % n_cells
            )
            order = np.argsort(cell_ids)
            entries, starts = np.column_stack([keys, nodes])[order], run_starts(
                cell_ids[order]
            )
            packed = [part.tobytes() for part in np.split(entries, starts[1:])]
            yield pa.record_batch(
                [cell_ids[order][starts], packed], ["cell", "entries"]
            )

    def find_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_batches in groups(batches, "cell"):
            cell = pa.Table.from_batches(cell_batches)
            entries = np.frombuffer(
                b"".join(cell["entries"].to_pylist()), np.int64
            ).reshape(-1, 2)
            keys, nodes = entries[np.argsort(entries[:, 0])].T
            if cell["cell"][0].as_py() >= 0:
                starts = run_starts(keys)
                is_shared = np.minimum.reduceat(nodes, starts) < np.maximum.reduceat(
                    nodes, starts
                )
                collision_mask = np.repeat(is_shared, np.diff(starts, append=len(keys)))
                keys = keys[collision_mask]
                nodes = nodes[collision_mask]
            yield pa.record_batch([keys, nodes], ["bucket", "node"])

    has_shingle = substring("text", similarity.shingle_chars, 1) != ""
    eligible_lines = lines.filter(has_shingle).select("node", "text")
    packed_keys = eligible_lines.mapInArrow(
        partition_band_keys, "cell long, entries binary"
    )
    packed_keys = packed_keys.repartition("cell").sortWithinPartitions("cell")
    return packed_keys.mapInArrow(find_collisions, "bucket long, node long").distinct()


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each duplicate's document ``key``, zero-based ``line_no`` and the line ``kept``."""
    lines = _explode_lines(docs)
    locations = stage(lines.drop("text"), "lines")
    members = stage(
        _find_band_collisions(lines, locations.count(), similarity), "line-bands"
    )
    candidates = stage(members.select("node").distinct(), "line-candidates")
    values = sparse_lookup(
        lines.select("node", "text"), candidates, "node", "left_semi"
    )
    values = stage(values.distinct().toDF("node", "value"), "line-texts")
    forest = union_find(find_bucket_edges(members, values, similarity))

    # Most lines are unique, so shuffle only the locations of lines that have duplicates.
    repeated = locations.groupBy("node").count().filter("count > 1")
    roots = (
        repeated.select("node")
        .union(forest.select("root"))
        .withColumn("root", col("node"))
    )
    roots = roots.union(forest).groupBy("node").agg(F.min("root").alias("root"))
    locations = sparse_lookup(locations, stage(roots, "line-roots"), "node", "inner")
    locations = stage(
        locations.select("root", struct("key", "line_no").alias("place")), "line-places"
    )
    first_location = min_by("place", struct(isnull("place.key.doc_id"), "place")).alias(
        "kept"
    )
    canonical = locations.groupBy("root").agg(first_location)
    duplicates = skew_join(locations, canonical, ["root"], "inner").filter(
        col("place") != col("kept")
    )
    return duplicates.select("place.*", "kept")


def _with_deduplicated_text(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each ``row`` with deduplicated ``text`` and ``removed`` line numbers (null if none)."""
    line_numbers = sort_array(collect_set("line_no")).alias("removed")
    removed = stage(
        find_duplicate_lines(docs, similarity).groupBy("key").agg(line_numbers),
        "removed-lines",
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    deduplicated = transform(array(split("row.text", "\n")), join_kept_lines)[0]
    text = when(isnull("removed"), col("row.text")).otherwise(deduplicated)
    return sparse_lookup(keyed_rows(docs), removed, "key").withColumn("text", text)


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed`` and ``removed_lines`` for each row.

    Lines are split on ``\\n`` and never truncated. Each component keeps the first line ordered by
    ``doc_id`` (nulls last), then line number. Blank lines are preserved, and lines shorter than a
    shingle only match exactly. A document with all lines removed is returned with empty text, and
    null text stays null. Rows with the same ID and text are treated as one document and keep the
    same lines. Empty input produces empty output.
    """
    removed = coalesce("removed", array().cast("array<int>"))
    return _with_deduplicated_text(docs, similarity).select(
        "row.doc_id",
        "text",
        size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``docs`` with the text from ``deduplicate_lines``, updating ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        _with_deduplicated_text(docs, similarity)
        .select(row.alias("row"))
        .select("row.*")
    )
