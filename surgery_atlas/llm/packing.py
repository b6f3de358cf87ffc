"""Pack tokenised documents into training sequences by multiway number partitioning.

Uses the largest differencing method of Karmarkar and Karp (1982) for any number of bins. Each task
packs the documents it reads, a few hundred context windows at a time, so token ids are never
shuffled and there are no hot keys.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from surgery_atlas.llm.documents import sanitize_text
from surgery_atlas.llm.tasks import (
    SLICE_BYTES,
    default_to_small_batches,
    cache_per_worker,
    slice_text_batches,
)
from surgery_atlas.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    WORD_VOCABULARY,
    read_vocabulary,
    word_encoder,
)
from surgery_atlas.llm.words import Words

CAPACITY = 4096
END_OF_DOCUMENT = 2
# A packing batch is flushed at this many windows' worth of tokens, or this many pieces.
WINDOWS_PER_BATCH = 512
PIECES_PER_BATCH = 1 << 17

PACKED_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, stop: int) -> Piece:
        """Return the ``[start:stop]`` slice of this piece."""
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:stop]
        )


def balance_partitions(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most ``num_bins`` balanced bins, returned as (load, item indices).

    Every item starts as its own partial partition. The two most unbalanced partitions are merged,
    largest bin with smallest, until one remains. Each partition is a heap of its non-empty bins.
    """
    queue = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, bins = heapq.heappop(queue)
        _, _, other_max_load, other_bins = heapq.heappop(queue)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        # The largest bins on each side pair with empty ones, so only the smallest need merging.
        overlap = range(len(bins) + len(other_bins) - num_bins)
        smallest, other_smallest = (
            [heapq.heappop(heap) for _ in overlap] for heap in (bins, other_bins)
        )
        for (load, items), (other_load, other_items) in zip(
            smallest, reversed(other_smallest)
        ):
            other_bins.append((load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for other_bin in other_bins:
            heapq.heappush(bins, other_bin)
        max_load = max(max_load, other_max_load)
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, bins))
    return queue[0][-1] if queue else []


def _load(pieces: Iterable[Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _pop_overflow(window: list[Piece], capacity: int) -> list[Piece]:
    """Remove and return the pieces that overflow a window's capacity, splitting at most one."""
    overflow, excess = [], _load(window) - capacity
    while excess:
        last = window.pop()
        split_idx = max(len(last.ids) - excess, 0)
        if split_idx:
            window.append(last.part(0, split_idx))
        overflow.append(last.part(split_idx, len(last.ids)))
        excess -= len(overflow[-1].ids)
    return overflow


def fill_windows(
    pieces: Sequence[Piece], capacity: int, padding: float
) -> list[list[Piece]]:
    """Balance pieces over the fewest windows, adding a window whenever one is over capacity.

    Once the added windows exhaust the ``padding`` budget, overfull windows are trimmed to capacity
    instead, and their overflow is rebalanced across the other windows.
    """
    num_windows = math.ceil(_load(pieces) / capacity)
    max_windows = math.ceil(num_windows * (1 + padding))
    items, full_windows = [[piece] for piece in pieces], []
    while True:
        bins = balance_partitions([*map(_load, items)], num_windows - len(full_windows))
        windows = [
            [piece for i in indices for piece in items[i]] for _, indices in bins
        ]
        if all(load <= capacity for load, _ in bins):
            return full_windows + windows
        if num_windows < max_windows:
            num_windows += 1
            continue
        overfull = [
            window for window, (load, _) in zip(windows, bins) if load > capacity
        ]
        items = [window for window, (load, _) in zip(windows, bins) if load <= capacity]
        items += [_pop_overflow(window, capacity) for window in overfull]
        full_windows += overfull


def _batch_pieces(documents: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Split documents into pieces of at most ``capacity`` tokens and yield bounded batches."""
    pieces, num_tokens = [], 0
    for document in documents:
        for start in range(0, document.doc_tokens, capacity):
            pieces.append(document.part(start, start + capacity))
            num_tokens += len(pieces[-1].ids)
            if (
                num_tokens >= WINDOWS_PER_BATCH * capacity
                or len(pieces) == PIECES_PER_BATCH
            ):
                yield pieces
                pieces, num_tokens = [], 0
    if pieces:
        yield pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: str = WORD_VOCABULARY,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    padding: float = 0.005,
) -> DataFrame:
    """Tokenise ``docs`` and pack every token into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian 32-bit integers. ``padding`` is the fraction of extra sequences allowed in order
    to split fewer documents. Sequence ids are unique but not consecutive, and the layout depends
    on the input partitioning.

    Every row is packed, including those with a null or duplicate id. Null or empty text is encoded
    as just ``end_id``, and long text is never truncated. Ties are broken by input order. Empty
    input produces an empty result.
    """
    default_to_small_batches(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, word_encoder, read_vocabulary(vocabulary)
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            ids, counts = get_encoder().encode(Words.of(batch["text"]))
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, counts.cumsum())
            ):
                yield Piece(
                    doc_id, 0, len(tokens) + 1, np.concatenate([tokens, end_token])
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for pieces in _batch_pieces(tokenise(batches), capacity):
            rows = []
            for window in fill_windows(pieces, capacity, padding):
                sequence_id, offset = next(sequence_ids), 0
                for doc_id, start, doc_tokens, ids in window:
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(ids),
                            doc_tokens,
                            sequence_id,
                            offset,
                            bytes(ids),
                        )
                    )
                    offset += len(ids)
            yield pa.record_batch(list(zip(*rows)), schema=PACKED_PIECES_SCHEMA)

    # Each task ends with a partially filled window, so coalesce partitions with very little text.
    text_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    texts = docs.select("doc_id", sanitize_text()).coalesce(
        math.ceil(text_bytes / SLICE_BYTES)
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(PACKED_PIECES_SCHEMA))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column after ``length`` so readers can verify each piece's ids."""
    columns = PACKED_PIECES_SCHEMA.names
    columns.insert(columns.index("length") + 1, crc32("ids").alias("ids_crc32"))
    return pieces.select(*columns)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_bytes = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(ids, (length * TOKEN_ID_DTYPE.itemsize).cast("int"), pad_bytes)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
