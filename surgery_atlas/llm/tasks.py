"""Helpers for Arrow transformations that must run in bounded memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from surgery_atlas.session import set_default_batch_bytes

# Target slice size for text processing. A longer text gets its own slice and is never split.
SLICE_BYTES = 2 << 20


def default_to_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to just under ``SLICE_BYTES``, unless already set."""
    set_default_batch_bytes(spark, SLICE_BYTES)


def stretches(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, stop)`` ranges that total at most ``limit`` or hold one item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop_at_limit = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, "right"
        )
        stop = max(start + 1, int(stop_at_limit))
        yield start, stop
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text``, which must be non-null."""
    for batch in batches:
        for start, stop in stretches(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused, so release pooled Arrow memory for steps that use other allocators.
        pa.default_memory_pool().release_unused()


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per group. Input must be sorted by the integer column ``key``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in itertools.pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in itertools.groupby(iter_runs(), itemgetter(0)):
        yield map(itemgetter(1), group)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[Any]], result_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``result_ddl`` columns ``func`` computes."""
    default_to_small_batches(df.sparkSession)
    result_schema = DataType.fromDDL(result_ddl)
    schema = StructType(df.drop("text").schema.fields + result_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            passthrough_columns = batch.drop_columns(["text"]).columns
            yield pa.record_batch(
                [*passthrough_columns, *func(batch["text"])], schema.names
            )

    return df.mapInArrow(process_batches, schema.toNullable())


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter for tasks that lazily builds ``factory(*args)`` once per Python worker.

    ``args`` is broadcast, so it must be plain data of bounded size, such as a vocabulary. The
    result is cached on the worker's copy of the broadcast variable and shares its lifetime.
    """
    broadcast = spark.sparkContext.broadcast({"given": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["given"])
        return cache["built"]

    return get_or_create
