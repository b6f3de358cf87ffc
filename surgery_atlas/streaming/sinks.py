"""Exactly-once streaming sinks backed by versioned tables.

The batch ID is used as the table version, so replaying a batch after a restart is idempotent.
Upserts are merge-on-read: only changed rows are written, and readers take the latest row per key.
Every ``SNAPSHOT_EVERY``-th version is a full snapshot, which bounds read amplification.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surgery_atlas.operators.skew import first_per_key
from surgery_atlas.sources.versions import (
    require_latest_version,
    versions_between,
    write_version,
)
from surgery_atlas.workspace import run_concurrently

SNAPSHOT_EVERY = 20


def start(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<output>/progress/<name>``.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes
    all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output}/progress/{name}"
    )


def fan_out_batch(batch: DataFrame, *writes: Callable[[], object]) -> None:
    """Cache ``batch`` so it is computed only once, then run ``writes`` concurrently."""
    batch.persist()
    try:
        batch.count()
        run_concurrently(batch.sparkSession, *writes)
    finally:
        batch.unpersist()


def _merge_versions(
    versions: Mapping[int, DataFrame], keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    version_dfs = (
        df.withColumn("_age", lit(-version)) for version, df in versions.items()
    )
    combined = functools.reduce(DataFrame.unionByName, version_dfs)
    return first_per_key(combined, keys, [*order, "_age"]).drop("_age")


def _versions_as_of(
    spark: SparkSession, table: str, last_version: int
) -> dict[int, DataFrame]:
    """Read the snapshot and subsequent deltas that make up the table as of ``last_version``."""
    versions = versions_between(
        spark, table, last_version - last_version % SNAPSHOT_EVERY, last_version
    )
    schema = spark.read.parquet(versions[0].path).schema
    return {
        version.number: spark.read.schema(schema).parquet(version.path)
        for version in versions
    }


def upsert_batch(
    rows: DataFrame,
    batch: int,
    table: str,
    keys: Sequence[str],
    order: Sequence[Column] = (),
) -> None:
    """Upsert a batch into ``table``. ``rows`` must contain one row per key.

    If ``order`` is given, an existing row is retained when it sorts first. Readers must pass the
    same ordering.
    """
    if batch and batch % SNAPSHOT_EVERY == 0:
        previous_versions = _versions_as_of(rows.sparkSession, table, batch - 1)
        rows = _merge_versions(previous_versions | {batch: rows}, keys, order)
    write_version(rows, table, batch)


def read_upserted(
    spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Read the current rows of a table written by ``upsert_batch``."""
    versions = _versions_as_of(
        spark, table, require_latest_version(spark, table).number
    )
    return _merge_versions(versions, keys, order)


def read_unmerged(spark: SparkSession, table: str) -> DataFrame:
    """Read an upserted table without merging. This avoids a shuffle but may include stale rows.

    The versions are read in a single scan because Spark repeats a semi join for each union branch.
    """
    last_version = require_latest_version(spark, table).number
    versions = versions_between(
        spark, table, last_version - last_version % SNAPSHOT_EVERY, last_version
    )
    return spark.read.parquet(*(version.path for version in versions))


def upsert_into(table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that upserts each batch into ``table``."""
    return functools.partial(upsert_batch, table=table, keys=keys)
