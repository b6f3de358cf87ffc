"""The Spark session that the command line uses. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Approximate compression ratio of text in Parquet. Without it, Spark broadcasts large tables.
    "spark.sql.sources.fileCompressionFactor": "6",
    # By default Spark starts a task for every 32 files, however small they are.
    "spark.sql.files.openCostInBytes": "512k",
    # Streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many short stages, so codegen takes up much of a small run. Cache the compiled
    # classes, and disable artifact isolation to avoid a remote lookup for every class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName("surgery-atlas")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def set_default_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Set the Arrow batch size to just under ``max_bytes``, unless it is already configured.

    The executor and the Python worker each hold several copies of a batch, and Spark's default
    is 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, max_bytes * 15 // 16)
