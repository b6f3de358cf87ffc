"""File-based streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.schemas import TABLE_SCHEMAS
from surgery_atlas.sources.tables import scan_table
from surgery_atlas.workspace import scratch_folder


def stream_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_folder(
    spark: SparkSession, folder: str, table: str, max_batches: int
) -> DataFrame:
    """Stream a table's existing files in place, in at most ``max_batches`` micro-batches."""
    num_files = len(scan_table(spark, folder, table).inputFiles())
    return stream_folder(
        spark, folder, table, max(math.ceil(num_files / max_batches), 1)
    )


def split_into_files(df: DataFrame, files_per_partition: int) -> str:
    """Write ``df`` as smaller files in a new scratch folder and return its path.

    A micro-batch reads whole files, so smaller files allow smaller batches.
    """
    folder = scratch_folder(df.sparkSession, "replay")
    num_files = files_per_partition * max(df.rdd.getNumPartitions(), 1)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        folder
    )
    return folder
