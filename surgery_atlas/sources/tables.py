"""The input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of ``name``. Missing columns are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return scan_table(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def postcode_table(spark: SparkSession, postcodes: Iterable[str]) -> DataFrame:
    """Convert postcodes to the single-column DataFrame that jobs expect."""
    return spark.createDataFrame(
        pa.table({"postcode": pa.array(postcodes, pa.string())})
    )
