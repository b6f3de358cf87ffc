"""The processed folder: one summary CSV per postcode."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from surgery_atlas.functions.csv_text import csv_line
from surgery_atlas.functions.text import strip_required_suffix
from surgery_atlas.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from surgery_atlas.sources.folders import (
    FileDelimiters,
    list_file_names,
    open_files,
    scan_folder,
    write_files,
)
from surgery_atlas.sources.paths import path_exists

# The file name suffix that follows the postcode.
SUMMARY_SUFFIX = "_surgery_summaries.csv"

_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # The writer quotes a leading '#', but not NUL, which is this option's default.
    "comment": "#",
    # With the default null marker, a quoted empty string would be read as null.
    "nullValue": uuid.uuid4().hex,
    # Buffers are allocated per file, and the defaults are a thousand times a typical file's size.
    "inputBufferSize": 1 << 14,
    "maxColumns": 256,
}


def _file_name() -> Column:
    return concat("postcode", lit(SUMMARY_SUFFIX)).alias("file_name")


def _postcode() -> Column:
    return strip_required_suffix(col("file_name"), SUMMARY_SUFFIX).alias("postcode")


def list_exported_postcodes(
    spark: SparkSession, folder: str, candidates: DataFrame | None = None
) -> DataFrame | None:
    """Return the postcodes that have a summary file, or None if the folder doesn't exist.

    If ``candidates`` is given, only those postcodes are checked.
    """
    if not path_exists(spark, folder):
        return None
    if candidates is None:
        return list_file_names(spark, folder).select(_postcode()).dropna()
    return open_files(candidates.select(_file_name()), folder).select(_postcode())


def write_summary_files(
    summary: DataFrame, folder: str, postcodes: DataFrame | None = None
) -> None:
    """Write or overwrite the CSV of each postcode in ``summary``, in listing order.

    Any of ``postcodes`` that has no rows gets a header-only file, so that no stale summary is left
    behind. Files of other postcodes are unchanged.
    """
    line = when(
        isnotnull("position"), csv_line(summary.select(*SUMMARY_COLUMNS).dtypes)
    )
    if postcodes is not None:
        summary = summary.unionByName(
            postcodes.select("postcode"), allowMissingColumns=True
        )
    delimiters = FileDelimiters(head=",".join(SUMMARY_COLUMNS) + "\n")
    write_files(summary, folder, _file_name(), line, ("position",), delimiters)


def read_summary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder back as ``postcode`` and the summary columns, exactly as written."""
    reader = spark.read.format("csv").schema(SUMMARY_SCHEMA).options(**_READ_OPTIONS)
    df = scan_folder(spark, reader, folder).filter(
        col("file_name").endswith(SUMMARY_SUFFIX)
    )
    return df.select(_postcode(), *SUMMARY_COLUMNS)
