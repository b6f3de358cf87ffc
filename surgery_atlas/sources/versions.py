"""Output tables with atomic commits and immutable versions.

Every write goes to a new subfolder ``v<number>-<attempt>`` and is committed only once Spark writes
its ``_SUCCESS`` marker. A job can therefore read the table it replaces, an interrupted job leaves
the table unchanged, and readers of an older version are unaffected. A table supports one writer at
a time. This module never deletes old versions.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from surgery_atlas.sources.paths import MatchingPaths, escape_glob, path_exists
from surgery_atlas.workspace import run_concurrently

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# In an append-only table, this many versions of one tier are compacted into one of the next tier.
COMPACTION_INTERVAL = 8


class Version(NamedTuple):
    """A table version at ``path`` that holds the rows of versions ``first`` through ``number``."""

    number: int
    first: int
    path: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from its folder name."""
        number, first = re.search(r"/v(\d+)-[^/]*?(?:-from(\d+))?\Z", path).groups()
        return cls(int(number), int(first or number), escape_glob(path))


def live_versions(spark: SparkSession, table: str) -> Iterator[Version]:
    """Yield committed versions, newest first, skipping those compacted into a later version."""
    paths = MatchingPaths(spark, f"{escape_glob(table)}/v{'[0-9]' * 10}-*")
    end = len(paths)
    while end:
        end -= 1
        if path_exists(spark, f"{paths[end]}/_SUCCESS"):
            yield (version := Version.at(paths[end]))
            end = bisect.bisect_left(
                paths, version.first, key=lambda path: Version.at(path).number
            )


def latest_version(spark: SparkSession, table: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(live_versions(spark, table), None)


def require_latest_version(spark: SparkSession, table: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    if version := latest_version(spark, table):
        return version
    raise FileNotFoundError(f"{table} has no finished version.")


def versions_between(
    spark: SparkSession, table: str, first: int, last: int
) -> list[Version]:
    """Return the ``live_versions`` numbered from ``first`` to ``last``, inclusive."""
    recent = itertools.takewhile(
        lambda v: v.number >= first, live_versions(spark, table)
    )
    return [version for version in recent if version.number <= last]


def _next_version_number(spark: SparkSession, table: str) -> int:
    latest = latest_version(spark, table)
    return latest.number + 1 if latest else 0


def _new_version_path(table: str, number: int) -> str:
    return f"{table}/v{number:010d}-{uuid.uuid4().hex[:12]}"


def write_version(
    rows: DataFrame,
    table: str,
    number: int,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write a version and read it back. If a number has several attempts, readers use only one."""
    path = _new_version_path(table, number)
    rows.write.format(file_format).options(**_MARK_SUCCESS, **options).save(path)
    reader = rows.sparkSession.read.format(file_format).schema(rows.schema)
    return reader.options(**options).load(escape_glob(path))


def publish(
    rows: DataFrame, table: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write ``rows`` as the table's next version and read it back."""
    number = _next_version_number(rows.sparkSession, table)
    return write_version(rows, table, number, file_format, **options)


def append_version(rows: DataFrame, table: str, number: int | None = None) -> None:
    """Append ``rows`` to a Parquet table as version ``number``, which defaults to the next one.

    Nothing is written if that version or a later one is already committed.

    Every 8th version compacts the previous 7, every 64th the previous 63, and so on. A row is
    therefore rewritten once per tier, and a reader opens at most 7 folders per tier.
    """
    spark = rows.sparkSession
    next_number = _next_version_number(spark, table)
    number = next_number if number is None else number
    if number < next_number:
        # A replayed batch must still be computed for the stream to commit its state.
        rows.write.format("noop").mode("append").save()
        return
    span = 1
    while (number + 1) % (span * COMPACTION_INTERVAL) == 0:
        span *= COMPACTION_INTERVAL
    first = number + 1 - span
    if to_compact := [
        version.path for version in versions_between(spark, table, first, number)
    ]:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*to_compact))
    rows.write.options(**_MARK_SUCCESS).parquet(
        f"{_new_version_path(table, number)}-from{first}"
    )


def read_latest(
    spark: SparkSession, table: str, reader: DataFrameReader | None = None
) -> DataFrame:
    """Read the latest version of a snapshot table. Formats other than Parquet need a ``reader``."""
    return (reader or spark.read.format("parquet")).load(
        require_latest_version(spark, table).path
    )


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Read all live versions of an append-only Parquet table."""
    versions = versions_between(
        spark, table, 0, require_latest_version(spark, table).number
    )
    return spark.read.parquet(*(version.path for version in versions))


def publish_reports(
    output: str, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish each report to ``<output>/reports/<name>`` and read it back."""
    spark = next(iter(reports.values())).sparkSession
    writes = (
        functools.partial(publish, report, f"{output}/reports/{name}")
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *writes)))
