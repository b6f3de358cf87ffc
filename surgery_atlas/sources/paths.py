"""Path utilities backed by the session's Hadoop file systems."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, which resolves identically on every executor."""
    return resolve_path(spark, path)[1].toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, qualified_path = resolve_path(spark, path)
    return filesystem.exists(qualified_path)


def count_source_files(scan: DataFrame) -> int:
    """Count a scan's input files without fetching their paths from the JVM."""
    return len(scan._jdf.inputFiles())


def source_paths(scan: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``path`` of each input file of a scan, including empty files."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


class MatchingPaths(Sequence[str]):
    """The sorted paths that match a glob pattern, fetched lazily from the JVM."""

    def __init__(self, spark: SparkSession, pattern: str) -> None:
        filesystem, path = resolve_path(spark, pattern)
        self._matches = filesystem.globStatus(path) or ()

    def __len__(self) -> int:
        return len(self._matches)

    def __getitem__(self, index: int) -> str:
        return self._matches[index].getPath().toString()
