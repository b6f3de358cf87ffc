"""Distributed reads and writes of individually named files, such as one CSV per postcode.

Spark's own writer can't name files, and a partition folder per postcode is committed one rename at
a time at the end of the job. Here each task writes its files to a hidden staging folder and moves
them into place once they are complete. Each file is therefore written atomically, task retries are
idempotent, and other files in the folder are never modified.

File names come from data, so they are percent-encoded to prevent path traversal, glob expansion and
hidden files. A name too long for a file system is split across subfolders. Safe names, made of
letters, digits, '_', '-' and '.', are stored unchanged.
"""

from __future__ import annotations

import itertools
import math
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote, unquote_to_bytes, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lead,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    timestamp_millis,
    try_url_decode,
    udf,
    when,
)

from surgery_atlas.schemas import TABLE_SCHEMAS
from surgery_atlas.sources.paths import (
    count_source_files,
    escape_glob,
    path_exists,
    qualified_uri,
    source_paths,
)
from surgery_atlas.workspace import checkpoint

_LONGEST_NAME = 200
_CONTINUED = "/~"
_FILES_AT_ONCE = 64
_FILES_PER_TASK = 8192
_MOVES_AT_ONCE = 1024
_ORDINARY = re.compile(rf"(?a)(?![._])[\w.-]{{1,{_LONGEST_NAME}}}")
# File names that Spark's readers ignore.
_HIDDEN = re.compile(rb"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


class FileDelimiters(NamedTuple):
    """A file's header, record separator and footer."""

    head: str = ""
    separator: str = ""
    tail: str = ""


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_file_name(file_name: str) -> str:
    if _ORDINARY.fullmatch(file_name):
        return file_name
    name = (
        re.sub(r"\A[._]|~", lambda m: f"%{ord(m[0]):X}", quote(file_name, safe=""))
        or "%"
    )
    return _CONTINUED.join(map("".join, itertools.batched(name, _LONGEST_NAME)))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _decode_file_name(stored_name: Column) -> Column:
    name = replace(stored_name, lit(_CONTINUED), lit(""))
    return when(~name.contains("/"), _percent_decode(name))


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview, bool]]:
    """Yield ``(file_name, content, is_last)`` for each file's consecutive rows in each batch."""
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["file_name"])
        texts = batch["text"].cast(pa.large_binary())
        run_ends = runs.run_ends.to_numpy()
        # Arrow stores a column's values contiguously, so each chunk is a zero-copy slice.
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)[
            texts.offset :
        ]
        boundaries, content = starts[np.append(0, run_ends)].tolist(), memoryview(
            data or b""
        )
        yield from zip(
            runs.values.to_pylist(),
            (content[start:stop] for start, stop in itertools.pairwise(boundaries)),
            np.asarray(batch["is_last"])[run_ends - 1].tolist(),
        )


def _write_parts(parts: DataFrame, folder: str, delimiters: FileDelimiters) -> None:
    """Write rows of ``file_name``, ``text`` and ``is_last``, already grouped by file and sorted."""
    filesystem, root = _resolve_filesystem(qualified_uri(parts.sparkSession, folder))
    filesystem.create_dir(root)
    header, separator, footer = (delimiter.encode() for delimiter in delimiters)

    def stage_file(
        name: str, chunks: Iterator[tuple], tmp_path: str
    ) -> tuple[str, str]:
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 16
        ) as file:
            file.write(header)
            # Every record is prefixed with a separator, so skip it for the first one in the file.
            start = len(separator)
            for _, content, is_last in chunks:
                if content:
                    file.write(content[start:])
                    start = 0
            file.write(footer)
        # If the executor dies, the task's input ends without an error, so check for truncation.
        if not is_last:
            raise EOFError(f"The rows of {name} were cut off.")
        stored_name = _encode_file_name(name)
        target_path = posixpath.join(root, stored_name)
        if _CONTINUED in stored_name:
            filesystem.create_dir(posixpath.dirname(target_path))
        return tmp_path, target_path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A separate staging folder per task reduces contention between tasks.
        staging_dir = posixpath.join(root, f".unfinished-{uuid.uuid4().hex}")
        filesystem.create_dir(staging_dir)
        try:
            files = enumerate(
                itertools.groupby(_iter_file_chunks(batches), itemgetter(0))
            )
            staged = (
                stage_file(*file, f"{staging_dir}/{index}") for index, file in files
            )
            # Moves into a folder are serialized, so batch them to reduce lock contention.
            for moves in itertools.batched(staged, _MOVES_AT_ONCE):
                for tmp_path, target_path in moves:
                    filesystem.move(tmp_path, target_path)
        finally:
            filesystem.delete_dir(staging_dir)
        yield from ()

    prefixed_text = coalesce(concat(lit(delimiters.separator), "text"), lit(""))
    df = parts.select("file_name", prefixed_text.alias("text"), "is_last")
    df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def write_files(
    df: DataFrame,
    folder: str,
    file_name: Column,
    text: Column,
    order: Sequence[str],
    delimiters: FileDelimiters = FileDelimiters(),
    within: Sequence[str] = (),
) -> None:
    """Write each row's ``text`` to the file ``file_name``, overwriting any file of that name.

    A null ``text`` adds no content but still creates the file. Text is rendered before the shuffle,
    so a task with a large file only sorts and copies bytes, and never holds them all in memory.

    ``within`` lists columns that are constant within each file. If ``df`` is already partitioned by
    them, no shuffle is needed.
    """
    file_window = Window.partitionBy("file_name", *within).orderBy(*order)
    parts = (
        df.select(file_name.alias("file_name"), text.alias("text"), *within, *order)
        .withColumn("is_last", lead("file_name").over(file_window).isNull())
        .sortWithinPartitions("file_name", *within, *order)
    )
    _write_parts(parts, folder, delimiters)


def restore_folder(files: DataFrame, folder: str) -> None:
    """Restore files from an archive table with a unique ``file_name`` and a ``body`` per row."""
    parts = files.select(
        "file_name", col("body").alias("text"), lit(True).alias("is_last")
    )
    _write_parts(parts, folder, FileDelimiters())


def _load(spark: SparkSession, reader: DataFrameReader, folder: str) -> DataFrame:
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    path = escape_glob(unquote(qualified_uri(spark, folder)))
    return reader.option("recursiveFileLookup", True).load(path)


def _num_tasks(spark: SparkSession, num_files: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_files, cores), math.ceil(num_files / _FILES_PER_TASK))


def _mounted_path(spark: SparkSession, folder: str) -> bytes | None:
    """Return the folder's local path if it is on a mounted file system, otherwise None."""
    uri = urlsplit(qualified_uri(spark, folder))
    path = unquote_to_bytes(uri.path)
    return path if uri.scheme == "file" and os.path.isdir(path) else None


def _iter_stored_names(path: bytes, above: bytes = b"") -> Iterator[tuple[bytes]]:
    """Yield a folder's encoded file names. Subfolders are searched only for split long names."""
    with os.scandir(path) as entries:
        for entry in entries:
            if _HIDDEN.search(entry.name) or (
                above and not entry.name.startswith(b"~")
            ):
                continue
            if entry.is_file():
                yield (above + entry.name,)
            elif entry.is_dir():
                yield from _iter_stored_names(entry.path, above + entry.name + b"/")


def _list_mounted(spark: SparkSession, root: bytes) -> DataFrame:
    """Snapshot each file's ``file_name`` and ``stored_name``, repartitioned across tasks."""
    names = spark.sparkContext.parallelize([root], 1).flatMap(_iter_stored_names)
    listing = checkpoint(
        spark.createDataFrame(names, "stored_name binary", verifySchema=False)
    )
    repartitioned = checkpoint(listing.repartition(_num_tasks(spark, listing.count())))
    name = _decode_file_name(make_valid_utf8(col("stored_name").cast("string")))
    return repartitioned.withColumn("file_name", name).filter(isnotnull("file_name"))


def _read_mounted(spark: SparkSession, root: bytes) -> DataFrame:
    # A plain UDF allows filter pushdown and holds far fewer files in memory than an Arrow one.
    @udf("content binary, millis long", useArrow=False)
    def read_file(stored_name):
        with open(os.path.join(root, bytes(stored_name)), "rb", buffering=0) as file:
            content = file.read()
            return content, (
                os.fstat(file.fileno()).st_mtime_ns // 10**6 if content else None
            )

    files = _list_mounted(spark, root).select(
        "file_name", read_file("stored_name").alias("file")
    )
    modified_at = timestamp_millis("file.millis").alias("modificationTime")
    return _as_files(files.select("file_name", "file.content", modified_at))


def _with_file_name(df: DataFrame, path: str, folder: str) -> DataFrame:
    """Add ``file_name``, decoded from the ``path`` column, and filter out nested files."""
    depth = urlsplit(qualified_uri(df.sparkSession, folder)).path.rstrip("/").count("/")
    rel_path = regexp_extract(
        path, rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{depth}}}/(.*)", 1
    )
    with_name = df.withColumn("file_name", _decode_file_name(_percent_decode(rel_path)))
    return with_name.filter(isnotnull("file_name"))


def _prepare_scan(scan: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name`` to a scan and coalesce it, so Spark doesn't run a task every few files."""
    num_tasks = _num_tasks(scan.sparkSession, count_source_files(scan))
    return _with_file_name(scan, "_metadata.file_path", folder).coalesce(num_tasks)


def _as_files(df: DataFrame) -> DataFrame:
    body = make_valid_utf8(col("content").cast("string")).alias("body")
    return df.select("file_name", body, col("modificationTime").alias("modified_at"))


def scan_folder(spark: SparkSession, reader: DataFrameReader, folder: str) -> DataFrame:
    """Load an existing folder with ``reader``, adding each row's source ``file_name``."""
    return _prepare_scan(_load(spark, reader, folder), folder)


def list_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file in an existing folder, without opening the files."""
    if root := _mounted_path(spark, folder):
        return _list_mounted(spark, root).select("file_name")
    listing = source_paths(_load(spark, spark.read.format("binaryFile"), folder))
    return _with_file_name(listing, "path", folder).select("file_name")


def open_files(file_names: DataFrame, folder: str) -> DataFrame:
    """Read the named files as ``file_name``, ``body`` and ``modified_at``, skipping missing ones.

    Tasks open the files by name, so the cost doesn't depend on the size of the folder.
    """
    filesystem, root = _resolve_filesystem(
        qualified_uri(file_names.sparkSession, folder)
    )

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(path, compression=None) as file:
            return file.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requested_names = (
            name for batch in batches for name in batch["file_name"].to_pylist()
        )
        for names in itertools.batched(requested_names, _FILES_AT_ONCE):
            infos = filesystem.get_file_info(
                [posixpath.join(root, _encode_file_name(n)) for n in names]
            )
            rows = [
                (name, read_bytes(info.path), info.mtime)
                for name, info in zip(names, infos)
                if info.is_file
            ]
            if rows:
                yield pa.record_batch(
                    [*zip(*rows)], ["file_name", "content", "modificationTime"]
                )

    schema = "file_name string, content binary, modificationTime timestamp"
    return _as_files(
        file_names.select("file_name").dropna().mapInArrow(read_partition, schema)
    )


def read_files(spark: SparkSession, folder: str, missing_ok: bool = False) -> DataFrame:
    """Read all files as ``file_name``, ``body`` and ``modified_at``, listing the folder once.

    Filters on ``file_name`` are pushed down to the listing, so other files aren't opened. Empty
    files have a null ``modified_at``. A mounted folder's listing is streamed into a DataFrame. Any
    other store is listed by Spark, which keeps the listing in memory.
    """
    if missing_ok and not path_exists(spark, folder):
        return spark.createDataFrame([], TABLE_SCHEMAS["raw_files"])
    if root := _mounted_path(spark, folder):
        return _read_mounted(spark, root)
    scan = _load(spark, spark.read.format("binaryFile"), folder)
    non_empty = _as_files(_prepare_scan(scan, folder))
    # Spark's file sources skip empty files. Add them back so that they can be reported.
    listing = _with_file_name(source_paths(scan), "path", folder)
    empty = checkpoint(
        listing.join(non_empty.select("file_name"), "file_name", "left_anti")
    )
    return non_empty.union(empty.select("file_name", lit(""), lit(None)))


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
