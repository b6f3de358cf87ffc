"""Scratch space on shared storage, and helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.sources.paths import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_paths: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "staged_paths"
)


@functools.cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="surgery-atlas-", ignore_cleanup_errors=True
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it gets a temporary folder that ends with the process.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return Path(_local_scratch().name).as_posix()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to shared storage so it survives executor loss."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(scratch_root(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as a staging table and return a DataFrame that reads it.

    This has more overhead than ``checkpoint``, but allows column pruning and gives the planner
    accurate size statistics. Its estimates grow without bound across successive checkpoints.
    """
    return _stage_at(rows, scratch_folder(rows.sparkSession, label))


def _stage_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    _staged_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def iterate_with_staging(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], label: str
) -> Iterator[DataFrame]:
    """Apply ``step`` repeatedly and yield each staged result.

    Each result is deleted once the next one has been written.
    """
    spark, previous_path = rows.sparkSession, None
    while True:
        path = scratch_folder(spark, label)
        rows = _stage_at(step(rows), path)
        if previous_path:
            fs, resolved_path = resolve_path(spark, previous_path)
            fs.delete(resolved_path, True)
        previous_path = path
        yield rows


@contextlib.contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``stage`` created within this context."""
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for fs, path in (resolve_path(spark, path) for path in paths):
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]
