"""Plan a national collection that covers every known surgery with few postcode searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs.result import JobResult
from surgery_atlas.operators.covering import covering_postcodes
from surgery_atlas.sources.versions import publish, read_latest

PLAN_TABLE = "collection_plan"


def plan_collection(listings: DataFrame, output: str) -> JobResult:
    """Publish the ``covering_postcodes`` of the listings and return the published table."""
    return JobResult(publish(covering_postcodes(listings), f"{output}/{PLAN_TABLE}"))


def read_collection_plan(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest plan, which the collection jobs use as their postcode requests."""
    return read_latest(spark, f"{output}/{PLAN_TABLE}")
