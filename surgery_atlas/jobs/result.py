"""Shared job result type and output folder layout."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

RAW_FOLDER = "raw"
PROCESSED_FOLDER = "processed"


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``rows`` and the reports it published under ``<output>/reports``."""

    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
