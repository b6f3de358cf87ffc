"""Report which raw files are available for each requested postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from surgery_atlas.operators.requests import postcode_demand
from surgery_atlas.sources.raw_folder import FILE_SUFFIXES, filter_postcode_files


def requested_file_sizes(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the sizes of each requested postcode's three files, with null for missing files."""
    sizes = {
        f"{kind}_bytes": F.max(when(col("file_kind") == kind, octet_length("body")))
        for kind in FILE_SUFFIXES
    }
    file_stats = (
        filter_postcode_files(files)
        .groupBy("postcode")
        .agg(
            *(size.cast("bigint").alias(name) for name, size in sizes.items()),
            (count("*") == len(FILE_SUFFIXES)).alias("has_all_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    demand = postcode_demand(requests).select("postcode", "num_requests")
    return demand.join(file_stats, "postcode", "left").fillna({"has_all_files": False})
