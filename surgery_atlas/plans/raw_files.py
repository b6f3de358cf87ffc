"""Queries over the archived raw folder of per-postcode CSV and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.jobs import load
from surgery_atlas.jobs.merge import consolidate_review_files
from surgery_atlas.jobs.result import RAW_FOLDER
from surgery_atlas.operators.file_selection import requested_file_sizes
from surgery_atlas.plans.shared_sql import REQUESTS_CTE
from surgery_atlas.sources.folders import restore_folder
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.workspace import scratch_folder


def restore_output_folder(spark: SparkSession, data_dir: str) -> str:
    """Create an output folder with the archived files in its raw folder and return its path."""
    output_dir = scratch_folder(spark, "restored")
    restore_folder(
        read_table(spark, data_dir, "raw_files"), f"{output_dir}/{RAW_FOLDER}"
    )
    return output_dir


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listings CSV files into one typed table, aligning their differing columns."""
    output_dir = restore_output_folder(spark, data_dir)
    return load.load_listings(
        spark, f"{output_dir}/{RAW_FOLDER}", output_dir
    ).rows.drop("position")


def read_details_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable details JSON files into one flat table."""
    output_dir = restore_output_folder(spark, data_dir)
    return load.load_details(spark, f"{output_dir}/{RAW_FOLDER}", output_dir).rows


def read_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable reviews JSON files into one typed table."""
    output_dir = restore_output_folder(spark, data_dir)
    return load.load_reviews(spark, f"{output_dir}/{RAW_FOLDER}", output_dir).rows


def consolidate_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surgery's reviews from only the latest file that has reviews for it."""
    raw_files = read_table(spark, data_dir, "raw_files")
    return consolidate_review_files(
        raw_files, scratch_folder(spark, "consolidated")
    ).rows


def select_postcode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the three input files exist for each requested postcode, with their sizes."""
    return requested_file_sizes(
        *read_tables(spark, data_dir, "postcode_requests", "raw_files")
    )


SELECT_POSTCODE_FILES_SQL = f"""
WITH {REQUESTS_CTE},
demand AS (SELECT postcode, count(*) AS num_requests FROM requests WHERE postcode <> '' GROUP BY 1)
SELECT demand.*, strlen(l.body) AS listings_bytes, strlen(d.body) AS details_bytes,
       strlen(r.body) AS reviews_bytes,
       l.body IS NOT NULL AND d.body IS NOT NULL AND r.body IS NOT NULL AS has_all_files,
       greatest(l.modified_at, d.modified_at, r.modified_at) AS last_modified
FROM demand
LEFT JOIN raw_files l ON l.file_name = postcode || '_gp_surgeries.csv'
LEFT JOIN raw_files d ON d.file_name = postcode || '_surgery_details.json'
LEFT JOIN raw_files r ON r.file_name = postcode || '_surgery_reviews.json'
"""
