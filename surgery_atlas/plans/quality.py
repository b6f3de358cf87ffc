"""Data quality checks on the saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.operators import checks, register
from surgery_atlas.operators.organisations import find_duplicate_candidates
from surgery_atlas.plans.shared_sql import UNIQUE_DETAILS_CTE
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.sources.versions import publish
from surgery_atlas.workspace import scratch_folder

_TEXT_FIELDS = {
    "saved_listings": ("id", "name", "nhs_url", "address", "phone_number"),
    "saved_details": ("id", "name", "address", "website"),
    "saved_reviews": ("id", "review_title", "review_content", "review_response"),
}


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that would cause the join to details to drop or duplicate rows."""
    return checks.join_cardinality(
        *read_tables(spark, data_dir, "saved_listings", "saved_details")
    )


CHECK_JOIN_CARDINALITY_SQL = """
WITH counted AS (
    SELECT postcode, position, id, count(*) OVER (PARTITION BY postcode, id) AS num_listings,
           (SELECT count(*) FROM saved_details d WHERE d.id = l.id) AS num_details
    FROM saved_listings l)
SELECT *, CASE WHEN id IS NULL THEN 'no_id' WHEN num_listings > 1 THEN 'listed_twice'
               WHEN num_details = 0 THEN 'no_details' ELSE 'details_twice' END AS problem
FROM counted WHERE num_listings <> 1 OR num_details <> 1
"""


def check_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name and address mismatches between listings and their details records."""
    return checks.field_agreement(
        *read_tables(spark, data_dir, "saved_listings", "saved_details")
    )


CHECK_FIELD_AGREEMENT_SQL = " UNION ALL ".join(f"""
SELECT postcode, position, id, '{field}' AS field, l.{field} AS listing_value,
       d.{field} AS details_value
FROM saved_listings l JOIN saved_details d USING (id) WHERE l.{field} <> d.{field}
""" for field in ("name", "address"))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find details and reviews excluded from the summary because their id matches no listing."""
    return checks.orphan_records(*read_tables(spark, data_dir, *_TEXT_FIELDS))


ORPHAN_RECORDS_SQL = """
WITH records AS (
    SELECT id, 'details' AS kind, NULL AS collected_at FROM saved_details
    UNION ALL SELECT id, 'review', collected_at FROM saved_reviews)
SELECT id, count(*) FILTER (kind = 'details') AS num_details,
       count(*) FILTER (kind = 'review') AS num_reviews, max(collected_at) AS last_collected_at
FROM records ANTI JOIN saved_listings USING (id) GROUP BY id
"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and distinct values in each extracted text field."""
    return checks.field_completeness(
        {
            table: read_table(spark, data_dir, table).select(*fields)
            for table, fields in _TEXT_FIELDS.items()
        }
    )


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{field}' AS field, count(*) AS num_rows,
       count(*) - count({field}) AS num_null, count(*) FILTER ({field} = '') AS num_empty,
       count(DISTINCT {field}) AS num_distinct, max(length({field}))::INT AS max_length
FROM {table}
""" for table, fields in _TEXT_FIELDS.items() for field in fields)


def duplicate_surgery_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: id pairs with the same normalised address and similar names."""
    return find_duplicate_candidates(read_table(spark, data_dir, "saved_details"))


DUPLICATE_SURGERY_CANDIDATES_SQL = f"""
WITH {UNIQUE_DETAILS_CTE},
simplified AS (
    SELECT id, name, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS simple_name,
           regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS place
    FROM sole_details WHERE simple_name <> '' AND place <> '')
SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b,
       levenshtein(a.simple_name, b.simple_name)::INT AS name_edits
FROM simplified a JOIN simplified b ON a.place = b.place AND a.id < b.id WHERE name_edits <= 3
"""


def surgery_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one reconciled record per surgery, listing any conflicting fields."""
    tables = read_tables(spark, data_dir, "saved_listings", "saved_details")
    return publish(
        register.build_surgery_register(*tables), scratch_folder(spark, "register")
    )
