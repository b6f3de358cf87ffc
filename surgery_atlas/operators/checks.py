"""Data quality checks on listings, details and reviews.

Checks return the offending rows instead of raising, so that one bad record doesn't fail a
nationwide job. ``keys`` has the same meaning as in ``summary``.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from surgery_atlas.functions.text import fingerprint
from surgery_atlas.operators.listings import with_listing_count
from surgery_atlas.operators.skew import skew_join

# Fields present in both a listing and the surgery's details page.
SHARED_FIELDS = ("name", "address")


def _with_match_counts(
    listings: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``num_listings``, ``num_details`` and a ``problem`` code, null for a one-to-one match."""
    details_counts = details.groupBy(*keys).agg(F.count("*").alias("num_details"))
    with_counts = skew_join(with_listing_count(listings), details_counts, keys).fillna(
        {"num_details": 0}
    )
    problem = (
        when(isnull("id"), "no_id")
        .when(col("num_listings") > 1, "listed_twice")
        .when(col("num_details") == 0, "no_details")
        .when(col("num_details") > 1, "details_twice")
    )
    return with_counts.withColumn("problem", problem)


def join_cardinality(
    listings: DataFrame, details: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return listings that a join to details would drop or duplicate. The summary excludes them."""
    violations = _with_match_counts(listings, details, keys).filter(
        isnotnull("problem")
    )
    return violations.select(
        "postcode", "position", "id", "num_listings", "num_details", "problem"
    )


def field_agreement(
    listings: DataFrame, details: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per listing, details record and mismatched field. Nulls are ignored."""
    variants = details.groupBy(*keys, struct(*SHARED_FIELDS).alias("stated")).count()
    comparisons = [
        struct(
            lit(field).alias("field"),
            col(field).alias("listing_value"),
            col("stated")[field].alias("details_value"),
        )
        for field in SHARED_FIELDS
    ]
    return (
        skew_join(listings, variants, keys, "inner")
        .select("postcode", "position", "id", "count", inline(array(*comparisons)))
        .filter(col("listing_value") != col("details_value"))
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )


def check_postcode_consistency(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Check per postcode that listings and details join one-to-one and their shared fields match.

    ``totals_pass`` checks cardinality by row count only, so a missing record and a duplicate cancel
    out; ``published`` checks every key. Matching records are pre-aggregated to avoid join fan-out.
    Assumes that names, and the addresses in details, are never null.
    """
    details_with_id = details.filter(isnotnull("id"))
    # The second grouping set lets a listing with a null address match on id and name alone.
    grouping_sets = [["id", "name", "address"], ["id", "name"]]
    match_key = array("id", *SHARED_FIELDS).alias("claim")
    match_counts = details_with_id.groupingSets(
        grouping_sets, "id", *SHARED_FIELDS
    ).agg(F.count("*").alias("agreeing"))
    with_counts = _with_match_counts(listings, details_with_id, ["id"]).select(
        "*", match_key
    )
    with_counts = skew_join(
        with_counts, match_counts.select(match_key, "agreeing"), ["claim"]
    ).fillna({"agreeing": 0})
    totals = with_counts.groupBy("postcode").agg(
        F.count("*").alias("num_listings"),
        F.sum("num_details").alias("num_matches"),
        F.sum(col("num_details") - col("agreeing")).alias("num_disagreements"),
        F.count("problem").alias("num_bad_keys"),
    )
    fields_match = col("num_disagreements") == 0
    return totals.select(
        "postcode",
        "num_listings",
        "num_matches",
        "num_disagreements",
        (fields_match & (col("num_matches") == col("num_listings"))).alias(
            "totals_pass"
        ),
        "num_bad_keys",
        (fields_match & (col("num_bad_keys") == 0)).alias("published"),
    )


def orphan_records(
    listings: DataFrame, details: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the details and reviews for each id, including null, that has no matching listing."""
    records = details.select("id", lit(False).alias("is_review")).unionByName(
        reviews.select("id", lit(True).alias("is_review"), "collected_at"),
        allowMissingColumns=True,
    )
    per_id = records.groupBy("id").agg(
        count_if(~col("is_review")).alias("num_details"),
        count_if("is_review").alias("num_reviews"),
        F.max("collected_at").alias("last_collected_at"),
    )
    return per_id.join(listings.select("id").distinct(), "id", "left_anti")


def field_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's string columns: row, null, empty and distinct counts, and max length."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        fields = [name for name, dtype in df.dtypes if dtype == "string"]
        value = col("value")
        # Hash values that are at least as long as a digest to reduce shuffle size.
        value_key = when(octet_length(value) >= 32, fingerprint(value)).otherwise(
            value.cast("binary")
        )
        values = df.unpivot([], fields, "field", "value")
        counts = values.groupBy(
            "field", value_key, F.length(value).alias("length")
        ).count()
        # Add a zero-count row per field so that an empty table's fields still appear.
        placeholders = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(fields)), lit(None), lit(0)
        )
        counts = counts.select("field", "length", "count").union(placeholders)
        return counts.withColumn("table_name", lit(table_name))

    length, count = col("length"), col("count")
    counts = functools.reduce(
        DataFrame.union, (profile_table(*table) for table in tables.items())
    )
    return counts.groupBy("table_name", "field").agg(
        F.sum(count).alias("num_rows"),
        F.sum(when(length.isNull(), count).otherwise(0)).alias("num_null"),
        F.sum(when(length == 0, count).otherwise(0)).alias("num_empty"),
        F.count(length).alias("num_distinct"),
        F.max(length).alias("max_length"),
    )
