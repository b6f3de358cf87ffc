"""Listing transformations shared by downstream analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, isnotnull, isnull, min_by, struct

from surgery_atlas.operators.skew import skew_join


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first listing by position for each postcode and surgery id, dropping null ids."""
    value_cols = [name for name in listings.columns if name not in ("postcode", "id")]
    # Positions don't tie, so one aggregate per column is safe, and Spark can prune unused ones.
    first_values = [min_by(name, "position").alias(name) for name in value_cols]
    return listings.filter(isnotnull("id")).groupBy("postcode", "id").agg(*first_values)


def with_listing_count(listings: DataFrame) -> DataFrame:
    """Add ``num_listings``, the row count per postcode and id. Null ids are grouped together.

    Returns the input unchanged if the column already exists.
    """
    if "num_listings" in listings.columns:
        return listings
    # An array makes the join key null-safe. Only the few duplicate keys are joined back.
    keyed = listings.withColumn("listed_as", array("postcode", "id"))
    counts = keyed.groupBy("listed_as").agg(count("*").alias("num_listings"))
    with_counts = skew_join(
        keyed, counts.filter(col("num_listings") > 1), ["listed_as"]
    )
    return with_counts.fillna({"num_listings": 1}).drop("listed_as")


def get_catchment_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings, then keep those whose postcode is in the surgery's catchment."""
    return deduplicate_listings(listings).filter("is_in_catchment")


def catchments(listings: DataFrame) -> DataFrame:
    """Return the distinct ``postcode`` and surgery ``id`` pairs with any in-catchment listing."""
    in_catchment = listings.filter(col("is_in_catchment") & isnotnull("id"))
    return in_catchment.select("postcode", "id").distinct()


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key``, using a join to avoid a window over a hot key."""
    return skew_join(
        df, df.groupBy(key).agg(count("*").alias(output_col)), [key], "inner"
    )


def nearness() -> Column:
    """Return a sort key for a postcode's listings: distance (nulls last), then position."""
    return struct(
        isnull("distance_miles").alias("is_unknown"), "distance_miles", "position"
    )
