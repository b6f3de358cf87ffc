"""Queries for surgery access by postcode and lookup demand by surgery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.operators import access
from surgery_atlas.plans.shared_sql import (
    DEDUPED_LISTINGS_CTE,
    METRICS_CTE,
    REQUESTS_CTE,
)
from surgery_atlas.sources.tables import read_table, read_tables
from surgery_atlas.sources.versions import publish
from surgery_atlas.workspace import scratch_folder

_LISTING_REVIEW_TABLES = ("saved_listings", "saved_reviews")
_REQUEST_LISTING_TABLES = ("postcode_requests", "saved_listings")


def nearest_surgeries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest in-catchment surgeries per postcode, with review metrics."""
    return access.nearest_surgeries(
        *read_tables(spark, data_dir, *_LISTING_REVIEW_TABLES)
    )


NEAREST_SURGERIES_SQL = f"""
WITH {DEDUPED_LISTINGS_CTE}, {METRICS_CTE}
SELECT postcode,
       row_number() OVER (PARTITION BY postcode ORDER BY distance_miles, position)::INT AS nearness,
       id, name, distance_miles, coalesce(num_reviews, 0) AS num_reviews, avg_rating
FROM kept LEFT JOIN metrics USING (id)
WHERE is_in_catchment AND distance_miles IS NOT NULL QUALIFY nearness <= 3
"""


def postcode_access_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surgery counts, nearest distances and the pooled rating for each postcode."""
    return access.access_profile(*read_tables(spark, data_dir, *_LISTING_REVIEW_TABLES))


POSTCODE_ACCESS_PROFILE_SQL = f"""
WITH {DEDUPED_LISTINGS_CTE}, {METRICS_CTE},
postcodes AS (SELECT postcode, count(*) AS num_listings FROM saved_listings GROUP BY 1)
SELECT postcode, num_listings, count(id) AS num_surgeries,
       count(*) FILTER (is_in_catchment) AS num_in_catchment,
       count(*) FILTER (distance_miles <= 1) AS num_within_mile,
       min(distance_miles) AS nearest_miles,
       min(distance_miles) FILTER (is_in_catchment) AS nearest_catchment_miles,
       coalesce(sum(m.num_ratings) FILTER (is_in_catchment), 0)::BIGINT AS num_ratings,
       sum(rating_sum) FILTER (is_in_catchment)
           / sum(m.num_ratings) FILTER (is_in_catchment) AS pooled_rating
FROM postcodes LEFT JOIN kept USING (postcode) LEFT JOIN metrics m USING (id) GROUP BY 1, 2
"""


def distance_rating_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postcode's Pareto-optimal surgeries by distance and rating."""
    return access.distance_rating_tradeoffs(
        *read_tables(spark, data_dir, *_LISTING_REVIEW_TABLES)
    )


DISTANCE_RATING_TRADEOFFS_SQL = f"""
WITH {DEDUPED_LISTINGS_CTE}, {METRICS_CTE},
candidates AS (
    SELECT postcode, id, distance_miles, is_in_catchment, num_ratings, avg_rating
    FROM kept JOIN metrics USING (id) WHERE distance_miles IS NOT NULL AND num_ratings > 0)
SELECT * FROM candidates a WHERE NOT EXISTS (
    SELECT 1 FROM candidates b
    WHERE b.postcode = a.postcode
      AND b.distance_miles <= a.distance_miles AND b.avg_rating >= a.avg_rating
      AND (b.distance_miles < a.distance_miles OR b.avg_rating > a.avg_rating))
"""


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up surgery coverage and ratings to district, area and national level."""
    return access.district_rollup(
        *read_tables(spark, data_dir, *_LISTING_REVIEW_TABLES)
    )


DISTRICT_ROLLUP_SQL = """
WITH placed AS (
    SELECT *, left(postcode, greatest(length(postcode) - 3, 0)) AS district FROM saved_listings),
grouped AS (
    SELECT 'district' AS level, district AS code, * FROM placed
    UNION ALL SELECT 'area', regexp_extract(district, '^[A-Z]*'), * FROM placed
    UNION ALL SELECT 'all', '', * FROM placed),
provision AS (
    SELECT level, code, count(DISTINCT postcode) AS num_postcodes,
           num_postcodes - count(DISTINCT postcode) FILTER (is_in_catchment) AS num_unserved,
           count(DISTINCT id) AS num_surgeries
    FROM grouped GROUP BY 1, 2),
ratings AS (
    SELECT level, code, count(row_id) AS num_reviews, avg(rating) AS avg_rating
    FROM (SELECT DISTINCT level, code, id FROM grouped) LEFT JOIN saved_reviews USING (id)
    GROUP BY 1, 2)
SELECT * FROM provision JOIN ratings USING (level, code)
"""


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of closing each surgery on the postcodes it serves."""
    return access.closure_impact(read_table(spark, data_dir, "saved_listings"))


CLOSURE_IMPACT_SQL = f"""
WITH {DEDUPED_LISTINGS_CTE},
ranked AS (
    SELECT id, count(*) OVER (PARTITION BY postcode) = 1 AS alone,
           distance_miles IS NOT NULL AND row_number() OVER by_distance = 1 AS nearest,
           lead(distance_miles) OVER by_distance - distance_miles AS detour
    FROM kept WHERE is_in_catchment
    WINDOW by_distance AS (PARTITION BY postcode ORDER BY distance_miles NULLS LAST, position))
SELECT id, count(*) AS num_served, count(*) FILTER (alone) AS num_stranded,
       count(*) FILTER (nearest) AS num_nearest, avg(detour) FILTER (nearest) AS avg_extra_miles,
       max(detour) FILTER (nearest) AS max_extra_miles
FROM ranked GROUP BY id
"""


def surgery_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute postcode lookups to the surgeries in their results, aggregated by month."""
    return access.surgery_demand(
        *read_tables(spark, data_dir, *_REQUEST_LISTING_TABLES)
    )


SURGERY_DEMAND_SQL = f"""
WITH {REQUESTS_CTE}, {DEDUPED_LISTINGS_CTE},
shown AS (
    SELECT *, count(*) FILTER (is_in_catchment) OVER (PARTITION BY request_id) AS serving
    FROM requests JOIN kept USING (postcode))
SELECT id, date_trunc('month', utc)::DATE AS month, count(*) AS num_shown,
       count(DISTINCT postcode) AS num_postcodes,
       count(*) FILTER (is_in_catchment) AS num_in_catchment,
       sum(if(is_in_catchment, 1 / serving, 0)) AS demand
FROM shown GROUP BY 1, 2
"""


def approx_surgery_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct lookup postcodes per surgery from stored quarterly sketches."""
    sketches = access.reach_sketches(
        *read_tables(spark, data_dir, *_REQUEST_LISTING_TABLES)
    )
    return access.estimated_reach(
        publish(sketches, scratch_folder(spark, "reach-sketches"))
    )


EXACT_SURGERY_REACH_SQL = f"""
WITH {REQUESTS_CTE}
SELECT id, period, count(DISTINCT postcode) AS postcodes
FROM requests JOIN saved_listings USING (postcode),
     unnest(['all', year(utc) || '-Q' || quarter(utc)]) AS periods(period)
WHERE id IS NOT NULL GROUP BY 1, 2
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance to listed surgeries, per area and nationally."""
    return access.distance_quantiles(read_table(spark, data_dir, "saved_listings"))


SORTED_DISTANCES_SQL = """
SELECT area, is_in_catchment, list(distance_miles ORDER BY distance_miles) AS miles
FROM saved_listings, unnest(['*', regexp_extract(postcode, '^[A-Z]*')]) AS areas(area)
WHERE distance_miles IS NOT NULL GROUP BY 1, 2
"""
