"""Queries relating surgeries by shared postcodes, phone numbers and websites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.operators import catchment_network, organisations
from surgery_atlas.plans.shared_sql import CATCHMENTS_CTE, METRICS_CTE
from surgery_atlas.sources.tables import read_table, read_tables

_NEIGHBOURS_CTE = f"""{CATCHMENTS_CTE},
neighbours AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM catchments a JOIN catchments b USING (postcode) WHERE a.id <> b.id GROUP BY 1, 2)"""


def catchment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surgery pairs that share catchment postcodes, with their Jaccard similarity."""
    return catchment_network.catchment_overlap(
        read_table(spark, data_dir, "saved_listings")
    )


CATCHMENT_OVERLAP_SQL = f"""
WITH {_NEIGHBOURS_CTE}, sizes AS (SELECT id, count(*) AS size FROM catchments GROUP BY id)
SELECT n.id AS id_a, other AS id_b, a.size AS size_a, b.size AS size_b, shared AS shared_postcodes,
       shared / (a.size + b.size - shared) AS overlap
FROM neighbours n JOIN sizes a ON a.id = n.id JOIN sizes b ON b.id = other WHERE n.id < other
"""


def rating_versus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each surgery's average rating with those of surgeries overlapping its catchment."""
    tables = read_tables(spark, data_dir, "saved_listings", "saved_reviews")
    return catchment_network.rating_versus_neighbours(*tables)


RATING_VERSUS_NEIGHBOURS_SQL = f"""
WITH {_NEIGHBOURS_CTE}, {METRICS_CTE}
SELECT s.id, own.avg_rating, count(other) AS num_neighbours,
       count(theirs.avg_rating) AS num_rated_neighbours, avg(theirs.avg_rating) AS neighbour_avg,
       if(own.avg_rating IS NULL, NULL,
          count(*) FILTER (theirs.avg_rating > own.avg_rating)) AS num_better
FROM (SELECT DISTINCT id FROM catchments) s
LEFT JOIN metrics own ON own.id = s.id
LEFT JOIN neighbours n ON n.id = s.id
LEFT JOIN metrics theirs ON theirs.id = other
GROUP BY 1, 2
"""


def smoothed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth ratings towards the neighbour average to stabilise those based on few reviews."""
    tables = read_tables(spark, data_dir, "saved_listings", "saved_reviews")
    return catchment_network.smoothed_ratings(*tables)


SMOOTHED_RATINGS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE},
starred AS (SELECT id, rating FROM saved_reviews WHERE rating BETWEEN 1 AND 5),
surgeries AS (
    SELECT id, count(rating) AS n, coalesce(sum(rating), 0) AS total,
           (SELECT coalesce(avg(rating), 3) FROM starred) AS overall
    FROM (SELECT DISTINCT id FROM catchments) LEFT JOIN starred USING (id) GROUP BY id),
scores(pass, id, score) AS (
    SELECT 0, id, overall FROM surgeries
    UNION ALL
    SELECT own.pass + 1, s.id,
           (total + 10 * coalesce(sum(shared * theirs.score) / sum(shared), overall)) / (n + 10)
    FROM scores own JOIN surgeries s ON s.id = own.id
    LEFT JOIN neighbours ON neighbours.id = s.id LEFT JOIN scores theirs ON theirs.id = other
    WHERE own.pass < 10 GROUP BY own.pass, s.id, total, n, overall)
SELECT id, n AS num_ratings, score AS smoothed_rating
FROM scores JOIN surgeries USING (id) WHERE pass = 10
"""


def catchment_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local markets: connected components of surgeries linked by catchment postcodes."""
    return catchment_network.catchment_markets(
        read_table(spark, data_dir, "saved_listings")
    )


CATCHMENT_MARKETS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE},
reached(id, origin) AS (
    SELECT id, id FROM catchments
    UNION SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE origin < other),
members AS (SELECT id, min(origin) AS market_id FROM reached GROUP BY id),
markets AS (
    SELECT market_id, count(DISTINCT id) AS market_surgeries,
           count(DISTINCT postcode) AS market_postcodes
    FROM members JOIN catchments USING (id) GROUP BY market_id)
SELECT * FROM members JOIN markets USING (market_id)
"""


def catchment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the catchment overlap graph, keeping remote practices separate."""
    return catchment_network.catchment_communities(
        read_table(spark, data_dir, "saved_listings")
    )


def practice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisations: connected components of surgeries sharing a phone or website host."""
    tables = read_tables(spark, data_dir, "saved_listings", "saved_details")
    return organisations.practice_groups(*tables)


PRACTICE_GROUPS_SQL = r"""
WITH RECURSIVE contacts AS (
    SELECT id, 'phone' AS kind, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM saved_listings WHERE length(contact) >= 7
    UNION
    SELECT id, 'host',
           regexp_replace(regexp_extract(lower(website), '://([^/:?#]*)', 1), '^www\.', '') AS host
    FROM saved_details WHERE host <> ''),
links AS (SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (kind, contact)),
ids AS (SELECT id FROM saved_listings UNION SELECT id FROM saved_details),
reached(id, origin) AS (
    SELECT id, id FROM ids WHERE id IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""
