"""Queries over surgery opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgery_atlas.operators import opening_hours
from surgery_atlas.plans.shared_sql import (
    CATCHMENTS_CTE,
    DAYS,
    DEDUPED_LISTINGS_CTE,
    REQUESTS_CTE,
    UNIQUE_DETAILS_CTE,
)
from surgery_atlas.sources.tables import read_table, read_tables

# One row per surgery, weekday and open minute. DuckDB has no regex lookbehind, so the pattern's
# second alternative consumes digits and colons that are not part of a valid time range.
_TIME_PATTERN = "(1[0-2]|[1-9])(?::([0-5][0-9]))?([ap])m"
_OPEN_MINUTES_CTE = f"""{UNIQUE_DETAILS_CTE},
spelt AS (
    SELECT id, day, unnest(regexp_extract_all(
        lower(list_filter(opening_times, lambda e: e.day = day)[-1].hours),
        '{_TIME_PATTERN} to {_TIME_PATTERN}|[0-9:]+')) AS span
    FROM sole_details, {DAYS}),
clocks AS (
    SELECT id, day, regexp_extract(span, '{_TIME_PATTERN} to {_TIME_PATTERN}',
                                   ['h1', 'm1', 'half1', 'h2', 'm2', 'half2']) AS t
    FROM spelt WHERE contains(span, ' to ')),
spans AS (
    SELECT id, day,
           t.h1::INT % 12 * 60 + ('0' || t.m1)::INT + if(t.half1 = 'p', 720, 0) AS opens,
           t.h2::INT % 12 * 60 + ('0' || t.m2)::INT + if(t.half2 = 'p', 720, 0) AS closes
    FROM clocks),
open_minutes AS (
    SELECT DISTINCT id, day, unnest(range(opens, if(closes = 0, 1440, closes)))::INT AS minute
    FROM spans)"""


def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text opening hours into merged intervals per surgery and weekday."""
    return opening_hours.opening_intervals(read_table(spark, data_dir, "saved_details"))


OPENING_INTERVALS_SQL = f"""
WITH {_OPEN_MINUTES_CTE},
numbered AS (
    SELECT *, minute - row_number() OVER (PARTITION BY id, day ORDER BY minute) AS stretch
    FROM open_minutes)
SELECT id, day, min(minute) AS start_minute, max(minute) + 1 AS end_minute
FROM numbered GROUP BY id, day, stretch
"""


def weekly_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each surgery's weekly open minutes, with early, evening and weekend subtotals."""
    return opening_hours.weekly_opening_hours(
        read_table(spark, data_dir, "saved_details")
    )


WEEKLY_OPENING_HOURS_SQL = f"""
WITH {_OPEN_MINUTES_CTE},
daily AS (
    SELECT id, day IN ('saturday', 'sunday') AS weekend, count(*) AS minutes,
           count(*) FILTER (minute < 480) AS early, count(*) FILTER (minute >= 1110) AS evening,
           max(minute) + 1 - min(minute) - count(*) AS breaks
    FROM open_minutes GROUP BY id, day)
SELECT id, count(minutes)::INT AS days_open, coalesce(sum(minutes), 0)::BIGINT AS weekly_minutes,
       coalesce(sum(early) FILTER (NOT weekend), 0)::BIGINT AS early_minutes,
       coalesce(sum(evening) FILTER (NOT weekend), 0)::BIGINT AS evening_minutes,
       coalesce(sum(minutes) FILTER (weekend), 0)::BIGINT AS weekend_minutes,
       coalesce(sum(breaks), 0)::BIGINT AS break_minutes
FROM sole_details LEFT JOIN daily USING (id) GROUP BY id
"""


def open_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catchment surgeries open at the time of each request and find the nearest one."""
    tables = read_tables(
        spark, data_dir, "postcode_requests", "saved_listings", "saved_details"
    )
    return opening_hours.open_at_request_time(*tables)


OPEN_AT_REQUEST_TIME_SQL = f"""
WITH {REQUESTS_CTE}, {DEDUPED_LISTINGS_CTE}, intervals AS ({OPENING_INTERVALS_SQL})
SELECT request_id, r.postcode, count(k.id) AS num_candidates, count(i.id) AS num_open,
       first(k.id ORDER BY k.distance_miles NULLS LAST, position)
           FILTER (i.id IS NOT NULL) AS nearest_open_id,
       min(k.distance_miles) FILTER (i.id IS NOT NULL) AS distance_miles
FROM requests r
LEFT JOIN kept k ON k.postcode = r.postcode AND k.is_in_catchment
LEFT JOIN intervals i ON i.id = k.id AND i.day = lower(dayname(utc))
    AND hour(utc) * 60 + minute(utc) BETWEEN start_minute AND end_minute - 1
GROUP BY 1, 2
"""


def postcode_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when at least one catchment surgery is open, per postcode and weekday."""
    tables = read_tables(spark, data_dir, "saved_listings", "saved_details")
    return opening_hours.hours_coverage(*tables)


POSTCODE_HOURS_COVERAGE_SQL = f"""
WITH {CATCHMENTS_CTE}, intervals AS ({OPENING_INTERVALS_SQL}),
swept AS (
    SELECT *, coalesce(max(end_minute) OVER (PARTITION BY postcode, day ORDER BY start_minute
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS reached
    FROM catchments JOIN intervals USING (id)),
grid AS (SELECT DISTINCT postcode, day FROM saved_listings, {DAYS})
SELECT postcode, day, count(DISTINCT id) AS num_surgeries_open,
       sum(greatest(end_minute - greatest(start_minute, reached), 0))::BIGINT AS covered_minutes,
       count(*) FILTER (start_minute > reached) AS num_stretches,
       min(start_minute) AS first_minute, max(end_minute) AS last_minute
FROM grid LEFT JOIN swept USING (postcode, day) GROUP BY 1, 2
"""
