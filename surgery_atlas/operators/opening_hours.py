"""Derive surgery opening intervals and availability from free-text opening times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from surgery_atlas.functions.hours import (
    hours_for_day,
    interval,
    merge_intervals,
    minutes_within,
    parse_opening_intervals,
)
from surgery_atlas.functions.times import utc_minute, utc_weekday
from surgery_atlas.operators.listings import (
    catchments,
    nearness,
    get_catchment_listings,
)
from surgery_atlas.operators.requests import distinct_requests
from surgery_atlas.operators.skew import skew_join, filter_unique_keys
from surgery_atlas.schemas import WEEKDAYS, WEEKEND

CORE_HOURS_START = 8 * 60
CORE_HOURS_END = 18 * 60 + 30


def parse_weekly_hours(details: DataFrame) -> DataFrame:
    """Build a ``week`` array of (``day``, ``intervals``) per surgery with exactly one record."""

    def parse_day(day: Column) -> Column:
        intervals = parse_opening_intervals(hours_for_day(col("opening_times"), day))
        return struct(day.alias("day"), merge_intervals(intervals).alias("intervals"))

    surgeries = filter_unique_keys(details.select("id", "opening_times"), ["id"])
    return surgeries.select(
        "id", transform(lit(list(WEEKDAYS)), parse_day).alias("week")
    )


def _explode_intervals(weekly_hours: DataFrame) -> DataFrame:
    """Explode ``week`` into ``day``, ``start_minute``, ``end_minute`` and per-day index ``nth``."""
    days = weekly_hours.select("*", inline_outer("week"))
    intervals = days.select("*", posexplode("intervals").alias("nth", "span"))
    return intervals.select(*weekly_hours.drop("week").columns, "day", "span.*", "nth")


def opening_intervals(details: DataFrame) -> DataFrame:
    """Return one row per surgery, day and merged opening interval, in minutes after midnight."""
    return _explode_intervals(parse_weekly_hours(details)).drop("nth")


def _first_minute(intervals: Column) -> Column:
    return array_min(intervals.start_minute)


def _last_minute(intervals: Column) -> Column:
    return array_max(intervals.end_minute)


def weekly_opening_hours(details: DataFrame) -> DataFrame:
    """Compute each surgery's weekly open minutes, with early, evening and weekend subtotals."""

    def sum_over_days(
        metric: Callable[[Column], Column], days: tuple[str, ...] = WEEKDAYS
    ) -> Column:
        open_days = F.filter(
            "week", lambda day: day.day.isin(*days) & (size(day.intervals) > 0)
        )
        zero = lit(0).cast("bigint")
        return aggregate(open_days, zero, lambda acc, day: acc + metric(day.intervals))

    def count_break_minutes(intervals: Column) -> Column:
        return (
            _last_minute(intervals)
            - _first_minute(intervals)
            - minutes_within(intervals)
        )

    working_days = WEEKDAYS[:5]
    early = sum_over_days(
        lambda intervals: minutes_within(intervals, end=CORE_HOURS_START), working_days
    )
    evening = sum_over_days(
        lambda intervals: minutes_within(intervals, start=CORE_HOURS_END), working_days
    )
    return parse_weekly_hours(details).select(
        "id",
        sum_over_days(lambda _: lit(1)).cast("int").alias("days_open"),
        sum_over_days(minutes_within).alias("weekly_minutes"),
        early.alias("early_minutes"),
        evening.alias("evening_minutes"),
        sum_over_days(minutes_within, WEEKEND).alias("weekend_minutes"),
        sum_over_days(count_break_minutes).alias("break_minutes"),
    )


def open_at_request_time(
    requests: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Count the catchment surgeries open at the time of each request and find the nearest one.

    Before the join, requests are reduced to distinct minutes of the week and surgeries to distinct
    intervals. This bounds the join size per postcode regardless of request or surgery counts.
    """
    join_keys = ["postcode", "day", "minute"]
    request_times = distinct_requests(requests).withColumns(
        {"day": utc_weekday("requested_at"), "minute": utc_minute("requested_at")}
    )
    candidates = get_catchment_listings(listings)
    candidate_counts = candidates.groupBy("postcode").agg(
        count("*").alias("num_candidates")
    )
    open_intervals = (
        _explode_intervals(
            skew_join(candidates, parse_weekly_hours(details), ["id"], "inner")
        )
        .groupBy("postcode", "day", "start_minute", "end_minute")
        .agg(
            count("*").alias("num_open"),
            F.min(nearness().withField("id", col("id"))).alias("nearest"),
        )
    )
    minute = col("minute")
    availability = (
        skew_join(
            request_times.select(*join_keys).distinct(),
            open_intervals,
            ["postcode", "day"],
            "inner",
        )
        .filter((col("start_minute") <= minute) & (minute < col("end_minute")))
        .groupBy(*join_keys)
        .agg(F.sum("num_open").alias("num_open"), F.min("nearest").alias("nearest"))
    )
    enriched = skew_join(
        skew_join(request_times, candidate_counts, ["postcode"]),
        availability,
        join_keys,
    )
    return enriched.fillna(0, ["num_candidates", "num_open"]).select(
        "request_id",
        "postcode",
        "num_candidates",
        "num_open",
        col("nearest.id").alias("nearest_open_id"),
        "nearest.distance_miles",
    )


def hours_coverage(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the time when at least one catchment surgery is open, per postcode and day."""
    # Keeping one interval per start minute limits the collect_list below to 1,440 entries.
    longest_intervals = (
        _explode_intervals(
            skew_join(
                catchments(listings), parse_weekly_hours(details), ["id"], "inner"
            )
        )
        .groupBy("postcode", "day", "start_minute")
        .agg(
            F.max("end_minute").alias("end"), count_if(col("nth") == 0).alias("opening")
        )
    )
    merged_intervals = merge_intervals(
        collect_list(interval(col("start_minute"), col("end")))
    )
    coverage = longest_intervals.groupBy("postcode", "day").agg(
        F.sum("opening").alias("num_surgeries_open"),
        merged_intervals.alias("stretches"),
    )
    merged_intervals = col("stretches")
    coverage = coverage.select(
        "postcode",
        "day",
        "num_surgeries_open",
        minutes_within(merged_intervals).alias("covered_minutes"),
        size(merged_intervals).cast("bigint").alias("num_stretches"),
        _first_minute(merged_intervals).alias("first_minute"),
        _last_minute(merged_intervals).alias("last_minute"),
    )
    postcodes = listings.select("postcode").distinct()
    postcode_days = postcodes.withColumn("day", explode(lit(list(WEEKDAYS))))
    count_cols = ["num_surgeries_open", "covered_minutes", "num_stretches"]
    return postcode_days.join(coverage, ["postcode", "day"], "left").fillna(
        0, count_cols
    )
