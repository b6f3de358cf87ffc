"""Expressions for opening times: ``(day, hours)`` arrays in page order and their time intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from surgery_atlas.functions.times import MINUTES_PER_DAY
from surgery_atlas.schemas import HOURS_COLUMNS, WEEKDAYS

_CLOCK = r"(?:1[0-2]|[1-9])(?::[0-5][0-9])?[ap]m"
_SPAN = rf"(?i)(?<![0-9:]){_CLOCK} to {_CLOCK}"
_INTERVALS = "array<struct<start_minute: int, end_minute: int>>"


def hours_for_day(entries: Column, day: Column | str) -> Column:
    """Return the hours of the last entry for ``day``, or null if there is none."""
    return try_element_at(
        F.filter(entries, lambda entry: entry.day == day), lit(-1)
    ).hours


def weekday_hours(entries: Column) -> list[Column]:
    """Build the seven ``opening_times_<day>`` columns, ignoring labels such as 'bank holiday'."""
    return [
        hours_for_day(entries, day).alias(name)
        for day, name in zip(WEEKDAYS, HOURS_COLUMNS)
    ]


def deduplicate_by_day(entries: Column) -> Column:
    """Deduplicate entries by day label, keeping first-seen order and the last entry's hours."""
    return transform(
        array_distinct(entries.day),
        lambda day: struct(
            day.alias("day"), hours_for_day(entries, day).alias("hours")
        ),
    )


def interval(start: Column, end: Column) -> Column:
    """Build a half-open interval ``[start, end)`` in minutes since midnight."""
    return struct(start.alias("start_minute"), end.alias("end_minute"))


def _minute_of_day(time_str: Column) -> Column:
    digits = left(time_str, length(time_str) - 2)
    hour = substring_index(digits, ":", 1).cast("int") % 12
    minute = when(
        time_str.contains(":"), substring(time_str, -4, 2).cast("int")
    ).otherwise(0)
    pm_offset = when(substring(time_str, -2, 1).isin("p", "P"), 12 * 60).otherwise(0)
    return pm_offset + hour * 60 + minute


def parse_opening_intervals(hours: Column) -> Column:
    """Parse intervals like '8am to 6:30pm' from free text, dropping empty or inverted ones."""

    def parse_interval(span: Column) -> Column:
        start, end = (
            _minute_of_day(substring_index(span, " ", index)) for index in (1, -1)
        )
        # Treat a midnight closing time as the end of the day, not the start.
        return interval(start, pmod(end - 1, MINUTES_PER_DAY) + 1)

    spans = regexp_extract_all(coalesce(hours, lit("")), lit(_SPAN), 0)
    return F.filter(
        transform(spans, parse_interval), lambda x: x.end_minute > x.start_minute
    )


def merge_intervals(intervals: Column) -> Column:
    """Sort intervals and merge overlapping or adjacent ones."""

    def merge_next(acc: Column, current: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = interval(
            last.start_minute, greatest(last.end_minute, current.end_minute)
        )
        return when(
            current.start_minute <= last.end_minute,
            concat(F.slice(acc, 1, size(acc) - 1), array(merged)),
        ).otherwise(concat(acc, array(current)))

    return aggregate(sort_array(intervals), array().cast(_INTERVALS), merge_next)


def minutes_within(
    intervals: Column, start: Column | int = 0, end: Column | int = MINUTES_PER_DAY
) -> Column:
    """Sum the minutes of overlap between the disjoint ``intervals`` and ``[start, end)``."""

    def add_overlap(acc: Column, span: Column) -> Column:
        overlap = least(span.end_minute, lit(end)) - greatest(
            span.start_minute, lit(start)
        )
        return acc + greatest(overlap, lit(0))

    return aggregate(intervals, lit(0).cast("bigint"), add_overlap)
