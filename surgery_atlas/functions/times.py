"""Expressions that extract UTC fields from timestamps, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    quarter,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

from surgery_atlas.schemas import WEEKDAYS

MINUTES_PER_DAY = 24 * 60


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the lowercase UTC weekday name."""
    return get(lit(list(WEEKDAYS)), weekday(utc_date(timestamp)))


def utc_minute(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return pmod(floor(unix_seconds(timestamp) / 60), MINUTES_PER_DAY).cast("int")


def utc_quarter(timestamp: Column | str) -> Column:
    """Return the UTC calendar quarter, e.g. '2025-Q1'."""
    date = utc_date(timestamp)
    return concat_ws("-Q", year(date), quarter(date))


def latest_first(timestamp: Column | str) -> Column:
    """Return a sort key that puts the latest timestamp first, for use with other ascending keys."""
    return -unix_micros(timestamp)
