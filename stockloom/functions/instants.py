"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Unlike adding an interval, this is unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(column: str, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period of length ``duration`` that contains the timestamp."""
    epoch_micros = f"unix_micros({column})"
    period_micros = to_micros(duration)
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros}"
    )


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(column, timedelta(days=1)).cast("int"))


def utc_month(column: str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return date_format(utc_day(column), "yyyy-MM")


def from_epoch_millis(value: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, treating null as 0. Returns null outside the years 1 to 9999."""
    millis = coalesce(value, lit(0))
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )
