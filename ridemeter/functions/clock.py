"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def period_of_cycle(
    timestamp: Column | str, period_seconds: int, cycle_seconds: int
) -> Column:
    """Return the zero-based index of the period containing ``timestamp`` within a repeating cycle."""
    return pmod(
        period_number(timestamp, period_seconds), cycle_seconds // period_seconds
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY))


def hour_of_day(timestamp: Column | str) -> Column:
    return period_of_cycle(timestamp, HOUR, DAY)


def minute_of_hour(timestamp: Column | str) -> Column:
    return period_of_cycle(timestamp, MINUTE, HOUR)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(utc_date(timestamp)) >= 5


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``. Interval arithmetic would be affected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def is_on_dates(timestamp_col: str, dates: Sequence[datetime.date | None]) -> Column:
    """Check whether ``timestamp_col`` falls on one of the UTC ``dates``. A None entry matches null.

    The predicate includes a simple range filter spanning the dates, which can be pushed down to Parquet.
    """
    epoch_days = [
        (date - datetime.date(1970, 1, 1)).days for date in dates if date is not None
    ]
    null_filter = isnull(timestamp_col) if None in dates else lit(False)
    if not epoch_days:
        return null_filter
    start, end = (
        timestamp_seconds(lit(day * DAY))
        for day in (min(epoch_days), max(epoch_days) + 1)
    )
    return null_filter | (
        col(timestamp_col).between(start, end)
        & period_number(timestamp_col, DAY).isin(epoch_days)
    )
