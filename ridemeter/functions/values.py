"""Parsers for raw values. Unparseable and non-finite values become null.

Spark's built-in casts are too permissive for ride data (they accept ``1d``, ``Infinity`` or a bare year),
so each string is validated against its expected format before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    nanvl,
    trim,
    when,
)

# Accepted formats. Leading and trailing spaces are allowed.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DRIVER_ID_PATTERN = r"[+-]?[0-9]+"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check finiteness with a range predicate, allowing Parquet pushdown. Spark sorts NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    # x % inf is x for finite x and NaN for infinite x. Unlike a conditional
    # expression, this evaluates an expensive argument only once.
    return nanvl(as_column(value) % math.inf, lit(None))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def read_number(text: Column | str) -> Column:
    """Parse a finite double from an ASCII decimal with an optional sign and exponent."""
    text = as_column(text)
    return when(_matches_pattern(text, NUMBER_PATTERN), finite(text.try_cast("double")))


def read_driver_id(text: Column | str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    text = as_column(text)
    return when(_matches_pattern(text, DRIVER_ID_PATTERN), text.try_cast("int"))


def read_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds and time zone (UTC by default)."""
    text = as_column(text)
    text_with_zone = when(
        _matches_pattern(text, TIMESTAMP_PATTERN), concat(trim(text), lit("Z"))
    ).when(_matches_pattern(text, TIMESTAMP_PATTERN + TIMEZONE_PATTERN), text)
    return text_with_zone.try_cast("timestamp")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. The value must not be null."""
    return least(greatest(value, lit(low)), lit(high))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")
