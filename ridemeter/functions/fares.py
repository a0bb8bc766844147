"""Column expressions for ride fares and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, sqrt

from ridemeter.functions.values import as_column, clamp

# Longer rides are too rare to bucket separately, so they fall into the last band.
MAX_BAND_KM = 50


def abs_deviation(
    actual: Column | str = "fare_amount", predicted: Column | str = "predicted_fare"
) -> Column:
    """Return the absolute error between ``actual`` and ``predicted``, or null if either is null."""
    return F.abs(as_column(actual) - as_column(predicted))


def distance_band(width_km: int) -> Column:
    """Clamp ``distance_km`` to ``[0, MAX_BAND_KM]`` and round it down to a multiple of ``width_km``."""
    distance = clamp(col("distance_km"), 0, MAX_BAND_KM)
    return (floor(distance / width_km) * width_km).cast("int")


def root_mean_square(error: Column | str) -> Column:
    """Aggregate function: return the root mean square of ``error``."""
    error = as_column(error)
    return sqrt(avg(error * error))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of ``value``, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
