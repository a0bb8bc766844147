"""Exponential smoothing of the 5-minute fare series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when, zeroifnull

from ridemeter.functions.clock import period_number
from ridemeter.functions.fares import total
from ridemeter.functions.lookup import array_literal
from ridemeter.models.linear import EPSILON
from ridemeter.operators.recurrences import with_levels
from ridemeter.operators.windows import WINDOW_SECONDS, fare_series
from ridemeter.session import materialize
from ridemeter.sources.tables import FARE_TIME_COLUMNS, RideTables

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))


def smooth_fares(rides: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Smooth fares with the alpha that minimises the squared one-step-ahead forecast error.

    Ties go to the smallest alpha. Empty windows are skipped. A window's ``forecast_fare`` is the smoothed
    level of the previous window.
    """
    candidates = materialize(smooth_series(fare_series(rides), alphas))
    error = col("avg_fare") - col("forecast_fare")
    # Ignore floating-point error, which would break the tie between all alphas on a constant series.
    exceeds_tolerance = F.abs(error) > EPSILON * F.abs("avg_fare")
    sse_by_alpha = dict(
        candidates.groupBy("alpha")
        .agg(total(when(exceeds_tolerance, error * error)))
        .collect()
    )
    min_sse = min(sse_by_alpha.values(), default=0.0)
    best_alpha = min(
        alpha
        for alpha in alphas
        if sse_by_alpha.get(alpha, 0.0) <= min_sse * (1 + EPSILON)
    )
    return candidates.filter(col("alpha") == best_alpha)


def smooth_series(series: DataFrame, alphas: Sequence[float]) -> DataFrame:
    """Return the smoothed level and forecast (previous level) for each 5-minute window and alpha."""
    series = materialize(series.select("window_start", "avg_fare"))
    period = period_number("window_start", WINDOW_SECONDS)
    first_period, last_period = series.agg(
        zeroifnull(F.min(period)), zeroifnull(F.max(period))
    ).first()

    is_first = period == first_period
    weight = when(is_first, 1.0).otherwise(col("alpha"))
    steps = series.withColumn(
        "alpha", explode(array_literal(alphas, "double"))
    ).withColumns(
        {
            "place": period - first_period,
            "memory": 1 - weight,
            "gain": weight * col("avg_fare"),
        }
    )
    return with_levels(steps, "alpha", last_period - first_period).select(
        "window_start",
        "avg_fare",
        "alpha",
        col("level_after").alias("smoothed_fare"),
        when(~is_first, col("level_before")).alias("forecast_fare"),
    )


def trend_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the 5-minute fare series with the alpha that minimises forecast error."""
    return smooth_fares(RideTables(spark, data_dir).events(*FARE_TIME_COLUMNS))
