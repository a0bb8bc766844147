"""Estimate each driver's markup, controlling for the price level of the hours they worked.

A residual is modelled as a driver effect plus a clock-hour effect. Given the hour effects, each driver
effect is a regularized mean, so only the hour effects are solved for, using the conjugate gradient method.
Each iteration is one pass over the driver-hour aggregates. Drivers and hours both stay in DataFrames, so
the fit scales to any number of either.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ridemeter.functions import clock
from ridemeter.functions.fares import total
from ridemeter.operators.joins import join_summaries
from ridemeter.session import cached, materialize

# L2 regularization strength for driver effects. Shrinks the effects of drivers with few rides towards 0.
PENALTY = 10
# Maximum error in any driver effect at convergence.
TOLERANCE = 0.005
# The solver fails once it exceeds this many consecutive iterations without improving on its best result.
MAX_STALLED_STEPS = 30


def fit_driver_effects(rides: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return ``rides``, ``mean_residual`` and ``driver_effect`` for each driver.

    Every row must have a ``driver_id``, an ``event_time`` and a ``residual``.
    """
    # Pre-aggregate to limit skew: even a fleet account is reduced to one row per hour.
    driver_hours = materialize(
        rides.groupBy(
            "driver_id", clock.period_number("event_time", clock.HOUR).alias("hour")
        ).agg(count("*").alias("rides"), F.sum("residual").alias("total"))
    )
    # Partition and sort by driver once to avoid shuffling and sorting these rows in every iteration.
    by_driver = driver_hours.repartition(
        max(driver_hours.rdd.getNumPartitions(), 1), "driver_id"
    )
    with cached(by_driver.sortWithinPartitions("driver_id")) as sorted_driver_hours:
        hour_effects = _compute_hour_effects(sorted_driver_hours, penalty)

    n_rides = F.sum("rides")
    return (
        join_summaries(driver_hours, hour_effects, "hour", size="hour_rides")
        .groupBy("driver_id")
        .agg(
            n_rides.alias("rides"),
            (F.sum("total") / n_rides).alias("mean_residual"),
            (expr("sum(total - rides * effect)") / (n_rides + penalty)).alias(
                "driver_effect"
            ),
        )
    )


def _compute_hour_effects(driver_hours: DataFrame, penalty: float) -> DataFrame:
    """Solve for each hour's ``effect`` and return it with the remaining solver residual (``imbalance``)."""
    hours = materialize(
        driver_hours.withColumn(
            "imbalance", _subtract_driver_mean(col("total"), penalty)
        )
        .groupBy("hour")
        .agg(F.sum("rides").alias("hour_rides"), F.sum("imbalance").alias("imbalance"))
    )
    imbalance = col("imbalance")
    direction = col("direction")
    reduction = col("relief")
    preconditioned = imbalance / col("hour_rides")
    norm_aggs = [total(F.abs(imbalance)), F.sum(imbalance * preconditioned)]

    hours = hours.withColumns({"effect": lit(0.0), "direction": preconditioned})
    n_hours, l1_norm, sq_norm = hours.agg(count("*"), *norm_aggs).first()
    # The error in any driver effect is bounded by l1_norm / penalty.
    best_norm, stalled_steps = l1_norm, 0
    while not l1_norm <= TOLERANCE * penalty:
        if stalled_steps > MAX_STALLED_STEPS or not math.isfinite(l1_norm):
            raise ArithmeticError(
                f"The search for hour effects stalled at an imbalance of {best_norm}."
            )
        hours = materialize(
            _with_imbalance_reduction(hours, n_hours, driver_hours, penalty)
        )
        step_size = sq_norm / hours.agg(F.sum(direction * reduction)).first()[0]
        hours = hours.withColumns(
            {
                "effect": col("effect") + direction * step_size,
                "imbalance": imbalance - reduction * step_size,
            }
        ).drop("relief")
        prev_sq_norm = sq_norm
        l1_norm, sq_norm = hours.agg(*norm_aggs).first()
        best_norm, stalled_steps = (
            (l1_norm, 0) if l1_norm < best_norm else (best_norm, stalled_steps + 1)
        )
        hours = hours.withColumn(
            "direction", preconditioned + direction * (sq_norm / prev_sq_norm)
        )
    return hours


def _with_imbalance_reduction(
    hours: DataFrame, n_hours: int, driver_hours: DataFrame, penalty: float
) -> DataFrame:
    """Add ``relief``, the reduction in each hour's imbalance after a unit step along ``direction``."""
    directions = hours.select("hour", "hour_rides", "direction")
    joined = join_summaries(
        driver_hours, directions, "hour", size="hour_rides", length=n_hours
    )
    contributions = joined.select(
        "hour",
        _subtract_driver_mean(expr("rides * direction"), penalty).alias("relief"),
    )
    combined = hours.unionByName(contributions, allowMissingColumns=True)
    return combined.groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in combined.drop("hour").columns]
    )


def _subtract_driver_mean(amount: Column, penalty: float) -> Column:
    """Subtract the driver's regularized mean, once per ride, from a driver-hour's ``amount``."""
    driver_window = Window.partitionBy("driver_id")
    return amount - col("rides") * F.sum(amount).over(driver_window) / (
        F.sum("rides").over(driver_window) + penalty
    )
