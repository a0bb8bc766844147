"""Mean fare forecasts that capture daily seasonality better than linear hour and minute terms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
)

from ridemeter.functions import clock
from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.linear import ModelSpec, Moments
from ridemeter.operators.windows import (
    WINDOW_MINUTES,
    WINDOW_SECONDS,
    fare_series,
    with_shifted_fares,
)
from ridemeter.session import materialize
from ridemeter.sources.tables import FARE_TIME_COLUMNS, RideTables

LAGS = {"hour_ago": clock.HOUR, "two_hours_ago": 2 * clock.HOUR, "day_ago": clock.DAY}
HOURLY_LAGS = ModelSpec("hourly_lags", features=tuple(LAGS), label="avg_fare")

# Prior weight, in rides, used to shrink each mean towards a coarser one in the day-ahead forecast.
PRIOR_RIDES = 30


def fit_daily_curve(rides: DataFrame, num_harmonics: int = 3) -> DataFrame:
    """Return the observed and fitted mean fare for each 5-minute slot of the day.

    The curve is a Fourier series with ``num_harmonics`` daily harmonics, fitted with equal weight per
    ride. Fitted values are null if too few slots have rides to determine the coefficients.
    """
    slots = np.arange(clock.DAY // WINDOW_SECONDS)
    by_slot = rides.groupBy(
        clock.period_of_cycle("event_time", WINDOW_SECONDS, clock.DAY)
    )
    observed = {
        slot: stats
        for slot, *stats in by_slot.agg(count("*"), avg("fare_amount")).collect()
    }

    angles = np.outer(slots * (2 * np.pi / len(slots)), np.arange(1, num_harmonics + 1))
    features = np.column_stack([np.ones(len(slots)), np.sin(angles), np.cos(angles)])
    curve = [None] * len(slots)
    if len(observed) >= features.shape[1]:
        counts, fares = np.array(list(observed.values())).T
        weights = np.sqrt(counts)
        coefs, *_ = np.linalg.lstsq(
            features[list(observed)] * weights[:, None], fares * weights
        )
        curve = (features @ coefs).tolist()

    rows = [
        (slot * WINDOW_MINUTES, *observed.get(slot, (0, None)), fare)
        for slot, fare in enumerate(curve)
    ]
    schema = (
        "minute_of_day int, rides bigint, avg_fare double, predicted_avg_fare double"
    )
    return create_literal_df(rides.sparkSession, rows, schema)


def trend_cyclic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a periodic daily fare curve that captures rush hours and is continuous at midnight."""
    return fit_daily_curve(RideTables(spark, data_dir).history(*FARE_TIME_COLUMNS))


def forecast_from_lags(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Forecast each hour's mean fare from three lag features, using a model fitted on ``history``.

    Hours with a missing lag are dropped. The forecast is null if the fit has no unique solution.
    """

    def build_lag_features(df: DataFrame) -> DataFrame:
        return with_shifted_fares(fare_series(df, clock.HOUR), **LAGS)

    moments = Moments.of(
        build_lag_features(history), (*HOURLY_LAGS.features, HOURLY_LAGS.label)
    )
    model = moments.fit(HOURLY_LAGS) if moments else None
    forecast = model.prediction() if model and model.measures["unique"] else lit(None)
    return build_lag_features(rides).select(
        col("window_start").alias("hour_start"),
        "avg_fare",
        forecast.cast("double").alias("forecast_fare"),
    )


def trend_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hourly mean fare from the past two hours and the same hour a day earlier."""
    tables = RideTables(spark, data_dir)
    return forecast_from_lags(
        tables.events(*FARE_TIME_COLUMNS), tables.history(*FARE_TIME_COLUMNS)
    )


def forecast_day_ahead(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the actual and forecast mean fare for every hour of each arrival date in ``events``.

    The forecast is the baseline fare for the hour and day type (weekday or weekend), adjusted by how far
    the rides that became available the previous day deviated from their own baselines. It uses only data
    available as of midnight, based on event date for ``history`` and arrival date for ``events``.
    """
    event_hour = clock.period_start("event_time", clock.HOUR).alias("hour_start")

    def aggregate_hourly(df: DataFrame, available_at_col: str) -> DataFrame:
        return df.groupBy(
            clock.period_number(available_at_col, clock.DAY).alias("day"), event_hour
        ).agg(count("fare_amount").alias("rides"), F.sum("fare_amount").alias("fares"))

    event_totals = materialize(aggregate_hourly(events, "received_at"))
    hourly_totals = materialize(
        event_totals.unionByName(aggregate_hourly(history, "event_time"))
    )
    actuals = event_totals.groupBy("hour_start").agg(
        F.sum("rides").alias("rides"),
        try_divide(F.sum("fares"), F.sum("rides")).alias("avg_fare"),
    )
    hour_start = timestamp_seconds(col("day") * clock.DAY + col("hour") * clock.HOUR)
    return (
        _forecast_slots(hourly_totals)
        .filter(col("weekend") == clock.is_weekend(hour_start))
        .join(event_totals, "day", "left_semi")
        .withColumn("hour_start", hour_start)
        .join(actuals, "hour_start", "left")
        .select(
            "hour_start",
            coalesce("rides", lit(0)).alias("rides"),
            "avg_fare",
            "forecast_fare",
        )
    )


def _forecast_slots(hourly_totals: DataFrame) -> DataFrame:
    """Compute ``forecast_fare`` per ``hour`` and day type, as of the start of each ``day`` in the input.

    Fares with no event time are grouped under a null hour and contribute only to the overall mean.
    """
    slot_grid = (
        hourly_totals.select("day")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("weekend", explode(lit([False, True])))
    )
    slots = (
        hourly_totals.withColumns(
            {
                "hour": clock.hour_of_day("hour_start"),
                "weekend": clock.is_weekend("hour_start"),
            }
        )
        .unionByName(slot_grid, allowMissingColumns=True)
        .groupBy("day", "hour", "weekend")
        .agg(F.sum("rides").alias("rides"), F.sum("fares").alias("fares"))
    )
    slot_window = Window.partitionBy("hour", "weekend").orderBy("day")
    lookback_windows = {
        "past": slot_window.rangeBetween(Window.unboundedPreceding, -1),
        "yesterday": slot_window.rangeBetween(-1, -1),
    }
    slots = slots.withColumns(
        {
            f"{prefix}_{name}": coalesce(F.sum(name).over(window), lit(0))
            for prefix, window in lookback_windows.items()
            for name in ("rides", "fares")
        }
    )

    def past_totals(window: WindowSpec) -> tuple[Column, Column]:
        return F.sum("past_fares").over(window), F.sum("past_rides").over(window)

    def smoothed_mean(
        fare_sum: Column, ride_count: Column, prior: Column | float
    ) -> Column:
        return (fare_sum + prior * PRIOR_RIDES) / (ride_count + PRIOR_RIDES)

    day_window = Window.partitionBy("day")
    overall_mean = try_divide(*past_totals(day_window))
    hourly_mean = smoothed_mean(
        *past_totals(Window.partitionBy("day", "hour")), prior=overall_mean
    )
    baseline_fare = smoothed_mean(
        col("past_fares"), col("past_rides"), prior=hourly_mean
    )
    residual_sum = F.sum(expr("yesterday_fares - yesterday_rides * usual")).over(
        day_window
    )
    level_adjustment = smoothed_mean(
        residual_sum, F.sum("yesterday_rides").over(day_window), prior=0.0
    )
    return slots.withColumn("usual", baseline_fare).select(
        "day",
        "hour",
        "weekend",
        (col("usual") + level_adjustment).alias("forecast_fare"),
    )


def trend_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day's 24 hourly mean fares using the data available as of midnight."""
    tables = RideTables(spark, data_dir)
    return forecast_day_ahead(tables.events(), tables.history(*FARE_TIME_COLUMNS))
