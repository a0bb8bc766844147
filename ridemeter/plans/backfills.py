"""Jobs that backfill and repair stored results from archived rides."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import total
from ridemeter.functions.values import clamp
from ridemeter.models.fare import fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.models.trend import fit_trend_model, score_windows
from ridemeter.operators.windows import (
    DELAY_MINUTES,
    WINDOW_MINUTES,
    WINDOW_SECONDS,
    sliding_window,
    time_features,
    window_bounds,
)
from ridemeter.session import new_work_dir
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables

GRAINS = {"5min": WINDOW_SECONDS, "hour": clock.HOUR, "day": clock.DAY}
# Additive measures that let periods be rolled up: row count, non-null fare count and fare sum.
TOTALS = ("rides", "fares", "total_fare")


def backfill_fares(
    rides: DataFrame,
    model: LinearModel,
    path: str,
    dates: Sequence[datetime.date | None] | None = None,
) -> DataFrame:
    """Write scored rides to a table partitioned by ``event_date`` and return the full table.

    If ``dates`` is given, only those partitions are scored and overwritten. A None entry selects
    rides with a null event date.
    """
    selected_df = (
        rides if dates is None else rides.filter(clock.is_on_dates("event_time", dates))
    )
    dated_df = selected_df.select(
        "arrival_id",
        clock.utc_date("event_time").alias("event_date"),
        "trip_id",
        "driver_id",
        *DISTANCE_FARE_COLUMNS,
    )
    # Rebalance by date; otherwise late rides make every task write small files to many partitions.
    scored_df = score_rides(dated_df.hint("rebalance", "event_date"), model)
    table = StoredTable(rides.sparkSession, path, partition_by="event_date")
    if dates is None:
        return table.replace(scored_df).read()
    return table.replace_partitions(scored_df, dates).read()


def fare_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all archived rides into a date-partitioned table so individual dates can be rescored."""
    tables = RideTables(spark, data_dir)
    model = fit_fare_model(tables.history())
    return backfill_fares(
        tables.events("distance_km"), model, new_work_dir(spark, "scored-rides")
    )


def backfill_trend(rides: DataFrame, model: LinearModel, path: str) -> DataFrame:
    """Overwrite the trend table at ``path`` with all sliding windows over ``rides`` and return it."""
    windows = _window_totals(_minute_totals(rides)).withColumn(
        "avg_fare", _mean_fare("totals")
    )
    trend = score_windows(windows, model).select(
        "window_start",
        "window_end",
        "hour_of_day",
        "minute_of_hour",
        "totals.rides",
        "avg_fare",
        "predicted_next_avg_fare",
    )
    return StoredTable(rides.sparkSession, path).replace(trend).read()


def trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full sliding-window fare trend, including late rides and the final windows."""
    tables = RideTables(spark, data_dir)
    model = fit_trend_model(tables.history())
    return backfill_trend(
        tables.events("event_time"), model, new_work_dir(spark, "trend")
    )


def publish_on_time_trend(rides: DataFrame, path: str) -> None:
    """Write each sliding window's aggregates, using only rides received before the window closed."""
    minute_totals = _minute_totals(rides, _first_open_window_end())
    windows = _window_totals(minute_totals, col("window.end") >= col("first_open_end"))
    _trend_table(rides.sparkSession, path).replace(
        _trend_rows(windows, on_time="totals", current="totals")
    )


def repair_trend(rides: DataFrame, path: str) -> DataFrame:
    """Merge the late arrivals in ``rides`` into a published trend and return the changed windows.

    The upsert is idempotent: each row retains its on-time totals, and all late rides are added to that
    baseline. Only date partitions with late rides are rewritten.
    """
    table = _trend_table(rides.sparkSession, path)
    minute_totals = _minute_totals(rides, _first_open_window_end())
    late_totals = _window_totals(
        minute_totals, col("window.end") < col("first_open_end")
    )
    combined_cols = [
        expr(f"totals.{name} + coalesce(on_time.{name}, 0)").alias(name)
        for name in TOTALS
    ]
    merged_df = late_totals.join(
        table.read().select("window_start", "on_time"), "window_start", "left"
    )
    repaired_df = _trend_rows(
        merged_df.withColumn("both", struct(*combined_cols)),
        on_time="on_time",
        current="both",
    )
    table.upsert(repaired_df, ["window_start"])

    rides_before = coalesce("on_time.rides", lit(0))
    changed_df = table.read().filter(col("rides") > rides_before)
    return changed_df.select(
        "window_start",
        "window_end",
        when(rides_before > 0, "updated").otherwise("inserted").alias("merge_action"),
        rides_before.alias("rides_before"),
        _mean_fare("on_time").alias("avg_fare_before"),
        col("rides").alias("rides_after"),
        col("avg_fare").alias("avg_fare_after"),
    )


def trend_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend as of each window's close, then merge in late-arriving rides."""
    rides = RideTables(spark, data_dir).events("event_time")
    path = new_work_dir(spark, "published-trend")
    publish_on_time_trend(rides, path)
    return repair_trend(rides, path)


def _first_open_window_end() -> Column:
    """Return the end of a ride's earliest window that was still open when the ride was received.

    The result is capped at one minute past the ride's last window, keeping its cardinality per minute low.
    """
    event_minute = clock.period_number("event_time", clock.MINUTE)
    just_before_arrival = timestamp_micros(unix_micros("received_at") - 1)
    missed_windows = (
        clock.period_number(just_before_arrival, clock.MINUTE)
        - DELAY_MINUTES
        - event_minute
    )
    end_minute = event_minute + 1 + clamp(missed_windows, 0, WINDOW_MINUTES)
    return timestamp_seconds(end_minute * clock.MINUTE).alias("first_open_end")


def _minute_totals(rides: DataFrame, *keys: Column) -> DataFrame:
    """Pre-aggregate by minute. Sliding windows span whole minutes, so only these totals are replicated."""
    return rides.groupBy(
        clock.period_start("event_time", clock.MINUTE).alias("minute"), *keys
    ).agg(
        count("*").alias("rides"),
        count("fare_amount").alias("fares"),
        total("fare_amount").alias("total_fare"),
    )


def _window_totals(
    minute_totals: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return each sliding window's bounds and ``totals``, summing the minutes that match ``condition``, if given."""
    windowed_df = minute_totals.withColumn("window", sliding_window("minute"))
    if condition is not None:
        windowed_df = windowed_df.filter(condition)
    totals = struct(*[F.sum(name).alias(name) for name in TOTALS])
    return window_bounds(windowed_df.groupBy("window").agg(totals.alias("totals")))


def _mean_fare(totals_col: str) -> Column:
    return try_divide(f"{totals_col}.total_fare", f"{totals_col}.fares")


def _trend_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, partition_by="window_date")


def _trend_rows(windows: DataFrame, on_time: str, current: str) -> DataFrame:
    return windows.select(
        clock.utc_date("window_start").alias("window_date"),
        "window_start",
        "window_end",
        col(f"{current}.rides").alias("rides"),
        _mean_fare(current).alias("avg_fare"),
        col(on_time).alias("on_time"),
    )


def roll_up_fares(rides: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the fare series at ``path``. Hourly and daily rows roll up 5-minute totals."""
    base_totals = rides.groupBy(
        clock.period_start("event_time", WINDOW_SECONDS).alias("start")
    ).agg(
        count("*").alias("rides"),
        count("fare_amount").alias("fares"),
        F.sum("fare_amount").alias("total_fare"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            clock.period_start("start", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    series = (
        base_totals.select("*", inline(array(periods)))
        .groupBy("grain", "period_start")
        .agg(
            *[F.sum(name).alias(name) for name in TOTALS],
            try_divide(F.sum("total_fare"), F.sum("fares")).alias("avg_fare"),
            F.min("min_fare").alias("min_fare"),
            F.max("max_fare").alias("max_fare"),
        )
    )
    return StoredTable(rides.sparkSession, path).replace(series).read()


def fare_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fare time series at 5-minute, hourly and daily grain."""
    rides = RideTables(spark, data_dir).events("event_time")
    return roll_up_fares(rides, new_work_dir(spark, "fare-series"))


def estimate_revenue(
    rides: DataFrame, fare_model: LinearModel, trend_model: LinearModel
) -> DataFrame:
    """Estimate revenue per date. Missing fares are imputed from distance, falling back to time of day."""
    features_df = time_features(rides, clock.period_start("event_time", WINDOW_SECONDS))
    imputed_fare = coalesce(
        "fare_amount", fare_model.prediction(), trend_model.prediction()
    )
    return features_df.groupBy(clock.utc_date("event_time").alias("event_date")).agg(
        count("*").alias("rides"),
        total("fare_amount").alias("recorded_total"),
        count_if(isnull("fare_amount") & isnotnull("distance_km")).alias(
            "filled_by_distance"
        ),
        count_if(isnull("fare_amount") & isnull("distance_km")).alias("filled_by_time"),
        total(imputed_fare).alias("estimated_total"),
    )


def daily_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily revenue, imputing missing fares with model predictions."""
    tables = RideTables(spark, data_dir)
    history = tables.history()
    return estimate_revenue(
        tables.events("event_time"), fit_fare_model(history), fit_trend_model(history)
    )
