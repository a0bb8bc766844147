"""Windowed streaming aggregations: live trends, median fares, active drivers and next-window forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions.clock import add_seconds, utc_date
from ridemeter.functions.sketches import (
    approximate_median,
    distinct_sketch,
    estimate_distinct,
)
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import fit_if_absent
from ridemeter.models.trend import (
    NEXT_WINDOW_SPEC,
    fit_next_window_model,
    fit_trend_model,
    score_windows,
)
from ridemeter.operators.projections import decode_lines, filter_not_null
from ridemeter.operators.windows import (
    WINDOW_SECONDS,
    aggregate_closed_windows,
    closed_until,
    fare_series,
    sliding_window,
    watermark_finalize,
    window_bounds,
)
from ridemeter.session import cached, overriding, new_work_dir
from ridemeter.sources.tables import FARE_TIME_COLUMNS, RideTables
from ridemeter.streaming.scoring import TREND_COLUMNS
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    for_each_batch,
    output_table,
)

# Above this many groups, a task stops holding sketches in memory and falls back to sort-based
# aggregation. A few late rides are enough to exceed Spark's default of 128.
SKETCHES_IN_MEMORY = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8192}


def start_live_trend(
    lines: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of all sliding windows, updated after each batch no matter how late rides arrive.

    The stream sets no watermark, so the state grows by one small row per minute. Only date partitions
    with an updated or still open window are rewritten.
    """
    rides = filter_not_null(
        decode_lines(lines).select(*FARE_TIME_COLUMNS), "event_time"
    )
    windows = rides.groupBy(sliding_window()).agg(
        count("*").alias("rides"),
        avg("fare_amount").alias("avg_fare"),
        F.max("event_time").alias("newest_time"),
    )
    scored_df = score_windows(window_bounds(windows), model).select(
        "window_start",
        "window_end",
        "rides",
        "avg_fare",
        "predicted_next_avg_fare",
        lit(False).alias("is_closed"),
        utc_date("window_start").alias("window_date"),
        "newest_time",
    )
    table = output_table(lines.sparkSession, output, "window_date").create(
        scored_df.drop("newest_time").schema
    )

    def upsert_windows(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            metadata = table.notes()
            cutoff_expr = greatest(
                unix_seconds(closed_until(F.max("newest_time"))),
                lit(metadata.get("closing")),
            )
            # Every open window starts within one window length of the closing cutoff.
            time_bounds = [
                add_seconds(timestamp_seconds(cutoff_expr), sign * WINDOW_SECONDS)
                for sign in (-1, 1)
            ]
            date_bounds = [utc_date(bound).cast("string") for bound in time_bounds]
            cutoff, *open_dates = batch_df.agg(cutoff_expr, *date_bounds).first()
            prev_open_df = table.read_partitions(metadata.get("open_dates", [])).filter(
                ~col("is_closed")
            )
            updates_df = batch_df.drop("newest_time").unionByName(
                prev_open_df.join(batch_df, "window_start", "anti")
            )
            updates_df = updates_df.withColumn(
                "is_closed", unix_seconds("window_end") <= lit(cutoff)
            )
            table.upsert(
                updates_df, ["window_start"], closing=cutoff, open_dates=open_dates
            )

    return for_each_batch(scored_df, upsert_windows, output, trigger, "update")


def trend_live_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of sliding-window mean fares, emitting open windows immediately and updating them."""
    tables = RideTables(spark, data_dir)
    model = fit_trend_model(tables.history())
    return run_available_now(
        start_live_trend, tables.raw_stream("ride_feed"), model
    ).drop("window_date")


def start_median_trend(
    rides: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append the mean and approximate median fare of each closed sliding window."""
    fare_aggs = [
        avg("fare_amount").alias("avg_fare"),
        approximate_median("fare_amount").alias("median_fare"),
    ]
    return _append_sketched_windows(
        rides.select(*FARE_TIME_COLUMNS), fare_aggs, output, trigger
    )


def median_fare_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median fare per sliding window, since outliers distort the mean."""
    return run_available_now(
        start_median_trend, RideTables(spark, data_dir).event_stream(*FARE_TIME_COLUMNS)
    )


def start_active_drivers(
    rides: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append the ride count and approximate distinct driver count of each closed sliding window."""
    driver_count = estimate_distinct(distinct_sketch("driver_id")).alias(
        "active_drivers"
    )
    return _append_sketched_windows(
        rides.select("event_time", "driver_id"), [driver_count], output, trigger
    )


def active_drivers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active drivers per window, to compare supply with demand."""
    return run_available_now(
        start_active_drivers, RideTables(spark, data_dir).event_stream("event_time")
    )


def _append_sketched_windows(
    rides: DataFrame, aggregates: list[Column], output: str, trigger: Trigger
) -> StreamingQuery:
    windows = aggregate_closed_windows(
        rides, [sliding_window()], count("*").alias("rides"), *aggregates
    )
    with overriding(rides.sparkSession, SKETCHES_IN_MEMORY):
        return append_to_table(window_bounds(windows), output, trigger)


def start_next_window_forecast(
    rides: DataFrame,
    history: DataFrame,
    model_path: str,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append a forecast of the next window's mean fare for each closed 5-minute window.

    ``history`` is read only if no next-window model is saved at ``model_path``.
    """
    model = fit_if_absent(
        rides.sparkSession,
        model_path,
        NEXT_WINDOW_SPEC,
        lambda: fit_next_window_model(history),
    )
    windows = watermark_finalize(rides.select(*FARE_TIME_COLUMNS), fare_series)
    return append_to_table(
        score_windows(windows, model).select(*TREND_COLUMNS), output, trigger
    )


def next_window_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the mean fare of the next 5-minute window from the one that just closed."""
    tables = RideTables(spark, data_dir)
    model_path = new_work_dir(spark, "next-window-model")
    return run_available_now(
        start_next_window_forecast,
        tables.event_stream(*FARE_TIME_COLUMNS),
        tables.history(),
        model_path,
    )
