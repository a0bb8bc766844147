"""Per-driver streaming aggregations: running totals, shifts and overcharge escalations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, session_window, struct, when
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions.fares import total
from ridemeter.models.fare import fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.operators.windows import aggregate_closed_windows, hourly_report
from ridemeter.session import overriding
from ridemeter.sources.tables import DISTANCE_FARE_TIME_COLUMNS, RideTables
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    upsert_to_table,
)

# Session window gap duration: a longer gap between two rides starts a new shift.
SHIFT_GAP = "60 minutes"


def start_driver_totals(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each driver's running totals and latest ride. Late rides are included."""
    latest_ride = F.max(
        when(isnotnull("event_time"), struct("event_time", "arrival_id", "trip_id"))
    )
    totals = (
        score_rides(rides, model)
        .groupBy("driver_id")
        .agg(
            count("*").alias("rides"),
            total("fare_amount").alias("total_fare"),
            total("deviation").alias("total_deviation"),
            latest_ride["event_time"].alias("last_event_time"),
            latest_ride["trip_id"].alias("last_trip_id"),
        )
    )
    return upsert_to_table(totals, ["driver_id"], output, trigger)


def driver_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each driver's total fare, total deviation and latest ride."""
    tables = RideTables(spark, data_dir)
    return run_available_now(
        start_driver_totals,
        tables.event_stream("driver_id"),
        fit_fare_model(tables.history()),
    )


def start_driver_shifts(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each shift once its session window closes. Requires non-null ``driver_id`` and ``event_time``."""
    residuals = rides.select(
        "driver_id", "event_time", "fare_amount", model.residual().alias("excess")
    )
    shifts = aggregate_closed_windows(
        residuals,
        ["driver_id", session_window("event_time", SHIFT_GAP)],
        F.min("event_time").alias("first_ride"),
        F.max("event_time").alias("last_ride"),
        count("*").alias("rides"),
        total("fare_amount").alias("total_fare"),
        total("excess").alias("total_excess"),
    ).drop("session_window")
    # Merge sessions locally to limit skew. Otherwise every ride of a fleet account is shuffled to one task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with overriding(rides.sparkSession, local_merge_conf):
        return append_to_table(shifts, output, trigger)


def driver_shift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's rides into shifts and compare actual fares with predicted fares."""
    tables = RideTables(spark, data_dir)
    rides = tables.event_stream("driver_id", "event_time")
    return run_available_now(
        start_driver_shifts, rides, fit_fare_model(tables.history())
    )


def start_driver_escalations(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    min_rides: int = 3,
) -> StreamingQuery:
    """Append each closed hour in which a driver overcharged on a majority of rides, and on at least ``min_rides``.

    A ride is overcharged if its fare exceeds the prediction by more than the training RMSE.
    """
    overcharge = when(model.residual() > model.rmse, model.residual())
    hourly_stats = hourly_report(
        rides.select("driver_id", "event_time", overcharge.alias("excess")),
        ["driver_id"],
        count("excess").alias("overcharged"),
        F.sum("excess").alias("total_excess"),
    )
    should_escalate = (col("overcharged") >= min_rides) & (
        col("overcharged") * 2 > col("rides")
    )
    return append_to_table(hourly_stats.filter(should_escalate), output, trigger)


def driver_escalation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one escalation per driver and hour of repeated overcharging, instead of an alert per ride."""
    tables = RideTables(spark, data_dir)
    rides = tables.event_stream("driver_id", *DISTANCE_FARE_TIME_COLUMNS)
    return run_available_now(
        start_driver_escalations, rides, fit_fare_model(tables.history())
    )
