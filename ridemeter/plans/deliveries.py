"""Event feed quality reports: duplicates, late arrivals and distinct trip counts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    unix_micros,
    xxhash64,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import total
from ridemeter.functions.sketches import distinct_sketch, estimate_distinct
from ridemeter.functions.values import clamp
from ridemeter.models.fare import fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.ordered import running_max
from ridemeter.operators.projections import RIDE_COLUMNS, aggregate_rows
from ridemeter.operators.quantiles import exact_quantile, with_positions
from ridemeter.operators.windows import WINDOW_MINUTES
from ridemeter.session import materialize, new_work_dir
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import RideTables

ARRIVAL_ORDER = ("received_at", "arrival_id")


def _find_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Return all events with a duplicated ``trip_id``, plus rare false positives from hash collisions.

    Most trips arrive once, so counting 8-byte hashes filters them out before full rows are sorted.
    """
    hashed = events.filter(isnotnull("trip_id")).withColumn(
        "trip_hash", xxhash64("trip_id")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("trip_hash").count().filter("count > 1")
    )
    return join_summaries(hashed, duplicate_hashes, "trip_hash", size="count").select(
        events.columns
    )


def find_duplicate_trips(events: DataFrame) -> DataFrame:
    """Return trips delivered more than once. ``versions > 1`` indicates conflicting records."""
    delivery = struct(*ARRIVAL_ORDER, "fare_amount")
    versions = (
        _find_duplicate_candidates(events)
        .groupBy(*RIDE_COLUMNS)
        .agg(
            count("*").alias("deliveries"),
            F.min(delivery).alias("first"),
            F.max(delivery).alias("last"),
        )
    )
    first, last = F.min("first"), F.max("last")
    trips = versions.groupBy("trip_id").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("versions"),
        first["received_at"].alias("first_received"),
        last["received_at"].alias("last_received"),
        first["fare_amount"].alias("first_fare"),
        last["fare_amount"].alias("last_fare"),
    )
    return trips.filter("deliveries > 1")


def repeated_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips delivered more than once, distinguishing exact duplicates from conflicts."""
    return find_duplicate_trips(RideTables(spark, data_dir).events())


def audit_corrections(events: DataFrame, model: LinearModel) -> DataFrame:
    """Summarize, per driver, the trips whose fare changed between the first and last delivery.

    Input fares must be non-null. Each trip is attributed to the ``driver_id`` of its last delivery, which
    may be null. Legitimate corrections tend to move a fare closer to the prediction, so
    ``away_from_model`` counts those that move it further away.
    """
    delivery = struct(*ARRIVAL_ORDER, "driver_id", "fare_amount", "deviation")
    fare_change = col("last.fare_amount") - col("first.fare_amount")
    return (
        score_rides(_find_duplicate_candidates(events), model)
        .groupBy("trip_id")
        .agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))
        .filter(fare_change != 0)
        .groupBy("last.driver_id")
        .agg(
            count_if(fare_change > 0).alias("raised"),
            count_if(fare_change < 0).alias("lowered"),
            F.sum(fare_change).alias("net_change"),
            count_if(col("last.deviation") > col("first.deviation")).alias(
                "away_from_model"
            ),
        )
    )


def fare_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the direction and amount of post-ride fare corrections per driver."""
    tables = RideTables(spark, data_dir)
    return audit_corrections(
        tables.events("fare_amount"), fit_fare_model(tables.history())
    )


def profile_delays(
    rides: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact delay percentiles per arrival date, with delays rounded up to whole seconds."""
    delay = ceil((unix_micros("received_at") - unix_micros("event_time")) / 1e6)
    delay_counts = materialize(
        rides.groupBy(
            clock.utc_date("received_at").alias("arrival_date"), delay.alias("delay")
        ).count()
    )
    quantiles = [
        exact_quantile("delay", Fraction(pct, 100)).alias(f"p{pct}_seconds")
        for pct in percentiles
    ]
    return (
        with_positions(delay_counts, ["arrival_date"], ["delay"], "count")
        .groupBy("arrival_date")
        .agg(
            F.sum("count").alias("rides"),
            *quantiles,
            F.max("delay").alias("max_seconds"),
        )
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays to detect rising feed latency."""
    return profile_delays(RideTables(spark, data_dir).events("event_time"))


def evaluate_watermark_delays(
    rides: DataFrame, delays: Sequence[int] = (0, 1, 5, 15, 60, 1440)
) -> DataFrame:
    """Count the rides dropped from some or all of their windows at each watermark delay (in minutes).

    Assumes the worst case, in which the watermark advances after every ride.
    """
    # Windows end on minute boundaries, so minute granularity is sufficient.
    minutes = rides.select(
        *ARRIVAL_ORDER, clock.period_number("event_time", clock.MINUTE).alias("minute")
    )
    with_running_max = running_max(minutes, [], ARRIVAL_ORDER, newest=col("minute"))
    lateness = with_running_max.selectExpr(
        "coalesce(newest_before - minute, 0) AS minutes_behind"
    )

    metrics = []
    for delay in delays:
        missed_windows = clamp(col("minutes_behind") - delay, 0, WINDOW_MINUTES)
        metrics.append(
            struct(
                lit(delay).alias("delay_minutes"),
                count("*").alias("rides"),
                count_if(missed_windows.between(1, WINDOW_MINUTES - 1)).alias(
                    "partly_lost"
                ),
                count_if(missed_windows == WINDOW_MINUTES).alias("wholly_lost"),
                total(missed_windows).alias("windows_missed"),
            )
        )
    return aggregate_rows(lateness, metrics)


def watermark_delay_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late rides the trend job would drop at different watermark delays."""
    return evaluate_watermark_delays(RideTables(spark, data_dir).events("event_time"))


def store_daily_sketches(events: DataFrame, path: str) -> None:
    """Upsert delivery counts and HLL sketches by arrival date. ``events`` must contain complete dates."""
    daily_sketches = events.groupBy(clock.utc_date("received_at").alias("date")).agg(
        count("*").alias("deliveries"),
        distinct_sketch("trip_id").alias("trips"),
        distinct_sketch("driver_id").alias("drivers"),
    )
    StoredTable(events.sparkSession, path).upsert(daily_sketches, ["date"])


def count_from_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct trips and drivers per day, per week and overall using only the stored sketches."""
    daily_sketches = StoredTable(spark, path).read()
    periods_expr = "stack(3, 'day', date, 'week', trunc(date, 'week'), 'all', NULL) AS (grain, period)"
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("deliveries").alias("deliveries"),
            *[
                estimate_distinct(hll_union_agg(name)).alias(name)
                for name in ("trips", "drivers")
            ],
        )
        .drop("period")
    )


def distinct_trips_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches and roll them up into approximate distinct trip and driver counts."""
    path = new_work_dir(spark, "daily-sketches")
    store_daily_sketches(RideTables(spark, data_dir).events(), path)
    return count_from_sketches(spark, path)
