"""Streaming anomaly detection: ride-level and window-level alerts, and surge-adjusted fare deviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    unix_seconds,
    var_pop,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions import clock
from ridemeter.functions.fares import abs_deviation
from ridemeter.functions.lookup import rows_literal
from ridemeter.models.fare import ANOMALY_RMSE_MULTIPLIER, fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.projections import decode_lines, filter_not_null
from ridemeter.operators.windows import (
    WINDOW_SECONDS,
    WINDOW_SIZE,
    aggregate_closed_windows,
    closed_until,
    window_bounds,
)
from ridemeter.session import materialize
from ridemeter.sources.stored_table import StoredTable, partition_values
from ridemeter.sources.tables import (
    DISTANCE_FARE_TIME_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)
from ridemeter.streaming.scoring import FARE_COLUMNS
from ridemeter.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    run_available_now,
    for_each_batch,
    output_table,
)

# Floor the standard deviation at one cent so that the z-score is defined for zero-variance windows.
MIN_FARE_SD = 0.01
# Expected day-to-day variation of the mean fare, as a fraction of the baseline mean.
BASELINE_RELATIVE_SD = 0.1
# Minimum sample size for a reliable baseline.
MIN_BASELINE_FARES = 30


def start_fare_alerts(
    lines: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append an alert for each recorded feed line with an anomalous fare. Requires ``model.rmse`` to be set."""
    direction = when(col("fare_amount") > col("predicted_fare"), "over").otherwise(
        "under"
    )
    alerts = (
        score_rides(decode_lines(lines), model)
        .filter(col("deviation") > ANOMALY_RMSE_MULTIPLIER * model.rmse)
        .select("line_id", *FARE_COLUMNS, direction.alias("direction"))
    )
    return append_to_table(alerts, output, trigger)


def fare_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed ride whose fare deviation exceeds the anomaly threshold."""
    tables = RideTables(spark, data_dir)
    return run_available_now(
        start_fare_alerts,
        tables.raw_stream("ride_feed"),
        fit_fare_model(tables.history()),
    )


def baseline_fare_stats(history: DataFrame, time_col: str) -> Column:
    """Return the historical fare ``mean`` and ``variance`` for the hour of day and day type of ``time_col``.

    The day type is weekday or weekend. Groups with fewer than ``MIN_BASELINE_FARES`` fares fall back to
    the same hour across all days, then to the full history.
    """
    fares = filter_not_null(history.select(*FARE_TIME_COLUMNS), *FARE_TIME_COLUMNS)
    groups = fares.rollup(
        clock.hour_of_day("event_time"), clock.is_weekend("event_time")
    )
    stats_rows = groups.agg(
        F.count("*"), avg("fare_amount"), var_pop("fare_amount")
    ).collect()
    stats_by_key = {
        (hour, weekend): stats
        for hour, weekend, count, *stats in stats_rows
        if count >= MIN_BASELINE_FARES or hour is None
    }
    baselines = [
        stats_by_key.get((hour, weekend))
        or stats_by_key.get((hour, None))
        or stats_by_key.get((None, None), (None, None))
        for hour in range(clock.DAY // clock.HOUR)
        for weekend in (False, True)
    ]
    baseline_index = 2 * clock.hour_of_day(time_col) + clock.is_weekend(time_col).cast(
        "int"
    )
    return rows_literal(baselines, "mean double, variance double")[baseline_index]


def start_trend_alerts(
    lines: DataFrame,
    history: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    threshold: float = 3,
) -> StreamingQuery:
    """Append each closed 5-minute window whose mean fare deviates from the baseline for its hour and day type.

    The absolute z-score must exceed ``threshold``. The standard error combines sampling variance, based on
    the larger of the window and baseline variances, with day-to-day variation (``BASELINE_RELATIVE_SD``),
    which does not shrink with sample size. Uses tumbling windows, as sliding ones would alert five times per event.
    """
    windows = aggregate_closed_windows(
        decode_lines(lines).select(*FARE_TIME_COLUMNS),
        [window("event_time", WINDOW_SIZE)],
        F.count("fare_amount").alias("rides"),
        avg("fare_amount").alias("avg_fare"),
        var_pop("fare_amount").alias("variance"),
    )
    baseline_mean = col("usual.mean")
    sampling_variance = try_divide(greatest("variance", "usual.variance"), "rides")
    between_day_variance = (
        greatest(F.abs(BASELINE_RELATIVE_SD * baseline_mean), lit(MIN_FARE_SD)) ** 2
    )
    z_score = (col("avg_fare") - baseline_mean) / sqrt(
        sampling_variance + between_day_variance
    )
    alerts = (
        window_bounds(windows)
        .withColumn("usual", baseline_fare_stats(history, "window_start"))
        .select(
            "window_start",
            "rides",
            "avg_fare",
            baseline_mean.alias("usual_avg_fare"),
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > threshold)
    )
    return append_to_table(alerts, output, trigger)


def trend_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a window's mean fare deviates significantly from its hourly baseline."""
    tables = RideTables(spark, data_dir)
    return run_available_now(
        start_trend_alerts, tables.raw_stream("ride_feed"), tables.history()
    )


def start_surge_adjustment(
    rides: DataFrame,
    model: LinearModel,
    output: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score each ride against its 5-minute window's price level and append it once the window closes.

    Pending rides are buffered in a table instead of stream-stream join state, because the join would
    shuffle all rides in the current window to one task. Late rides are scored with the price level
    stored when their window closed.
    """
    predictions = rides.select(
        "arrival_id",
        "event_time",
        clock.period_start("event_time", WINDOW_SECONDS).alias("window_start"),
        "fare_amount",
        model.prediction().alias("line_fare"),
    )
    return for_each_batch(
        predictions, _SurgeStateTables(predictions, output).settle, output, trigger
    )


class _SurgeStateTables:
    """Manage the surge adjustment tables: pending rides, closed-window price levels and scored rides."""

    def __init__(self, predictions: DataFrame, output: str) -> None:
        spark = predictions.sparkSession
        self._waiting = StoredTable(spark, f"{output}/waiting").create(
            predictions.schema
        )
        self._levels = StoredTable(
            spark, f"{output}/levels", partition_by="window_date"
        )
        self._levels.create(
            "window_date date, window_start timestamp, price_level double"
        )
        self._judged = output_table(spark, output)
        self._judged.create(
            _score_surge_adjusted(
                predictions.withColumn("price_level", lit(1.0))
            ).schema
        )

    def settle(self, batch: DataFrame, batch_id: int) -> None:
        # Pending rides are committed last, so a retried batch reads the same state as the first attempt.
        if self._waiting.holds_batch(batch_id):
            return
        pending_rides = batch.unionByName(self._waiting.read())
        windows = materialize(_price_levels(pending_rides))
        # The pending rides always include the max event time so far, because its window is still open.
        (watermark_seconds,) = windows.agg(
            unix_seconds(closed_until(F.max("newest_time")))
        ).first()
        if watermark_seconds is None:
            return
        is_closed = unix_seconds("window_start") + WINDOW_SECONDS <= watermark_seconds
        if not self._judged.holds_batch(batch_id):
            levels = self._fix_levels(windows.filter(is_closed))
            rides_with_levels = join_summaries(
                pending_rides.filter(is_closed), levels, "window_start", size="rides"
            )
            self._judged.append(
                _score_surge_adjusted(rides_with_levels), batch_id=batch_id
            )
        self._waiting.replace(pending_rides.filter(~is_closed), batch_id=batch_id)

    def _fix_levels(self, closed_windows: DataFrame) -> DataFrame:
        """Insert price levels for windows that have none, and return the windows with their stored levels."""
        closed_windows = closed_windows.withColumn(
            "window_date", clock.utc_date("window_start")
        )
        dates = partition_values(closed_windows, col("window_date"))
        existing_levels = self._levels.read_partitions(dates)
        new_levels = closed_windows.join(
            existing_levels, "window_start", "left_anti"
        ).select(existing_levels.columns)
        stored_levels = self._levels.upsert(
            new_levels, ["window_start"]
        ).read_partitions(dates)
        return closed_windows.select("window_start", "rides").join(
            stored_levels, "window_start"
        )


def _price_levels(rides: DataFrame) -> DataFrame:
    actual_total = F.sum("fare_amount")
    predicted_total = F.sum("line_fare")
    return rides.groupBy("window_start").agg(
        when(predicted_total > 0, try_divide(actual_total, predicted_total))
        .otherwise(1.0)
        .alias("price_level"),
        F.count("*").alias("rides"),
        F.max("event_time").alias("newest_time"),
    )


def _score_surge_adjusted(rides: DataFrame) -> DataFrame:
    adjusted_fare = col("line_fare") * col("price_level")
    return rides.select(
        "arrival_id",
        "window_start",
        "price_level",
        adjusted_fare.alias("adjusted_fare"),
        abs_deviation(predicted=adjusted_fare).alias("adjusted_deviation"),
    )


def surge_adjusted_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ride against its window's price level to avoid false positives during city-wide surges."""
    tables = RideTables(spark, data_dir)
    rides = tables.event_stream(*DISTANCE_FARE_TIME_COLUMNS)
    return run_available_now(
        start_surge_adjustment, rides, fit_fare_model(tables.history())
    )
