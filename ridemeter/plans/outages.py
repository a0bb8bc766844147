"""Feed outage detection: time gaps, drops in ride volume and missing fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    sqrt,
    unix_micros,
    when,
    window,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import total
from ridemeter.models.fare import fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.operators.ordered import running_max
from ridemeter.operators.windows import (
    WINDOW_MINUTES,
    WINDOW_SECONDS,
    WINDOW_SIZE,
    window_bounds,
    with_episode_ids,
)
from ridemeter.session import materialize
from ridemeter.sources.tables import RideTables

HOURS_PER_DAY = clock.DAY // clock.HOUR
# A date is sparse if its ride count is below this fraction of the typical daily volume.
SPARSE_SHARE = 0.1
# Lower bound on the standard deviation of an hourly ride count, as a fraction of the expected count.
MIN_RELATIVE_SD = 0.1


def find_time_gaps(rides: DataFrame) -> DataFrame:
    """Find gaps between rides that exceed the window size, and count the empty windows in each.

    Such a gap cannot fit inside a 5-minute period, so only each period's first and last ride are needed.
    """
    periods = materialize(
        rides.groupBy(
            clock.period_number("event_time", WINDOW_SECONDS).alias("period")
        ).agg(
            F.min("event_time").alias("first_ride"),
            F.max("event_time").alias("last_ride"),
        )
    )
    start = col("ride_before")
    end = col("first_ride")
    gap_micros = unix_micros(end) - unix_micros(start)
    gap_minutes = clock.period_number(end, clock.MINUTE) - clock.period_number(
        start, clock.MINUTE
    )
    return (
        running_max(periods, [], ["period"], ride=col("last_ride"))
        .filter(gap_micros > WINDOW_SECONDS * 1_000_000)
        .select(
            start.alias("gap_start"),
            end.alias("gap_end"),
            call_function("div", gap_micros, lit(1_000_000)).alias("gap_seconds"),
            (gap_minutes - WINDOW_MINUTES).alias("empty_windows"),
        )
    )


def ride_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: intervals with no rides, for which the trend job emits no window."""
    return find_time_gaps(RideTables(spark, data_dir).events("event_time"))


def find_fare_outages(
    rides: DataFrame, model: LinearModel, min_rides: int = 3
) -> DataFrame:
    """Find runs of consecutive 5-minute windows in which most rides have a null fare.

    Only runs with at least ``min_rides`` unpriced rides are returned. ``estimated_loss`` is the sum of
    the predicted fares for the unpriced rides that have a distance.
    """
    is_unpriced = isnull("fare_amount")
    windows = rides.groupBy(window("event_time", WINDOW_SIZE)).agg(
        count("*").alias("rides"),
        count_if(is_unpriced).alias("unpriced_rides"),
        total(when(is_unpriced, model.prediction())).alias("estimated_loss"),
    )
    return (
        with_episode_ids(window_bounds(windows).filter("2 * unpriced_rides > rides"))
        .groupBy("episode")
        .agg(
            F.min("window_start").alias("outage_start"),
            F.max("window_end").alias("outage_end"),
            *[
                F.sum(name).alias(name)
                for name in ("rides", "unpriced_rides", "estimated_loss")
            ],
        )
        .filter(col("unpriced_rides") >= min_rides)
        .drop("episode")
    )


def fare_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals in which rides arrived without fares, with the estimated revenue loss."""
    tables = RideTables(spark, data_dir)
    return find_fare_outages(
        tables.events("event_time"), fit_fare_model(tables.history())
    )


def hourly_volumes(rides: DataFrame, history: DataFrame) -> DataFrame:
    """Return actual and expected ride counts for all 24 hours of every date that has a ride.

    Expected counts split each date's total by the historical hourly distribution for its day type (weekday
    or weekend), with additive smoothing of 0.5 rides per hour, so growth and low-volume days do not trigger
    alerts. ``z_score`` divides the residual by a standard deviation based on the historical day-to-day
    variance of that hour's share. The standard deviation is floored at both the Poisson noise and 10% of the
    expected count, so scores do not keep growing with the city's ride volume.

    A ``sparse_date``, e.g. one caused by clock resets, has under 10% of the typical daily volume. Sparse
    dates get null scores and are excluded from the historical baseline.
    """
    hourly_history = materialize(_rides_by_hour(history))
    # Weight the mean by ride count so that sparse dates do not bias the typical daily volume downwards.
    (typical_daily_rides,) = hourly_history.agg(
        expr("coalesce(sum(double(rides) * day_rides) / sum(rides), 0)")
    ).first()
    is_sparse = col("day_rides") < SPARSE_SHARE * typical_daily_rides
    mean_square = expr("sum(rides / day_rides * rides) / sum(day_rides)")
    # One row per (weekend, hour), so it is small enough to broadcast.
    baselines = (
        hourly_history.filter(~is_sparse)
        .groupBy("weekend", "hour")
        .agg(
            ((F.sum("rides") + 0.5) / (F.sum("day_rides") + HOURS_PER_DAY / 2)).alias(
                "share"
            ),
            (mean_square - (F.sum("rides") / F.sum("day_rides")) ** 2).alias(
                "variance"
            ),
        )
    )
    expected = col("day_rides") * coalesce("share", lit(1 / HOURS_PER_DAY))
    variance = greatest(
        col("variance") * col("day_rides") ** 2,
        expected,
        (MIN_RELATIVE_SD * expected) ** 2,
    )
    return (
        _rides_by_hour(rides)
        .join(broadcast(baselines), ["weekend", "hour"], "left")
        .select(
            clock.add_seconds("midnight", col("hour") * clock.HOUR).alias("hour_start"),
            "rides",
            expected.alias("expected_rides"),
            when(~is_sparse, (col("rides") - expected) / sqrt(variance)).alias(
                "z_score"
            ),
            is_sparse.alias("sparse_date"),
        )
    )


def _rides_by_hour(rides: DataFrame) -> DataFrame:
    """Count ``rides`` for all 24 hours of each date in the input, with the daily total as ``day_rides``."""
    hour = clock.hour_of_day("event_time")
    hourly_counts = array([count_if(hour == h) for h in range(HOURS_PER_DAY)])
    daily_counts = rides.groupBy(
        clock.period_start("event_time", clock.DAY).alias("midnight")
    ).agg(count("*").alias("day_rides"), hourly_counts.alias("counts"))
    weekend = clock.is_weekend("midnight").alias("weekend")
    return daily_counts.select(
        "midnight", weekend, "day_rides", posexplode("counts").alias("hour", "rides")
    )


def ride_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly ride volumes against the baseline to reveal anomalies such as partial feed outages."""
    tables = RideTables(spark, data_dir)
    return hourly_volumes(tables.events("event_time"), tables.history("event_time"))
