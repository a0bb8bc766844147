"""Per-driver reports.

``driver_id`` can be heavily skewed by fleet accounts, so these jobs never shuffle all of a driver's rides
into one task. They use map-side aggregation or chunked sorts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode,
    stddev_samp,
    struct,
    unix_seconds,
    when,
)

from ridemeter.functions import line_fit
from ridemeter.models.effects import fit_driver_effects
from ridemeter.models.fare import ANOMALY_RMSE_MULTIPLIER, fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.operators.ordered import with_rolling_aggregates, running_total
from ridemeter.operators.quantiles import exact_median, with_positions
from ridemeter.session import materialize, new_work_dir
from ridemeter.sources.stored_table import StoredTable
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    RideTables,
)

RIDE_ORDER = ("event_time", "arrival_id")
# A baseline standard deviation below one cent would give tiny changes extreme z-scores.
MIN_BASELINE_SD = 0.01
# Corresponds to an assumed maximum speed of 120 km/h.
MIN_SECONDS_PER_KM = 30


def score_drivers(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each driver's mean and exact median error, and count anomalous over- and undercharges."""
    threshold = ANOMALY_RMSE_MULTIPLIER * model.rmse
    errors = rides.select(
        "driver_id",
        "arrival_id",
        model.residual().alias("residual"),
        F.abs(model.residual()).alias("deviation"),
    )
    return (
        with_positions(errors, ["driver_id"], ["deviation", "arrival_id"])
        .groupBy("driver_id")
        .agg(
            count("*").alias("rides"),
            avg("residual").alias("mean_residual"),
            avg("deviation").alias("mean_deviation"),
            exact_median("deviation").alias("median_deviation"),
            count_if(col("residual") > threshold).alias("over_rides"),
            count_if(col("residual") < -threshold).alias("under_rides"),
        )
        .withColumn("anomaly_share", expr("(over_rides + under_rides) / rides"))
    )


def driver_deviation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, frequency and direction of each driver's deviations from the fare model."""
    tables = RideTables(spark, data_dir)
    return score_drivers(
        tables.events("driver_id", *DISTANCE_FARE_COLUMNS),
        fit_fare_model(tables.history()),
    )


def find_overcharge_runs(
    rides: DataFrame, model: LinearModel, min_rides: int = 3
) -> DataFrame:
    """Find each driver's runs of consecutive rides whose residuals exceed the training RMSE."""
    residuals = rides.select(
        "driver_id", *RIDE_ORDER, model.residual().alias("residual")
    )
    is_overcharged = col("residual") > model.rmse
    # Gaps and islands: rides in a run share the same count of preceding non-overcharged rides.
    return (
        running_total(
            residuals, ["driver_id"], RIDE_ORDER, fair=(~is_overcharged).cast("int")
        )
        .filter(is_overcharged)
        .groupBy("driver_id", "fair_before")
        .agg(
            F.min(struct(*RIDE_ORDER))["arrival_id"].alias("first_arrival_id"),
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            count("*").alias("rides"),
            F.sum("residual").alias("total_excess"),
        )
        .filter(col("rides") >= min_rides)
        .drop("fair_before")
    )


def driver_overcharge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers who charge well above the predicted fare on several consecutive rides."""
    tables = RideTables(spark, data_dir)
    rides = tables.events("driver_id", *DISTANCE_FARE_TIME_COLUMNS)
    return find_overcharge_runs(rides, fit_fare_model(tables.history()))


def find_baseline_outliers(
    rides: DataFrame, model: LinearModel, window_size: int = 20, z_threshold: float = 3
) -> DataFrame:
    """Find rides whose residual has an absolute z-score above ``z_threshold``.

    The baseline is a rolling window of the driver's previous ``window_size`` rides.
    """
    residuals = rides.select(
        "driver_id", *RIDE_ORDER, model.residual().alias("residual")
    )
    scored = with_rolling_aggregates(
        residuals,
        ["driver_id"],
        RIDE_ORDER,
        window_size,
        baseline_size=count("*"),
        baseline_mean=avg("residual"),
        baseline_sd=stddev_samp("residual"),
    ).withColumn("z_score", expr("try_divide(residual - baseline_mean, baseline_sd)"))
    return scored.filter(
        (col("baseline_size") == window_size)
        & (col("baseline_sd") > MIN_BASELINE_SD)
        & (F.abs("z_score") > z_threshold)
    ).select(
        "arrival_id", "driver_id", "residual", "baseline_mean", "baseline_sd", "z_score"
    )


def driver_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rides that are outliers relative to the same driver's recent rides."""
    tables = RideTables(spark, data_dir)
    rides = tables.events("driver_id", *DISTANCE_FARE_TIME_COLUMNS)
    return find_baseline_outliers(rides, fit_fare_model(tables.history()))


def fit_driver_models(rides: DataFrame, min_rides: int = 10) -> DataFrame:
    """Fit a linear fare model per driver.

    Drivers with too few rides or a constant distance fall back to the pooled model of all drivers.
    """
    summary = col("summary")
    driver_stats = materialize(
        rides.groupBy("driver_id").agg(line_fit.summarize().alias("summary"))
    )
    coefs = line_fit.intercept(summary), line_fit.slope(summary)
    pooled_coefs = (
        driver_stats.agg(line_fit.pool(summary).alias("summary")).select(*coefs).first()
    )

    can_fit = (summary["rides"] >= min_rides) & line_fit.distance_varies(summary)
    intercept, slope = (
        when(can_fit, coef).otherwise(pooled)
        for coef, pooled in zip(coefs, pooled_coefs)
    )
    return driver_stats.select(
        "driver_id",
        summary["rides"].alias("rides"),
        can_fit.alias("own_line"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        line_fit.rmse(summary, intercept, slope).alias("rmse"),
    )


def publish_driver_models(rides: DataFrame, path: str) -> DataFrame:
    """Fit the per-driver models, overwrite the table at ``path`` and return its contents."""
    return (
        StoredTable(rides.sparkSession, path).replace(fit_driver_models(rides)).read()
    )


def driver_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear fare model for every driver."""
    rides = RideTables(spark, data_dir).events("driver_id", *DISTANCE_FARE_COLUMNS)
    return publish_driver_models(rides, new_work_dir(spark, "driver-models"))


def driver_and_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's markup, controlling for the price level of the hours worked."""
    tables = RideTables(spark, data_dir)
    residual = fit_fare_model(tables.history()).residual()
    rides = tables.events("driver_id", *DISTANCE_FARE_TIME_COLUMNS)
    return fit_driver_effects(rides.withColumn("residual", residual))


def find_shared_accounts(rides: DataFrame, min_overlaps: int = 10) -> DataFrame:
    """Find drivers with overlapping rides, reporting their peak concurrency as ``fewest_cars``.

    Rides are deduplicated, then treated as active from ``event_time`` for the time their distance takes at
    maximum speed. ``overlapping_rides`` counts rides that started while another was active. Clock or
    odometer errors also cause occasional overlaps, so ``is_shared`` requires at least ``min_overlaps``
    overlapping rides, making up more than 25% of the account's rides.
    """
    valid_rides = rides.filter("distance_km > 0").select(
        "driver_id", "trip_id", "event_time", "distance_km"
    )
    start = unix_seconds("event_time")
    end = start + col("distance_km") * MIN_SECONDS_PER_KM
    start_count = count_if(col("edge") == 0)
    end_count = count_if(col("edge") == 1)
    concurrency_deltas = materialize(
        valid_rides.distinct()
        .select("driver_id", posexplode(array(start, end)).alias("edge", "second"))
        .groupBy("driver_id", "second")
        .agg(start_count.alias("starts"), (start_count - end_count).alias("change"))
    )
    active_rides = col("cars_before") + col("change")
    return (
        running_total(concurrency_deltas, ["driver_id"], ["second"], cars=col("change"))
        .groupBy("driver_id")
        .agg(
            F.sum("starts").alias("rides"),
            F.sum(when(active_rides > 1, col("starts"))).alias("overlapping_rides"),
            F.max(active_rides).alias("fewest_cars"),
        )
        .filter("fewest_cars > 1")
        .withColumn("overlap_share", col("overlapping_rides") / col("rides"))
        .withColumn(
            "is_shared",
            expr(f"overlap_share > 0.25 AND overlapping_rides >= {min_overlaps}"),
        )
    )


def shared_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver ids shared by multiple cars, for which per-driver runs and baselines are unreliable."""
    return find_shared_accounts(
        RideTables(spark, data_dir).events("driver_id", "distance_km", "event_time")
    )
