"""Fare anomaly detection for individual rides and time periods."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import MAX_BAND_KM, abs_deviation, distance_band, total
from ridemeter.functions.lookup import rows_literal, create_literal_df
from ridemeter.models.fare import ANOMALY_RMSE_MULTIPLIER, fit_fare_model, score_rides
from ridemeter.models.linear import LinearModel
from ridemeter.models.trend import fit_trend_model
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.projections import aggregate_rows
from ridemeter.operators.quantiles import exact_median, exact_quantile, with_positions
from ridemeter.operators.windows import fare_series, time_features, with_episode_ids
from ridemeter.session import materialize
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def top_deviations(rides: DataFrame, model: LinearModel, top_n: int = 20) -> DataFrame:
    """Return each date's ``top_n`` rides by deviation, ranked from 1 with ties broken by lowest arrival id.

    Only rides at or above their date's lower bound are sorted. Spark applies the limit in every task
    before the shuffle, so even a large number of ties does not cause a bottleneck.
    """
    scored_df = score_rides(rides, model).withColumn(
        "event_date", clock.utc_date("event_time")
    )
    lower_bounds = materialize(_deviation_lower_bounds(scored_df, top_n))
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("deviation"), "arrival_id"
    )
    ride_cols = [
        "arrival_id",
        "trip_id",
        "driver_id",
        *DISTANCE_FARE_COLUMNS,
        "predicted_fare",
        "deviation",
    ]
    return (
        join_summaries(scored_df, lower_bounds, "event_date", size="rides")
        .filter(col("deviation") >= col("floor"))
        .withColumn("deviation_rank", row_number().over(rank_window))
        .filter(col("deviation_rank") <= top_n)
        .select("event_date", "deviation_rank", *ride_cols)
    )


def _deviation_lower_bounds(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return a lower bound on each date's ``top_n`` largest deviations.

    Rides are hashed into ``top_n`` buckets, so at least ``top_n`` rides reach the smallest bucket
    maximum. The bound falls back to 0 if any bucket is empty.
    """
    buckets = scored_df.groupBy("event_date", pmod(xxhash64("arrival_id"), top_n)).agg(
        F.count("*").alias("rides"), F.max("deviation").alias("best")
    )
    lower_bound = when(F.count("*") == top_n, F.min("best")).otherwise(0.0)
    return buckets.groupBy("event_date").agg(
        F.sum("rides").alias("rides"), lower_bound.alias("floor")
    )


def top_deviations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top 20 rides by fare deviation."""
    tables = RideTables(spark, data_dir)
    return top_deviations(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS), fit_fare_model(tables.history())
    )


def deviation_quantiles(
    rides: DataFrame, model: LinearModel, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each date's p50, p90 and p99 deviation, with a rank error of at most ``rides / accuracy``."""
    percentiles = percentile_approx("deviation", [0.5, 0.9, 0.99], accuracy)
    return (
        score_rides(rides, model)
        .groupBy(clock.utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("rides"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def deviation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median and tail fare deviations for setting alert thresholds."""
    tables = RideTables(spark, data_dir)
    return deviation_quantiles(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS), fit_fare_model(tables.history())
    )


def evaluate_thresholds(
    rides: DataFrame,
    model: LinearModel,
    rmse_multipliers: Sequence[int] = (1, 2, 3, 4, 6, 10),
) -> DataFrame:
    """Return alert counts and total alerted deviation for thresholds at multiples of the training RMSE."""
    residual = model.residual()
    deviation = F.abs(model.residual())
    daily_aggs, summary_aggs = [], []
    for multiplier in rmse_multipliers:
        threshold = multiplier * model.rmse
        col_name = f"beyond_{multiplier}"
        daily_aggs.append(
            struct(
                count_if(residual > threshold).alias("above"),
                count_if(residual < -threshold).alias("below"),
                F.sum(when(deviation > threshold, deviation)).alias("deviation"),
            ).alias(col_name)
        )
        daily_stats = col(col_name)
        summary_aggs.append(
            struct(
                lit(multiplier).alias("rmse_multiple"),
                lit(threshold).alias("threshold"),
                total(daily_stats["above"]).alias("over_alerts"),
                total(daily_stats["below"]).alias("under_alerts"),
                zeroifnull(F.max(daily_stats["above"] + daily_stats["below"])).alias(
                    "busiest_day_alerts"
                ),
                total(daily_stats["deviation"]).alias("alerted_deviation"),
            )
        )
    return aggregate_rows(
        rides.groupBy(clock.utc_date("received_at")).agg(*daily_aggs), summary_aggs
    )


def alert_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volumes across thresholds to help match them to staff capacity."""
    tables = RideTables(spark, data_dir)
    return evaluate_thresholds(
        tables.events(*DISTANCE_FARE_COLUMNS), fit_fare_model(tables.history())
    )


def summarize_alert_causes(
    rides: DataFrame, model: LinearModel, max_distance_km: float = 2 * MAX_BAND_KM
) -> DataFrame:
    """Return the alert count, distinct driver count and total residual per arrival date and likely cause.

    Each anomalous ride gets the first matching cause. Only 'overcharge' and 'undercharge' are pricing issues.
    """
    fare = col("fare_amount")
    distance_km = col("distance_km")
    residual = model.residual()
    cause = (
        when(fare < 0, "refund")
        .when(fare == 0, "free_ride")
        .when(distance_km <= 0, "no_distance")
        .when(residual > 0, "overcharge")
        .when(distance_km > max_distance_km, "distance_too_long")
        .otherwise("undercharge")
    )
    return (
        rides.filter(F.abs(residual) > ANOMALY_RMSE_MULTIPLIER * model.rmse)
        .groupBy(
            clock.utc_date("received_at").alias("arrival_date"), cause.alias("cause")
        )
        .agg(
            F.count("*").alias("alerts"),
            count_distinct("driver_id").alias("drivers"),
            F.sum(residual).alias("total_residual"),
        )
    )


def alert_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's alerts as refunds, invalid distances or pricing errors for triage."""
    tables = RideTables(spark, data_dir)
    return summarize_alert_causes(
        tables.events(*DISTANCE_FARE_COLUMNS), fit_fare_model(tables.history())
    )


def find_band_outliers(rides: DataFrame, threshold: float = 3) -> DataFrame:
    """Return rides whose fare has an absolute robust z-score above ``threshold`` within its 1 km band.

    The median and median absolute deviation (MAD) are exact and share one set of fare counts per band.
    Bands with a MAD of 0 produce no outliers.
    """

    def compute_band_medians(
        counts: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Return one median per band, so at most MAX_BAND_KM + 1 rows."""
        positions = with_positions(counts, ["km_band"], [value_col], "count")
        rows = positions.groupBy("km_band").agg(exact_median(value_col)).collect()
        return broadcast(
            create_literal_df(
                rides.sparkSession, rows, f"km_band int, {output_col} double"
            )
        )

    banded_df = rides.select(
        "arrival_id", distance_band(1).alias("km_band"), "fare_amount"
    )
    fare_counts = materialize(banded_df.groupBy("km_band", "fare_amount").count())
    band_medians = compute_band_medians(fare_counts, "fare_amount", "band_median")
    deviations = fare_counts.join(band_medians, "km_band").withColumn(
        "gap", abs_deviation(predicted="band_median")
    )
    band_mads = compute_band_medians(deviations, "gap", "band_mad")

    z_score = try_divide(
        col("fare_amount") - col("band_median"), col("band_mad") * MAD_TO_SIGMA
    )
    return (
        banded_df.join(band_medians, "km_band")
        .join(band_mads, "km_band")
        .filter(F.abs(z_score) > threshold)
        .select(
            *banded_df.columns, "band_median", "band_mad", z_score.alias("robust_score")
        )
    )


def distance_band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fare outliers within each distance band, without assuming a linear model."""
    return find_band_outliers(
        RideTables(spark, data_dir).events(*DISTANCE_FARE_COLUMNS)
    )


def compute_prediction_intervals(
    rides: DataFrame,
    history: DataFrame,
    model: LinearModel,
    tail_probability: Fraction = Fraction(1, 20),
    band_km: int = 5,
) -> DataFrame:
    """Compute fare prediction intervals that exclude ``tail_probability`` of historical residuals on each side.

    Residuals come from the ride's distance band. A band with too few historical rides to estimate the
    tails falls back to the pooled residuals of all bands.
    """
    quantile_aggs = [
        exact_quantile("residual", tail_probability),
        exact_quantile("residual", 1 - tail_probability),
    ]
    residuals = materialize(
        history.groupBy(
            distance_band(band_km).alias("band"), model.residual().alias("residual")
        ).count()
    )
    by_band = with_positions(residuals, ["band"], ["residual"], "count").groupBy("band")
    offsets = {
        band: (low, high)
        for band, count, low, high in by_band.agg(
            F.sum("count"), *quantile_aggs
        ).collect()
        if count * tail_probability >= 1
    }
    bands = range(0, MAX_BAND_KM + 1, band_km)
    if len(offsets) < len(bands):
        pooled_offsets = (
            with_positions(residuals, [], ["residual"], "count")
            .agg(*quantile_aggs)
            .first()
        )
        offsets = {band: offsets.get(band, pooled_offsets) for band in bands}

    offset_lookup = rows_literal(
        [offsets[band] for band in bands], "low double, high double"
    )
    offset = get(offset_lookup, (distance_band(band_km) / band_km).cast("int"))
    return rides.select(
        "arrival_id",
        model.prediction().alias("predicted_fare"),
        (model.prediction() + offset["low"]).alias("fare_low"),
        (model.prediction() + offset["high"]).alias("fare_high"),
        model.residual().between(offset["low"], offset["high"]).alias("in_range"),
    )


def fare_quote_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each ride and flag whether it contains the actual fare."""
    tables = RideTables(spark, data_dir)
    model = fit_fare_model(tables.history())
    return compute_prediction_intervals(
        tables.events("distance_km"), tables.history(*DISTANCE_FARE_COLUMNS), model
    )


def find_surge_episodes(
    rides: DataFrame, model: LinearModel, min_ratio: float = 1.25, min_windows: int = 2
) -> DataFrame:
    """Return runs of consecutive windows whose mean fare exceeds ``min_ratio`` times a positive prediction."""
    ratio = when(model.prediction() > 0, try_divide("avg_fare", model.prediction()))
    windows = time_features(fare_series(rides)).withColumn("ratio", ratio)
    return (
        with_episode_ids(windows.filter(col("ratio") > min_ratio))
        .groupBy("episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.sum("rides").alias("rides"),
            expr("sum(avg_fare * rides) / sum(rides)").alias("avg_fare"),
            F.max("ratio").alias("peak_ratio"),
        )
        .filter(col("window_count") >= min_windows)
        .drop("episode")
    )


def fare_surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the mean fare stays well above the trend model's prediction."""
    tables = RideTables(spark, data_dir)
    return find_surge_episodes(
        tables.events(*FARE_TIME_COLUMNS), fit_trend_model(tables.history())
    )
