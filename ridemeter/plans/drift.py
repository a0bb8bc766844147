"""Data drift and change point detection for rides, relative to the training history."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    var_pop,
    zip_with,
)

from ridemeter.functions import clock
from ridemeter.functions.fares import distance_band
from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.fare import fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.ordered import running_total
from ridemeter.operators.projections import MEASURES
from ridemeter.operators.quantiles import exact_quantile, with_positions
from ridemeter.session import materialize
from ridemeter.sources.tables import DISTANCE_FARE_TIME_COLUMNS, RideTables

# Lower bound on standard deviations, so that zero-variance data can still be scored.
MIN_SPREAD = 0.01


def measure_drift(
    rides: DataFrame, history: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the daily population stability index (PSI) of distances and fares against ``history``.

    Bin edges are exact quantiles of ``history``. A pseudocount of 0.5 is added to each bin to avoid empty
    bins. As a rule of thumb, a PSI above 0.1 is worth investigating.
    """
    counts = materialize(_unpivot_measures(history).groupBy("measure", "value").count())
    quantiles = array(
        [exact_quantile("value", Fraction(i, num_bins)) for i in range(1, num_bins)]
    )
    cut_points = (
        with_positions(counts, ["measure"], ["value"], "count")
        .groupBy("measure")
        .agg(quantiles)
    )
    # Edges and expected shares have one row per measure, so both can be broadcast.
    edges = create_literal_df(
        rides.sparkSession, cut_points.collect(), "measure string, edges array<double>"
    )

    def compute_bin_shares(df: DataFrame, weight: str, *keys: str) -> DataFrame:
        bin_index_expr = " + ".join(
            f"int(edges[{i}] < value)" for i in range(num_bins - 1)
        )
        shares = [
            expr(
                f"(sum(if(bin = {i}, {weight}, 0)) + 0.5D) / (sum({weight}) + {num_bins} / 2)"
            )
            for i in range(num_bins)
        ]
        return (
            df.join(broadcast(edges), "measure")
            .withColumn("bin", expr(bin_index_expr))
            .groupBy("measure", *keys)
            .agg(expr(f"sum({weight})").alias("rides"), array(shares).alias("shares"))
        )

    baseline = compute_bin_shares(counts, "count").select(
        "measure", col("shares").alias("expected")
    )
    unpivoted = _unpivot_measures(
        rides.withColumn("event_date", clock.utc_date("event_time")), "event_date"
    )
    terms = zip_with(
        "shares", "expected", lambda actual, ref: (actual - ref) * log(actual / ref)
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        compute_bin_shares(unpivoted, "1", "event_date")
        .join(broadcast(baseline), "measure")
        .select("measure", "event_date", "rides", psi.alias("psi"))
    )


def _unpivot_measures(rides: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot distance and fare into (``measure``, ``value``) rows, dropping null values."""
    return rides.unpivot(list(id_cols), list(MEASURES), "measure", "value").dropna(
        subset="value"
    )


def ride_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift in distances and fares relative to the training history."""
    tables = RideTables(spark, data_dir)
    return measure_drift(tables.events("event_time"), tables.history())


def find_level_shift(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Find the best hourly change point in the mean residual. Returns no rows for fewer than two hours."""
    hourly_totals = materialize(
        rides.groupBy(
            clock.period_start("event_time", clock.HOUR).alias("shift_time")
        ).agg(count("*").alias("rides"), F.sum(model.residual()).alias("residual"))
    )
    splits = _candidate_splits(hourly_totals, [], "shift_time", ["residual"])
    return splits.orderBy(_split_score("residual").desc(), "shift_time").limit(1)


def _candidate_splits(
    df: DataFrame, keys: Sequence[str], time_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute ride counts and means on both sides of each candidate split on ``time_col``.

    ``df`` holds the ``rides`` count and ``sum_cols`` totals per period. The period starting at the split
    belongs to the "after" side.
    """
    mean_exprs = []
    for name in sum_cols:
        mean_exprs.append(f"{name}_before / rides_before AS {name}_before")
        mean_exprs.append(
            f"({name}_overall - {name}_before) / (rides_overall - rides_before) AS {name}_after"
        )
    return (
        running_total(
            df, keys, [time_col], **{name: col(name) for name in ("rides", *sum_cols)}
        )
        .filter("rides_before > 0")
        .selectExpr(
            *keys,
            time_col,
            "rides_before",
            "rides_overall - rides_before AS rides_after",
            *mean_exprs,
        )
    )


def _split_score(metric: str) -> Column:
    """Score a split. The highest score in a group minimizes the within-segment sum of squared errors."""
    return expr(
        f"pow({metric}_after - {metric}_before, 2) * (double(rides_before) * rides_after)"
    )


def fare_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour at which the price level shifted and the fare model became stale."""
    tables = RideTables(spark, data_dir)
    return find_level_shift(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS), fit_fare_model(tables.history())
    )


def find_markup_shifts(
    rides: DataFrame, model: LinearModel, min_rides: int = 10
) -> DataFrame:
    """Find each driver's best change point date, with the mean residual before and after it.

    The search uses asinh-transformed residuals, which grow logarithmically beyond the training RMSE, so an
    outlier fare cannot mask a shift. They are centred on the daily mean across all drivers, so a city-wide
    price change does not register as a shift. Each side needs at least ``min_rides`` rides.

    ``z_score`` is the shift in standard errors, using each side's own variance. Because the best of many
    dates is selected, it must reach about 4 to be significant.
    """
    scaled_residual = asinh(model.residual() / max(model.rmse, MIN_SPREAD))
    driver_daily = materialize(
        rides.groupBy(
            "driver_id", clock.utc_date("event_time").alias("shift_date")
        ).agg(
            count("*").alias("rides"),
            F.sum(model.residual()).alias("residual"),
            avg(scaled_residual).alias("level"),
            var_pop(scaled_residual).alias("variance"),
        )
    )
    city_daily = materialize(
        driver_daily.groupBy("shift_date").agg(
            F.sum("rides").alias("city_rides"),
            expr("sum(rides * level) / sum(rides) AS city_level"),
        )
    )
    centred = join_summaries(
        driver_daily, city_daily, "shift_date", size="city_rides"
    ).withColumns(
        {
            "markup": expr("rides * (level - city_level)"),
            "square": expr("rides * (variance + pow(level - city_level, 2))"),
        }
    )

    def variance_of_mean(side: str) -> Column:
        variance = expr(f"square_{side} - pow(markup_{side}, 2)")
        return greatest(variance, lit(MIN_SPREAD**2)) / col(f"rides_{side}")

    z_score = expr("markup_after - markup_before") / sqrt(
        variance_of_mean("before") + variance_of_mean("after")
    )
    output_cols = [
        "shift_date",
        "rides_before",
        "rides_after",
        "residual_before",
        "residual_after",
    ]
    best_split = min_by(
        struct(*output_cols, z_score.alias("z_score")),
        struct(-_split_score("markup"), "shift_date"),
    )
    return (
        _candidate_splits(
            centred, ["driver_id"], "shift_date", ["residual", "markup", "square"]
        )
        .filter(least("rides_before", "rides_after") >= min_rides)
        .groupBy("driver_id")
        .agg(best_split.alias("best"))
        .select("driver_id", "best.*")
    )


def driver_markup_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each driver's markup shifted, which may indicate meter tampering."""
    tables = RideTables(spark, data_dir)
    rides = tables.events("driver_id", *DISTANCE_FARE_TIME_COLUMNS)
    return find_markup_shifts(rides, fit_fare_model(tables.history()))


def decompose_fare_change(
    rides: DataFrame, history: DataFrame, band_km: int = 2
) -> DataFrame:
    """Decompose the difference between each date's mean fare and the historical mean into three effects.

    Rides are repriced at historical mean fares, first by distance band and then by band and hour of day.
    The first step gives ``distance_effect``, the second ``timing_effect``, and the remainder is
    ``price_effect``. Groups missing from ``history`` fall back to the next coarser mean.
    """

    def aggregate_by_band_and_hour(df: DataFrame, *keys: Column) -> DataFrame:
        return df.groupBy(
            *keys,
            distance_band(band_km).alias("band"),
            clock.hour_of_day("event_time").alias("hour"),
        ).agg(count("*").alias("rides"), avg("fare_amount").alias("fare"))

    def weighted_mean(fare: Column) -> Column:
        return F.sum(fare * col("rides")) / F.sum("rides")

    # At most one row per band and hour of day, so it can be broadcast.
    baseline = materialize(aggregate_by_band_and_hour(history))
    avg_fare = weighted_mean(col("fare"))
    history_avg_fare = lit(baseline.agg(avg_fare).first()[0]).cast("double")
    expected_by_band = weighted_mean(coalesce("band_fare", history_avg_fare))
    expected_by_band_and_hour = weighted_mean(
        coalesce("cell_fare", "band_fare", history_avg_fare)
    )
    return (
        aggregate_by_band_and_hour(
            rides, clock.utc_date("event_time").alias("event_date")
        )
        .join(
            broadcast(baseline.groupBy("band").agg(avg_fare.alias("band_fare"))),
            "band",
            "left",
        )
        .join(
            broadcast(baseline.selectExpr("band", "hour", "fare AS cell_fare")),
            ["band", "hour"],
            "left",
        )
        .groupBy("event_date")
        .agg(
            F.sum("rides").alias("rides"),
            avg_fare.alias("avg_fare"),
            history_avg_fare.alias("history_avg_fare"),
            (expected_by_band - history_avg_fare).alias("distance_effect"),
            (expected_by_band_and_hour - expected_by_band).alias("timing_effect"),
            (avg_fare - expected_by_band_and_hour).alias("price_effect"),
        )
    )


def fare_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in the daily mean fare to ride distance, time of day and price."""
    tables = RideTables(spark, data_dir)
    return decompose_fare_change(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS),
        tables.history(*DISTANCE_FARE_TIME_COLUMNS),
    )
