"""Detection of fixed prices and tariff breakpoints that a single linear fare model cannot capture."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, lit, log10

from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.fare import fit_fare_model
from ridemeter.models.linear import EPSILON, LinearModel
from ridemeter.operators.joins import join_summaries
from ridemeter.operators.quantiles import exact_median, with_positions
from ridemeter.session import materialize
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS, RideTables


def find_fixed_prices(
    rides: DataFrame, model: LinearModel, min_rides: int = 10, min_share: float = 0.2
) -> DataFrame:
    """Find amounts charged regardless of distance: flat fares, minimum fares and free rides.

    Metered fares are spread across the 100 cent values of a currency unit, so an amount is considered
    fixed if its share of the rides in that bucket (``unit_share``) exceeds ``min_share``.
    ``mean_residual`` indicates how much its rides bias the linear fare model.
    """
    fare_stats = materialize(
        rides.groupBy("fare_amount").agg(
            count("*").alias("rides"),
            F.min("distance_km").alias("min_km"),
            F.max("distance_km").alias("max_km"),
            avg(model.residual()).alias("mean_residual"),
        )
    ).withColumn("unit", floor("fare_amount"))
    unit_counts = materialize(
        fare_stats.groupBy("unit").agg(F.sum("rides").alias("unit_rides"))
    )
    return (
        join_summaries(
            fare_stats.filter(col("rides") >= min_rides),
            unit_counts,
            "unit",
            size="unit_rides",
        )
        .withColumn("unit_share", col("rides") / col("unit_rides"))
        .filter(col("unit_share") > min_share)
        .drop("unit", "unit_rides")
    )


def fixed_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flat and minimum fares, which trigger false-positive alerts."""
    tables = RideTables(spark, data_dir)
    return find_fixed_prices(
        tables.events(*DISTANCE_FARE_COLUMNS), fit_fare_model(tables.history())
    )


def fit_piecewise_tariffs(rides: DataFrame) -> DataFrame:
    """Fit a piecewise linear fare model at each candidate breakpoint and return its coefficients and error.

    The row with the lowest ``error_per_km`` marks where the price per kilometre changes. Candidates are
    spaced 1 km apart up to 100 km, 10 km apart up to 1,000 km, and so on. Models are fitted to the median
    fare of each distance bucket, which is robust to flat fares and overcharges. They minimise the absolute
    error per kilometre and ride, so an invalid distance gets no extra weight, however large it is.
    """
    buckets = np.array(sorted(_median_fares(rides).collect()), float).reshape(-1, 4)
    lower_bounds, counts, km, fares = buckets.T
    weights = counts / np.maximum(np.abs(km), 1) / counts.sum()
    rows = []
    # Each segment needs at least two buckets to estimate its slope.
    for split_index in range(2, len(buckets) - 1):
        break_km = lower_bounds[split_index]
        design_matrix = np.column_stack(
            [np.ones(len(km)), np.minimum(km, break_km), np.maximum(km - break_km, 0)]
        )
        coefficients, error = _fit_least_absolute_deviations(
            design_matrix * weights[:, None], fares * weights
        )
        rows.append(
            (
                break_km,
                int(counts[:split_index].sum()),
                int(counts[split_index:].sum()),
                *coefficients,
                error,
            )
        )
    schema = (
        "break_km double, short_rides bigint, long_rides bigint, "
        "base_fare double, short_slope double, long_slope double, error_per_km double"
    )
    return create_literal_df(rides.sparkSession, rows, schema)


def _median_fares(rides: DataFrame) -> DataFrame:
    """Return the lower bound, ride count, mean distance and median fare of each distance bucket.

    There are at most 90 buckets per order of magnitude.
    """
    km = greatest("distance_km", lit(0))
    bucket_width = F.pow(10.0, floor(log10(greatest(km, lit(10)))) - 1)
    fare_counts = rides.groupBy(
        (floor(km / bucket_width) * bucket_width).alias("band"), "fare_amount"
    ).agg(count("*").alias("rides"), F.sum("distance_km").alias("total_km"))
    buckets = with_positions(
        materialize(fare_counts), ["band"], ["fare_amount"], "rides"
    ).groupBy("band")
    return buckets.agg(
        F.sum("rides"), F.sum("total_km") / F.sum("rides"), exact_median("fare_amount")
    )


def _fit_least_absolute_deviations(
    design_matrix: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the L1 loss by iteratively reweighted least squares, and return the coefficients and loss."""
    weights = np.ones(len(targets))
    best_loss = math.inf
    while True:
        coefficients, *_ = np.linalg.lstsq(
            design_matrix * weights[:, None], targets * weights
        )
        errors = np.abs(design_matrix @ coefficients - targets)
        if not errors.sum() < (1 - 1e-9) * best_loss:
            return coefficients, errors.sum()
        weights = 1 / np.sqrt(np.maximum(errors, EPSILON))
        best_loss = errors.sum()


def fare_tariff_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate distances at which the price per kilometre changes."""
    return fit_piecewise_tariffs(
        RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    )
