"""Alternatives to the ordinary least squares fare model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridemeter.functions import clock
from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.fare import fit_fare_model
from ridemeter.models.hourly_rates import fit_hourly_rates
from ridemeter.models.linear import NoTrainingDataError
from ridemeter.models.price_curve import PriceCurve, fit_price_curve
from ridemeter.models.quantile_lines import fit_quantile_lines
from ridemeter.models.registry import save_model
from ridemeter.models.robust import fit_huber_line, iter_trimmed_fits
from ridemeter.models.segments import fit_segments
from ridemeter.session import new_work_dir
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    RideTables,
)

# One day per cycle is held out of the price curve's training data as a test set.
HOLDOUT_CYCLE_DAYS = 5


def train_huber_line(rides: DataFrame, model_path: str) -> DataFrame:
    """Fit a Huber regression and save it as a fare model that the live jobs can load."""
    spark = rides.sparkSession
    rows = []
    if model := fit_huber_line(rides):
        save_model(spark, model, model_path)
        rows.append(
            (model.intercept, model.slope, model.measures["sigma"], model.observations)
        )
    return create_literal_df(
        spark, rows, "intercept double, slope double, sigma double, rides bigint"
    )


def fare_huber_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear fare model with Huber loss for robustness to outliers."""
    rides = RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    return train_huber_line(rides, new_work_dir(spark, "huber-model"))


def train_trimmed_line(rides: DataFrame, model_path: str) -> DataFrame:
    """Iteratively drop outliers and refit, save the final model and return one row per iteration."""
    spark = rides.sparkSession
    models = list(iter_trimmed_fits(rides))
    if models:
        save_model(spark, models[-1], model_path)
    rows = [
        (
            iteration,
            model.observations,
            model.intercept,
            model.slope,
            model.rmse,
            model.measures["dropped"],
        )
        for iteration, model in enumerate(models, start=1)
    ]
    schema = "round_no int, rides bigint, intercept double, slope double, rmse double, dropped bigint"
    return create_literal_df(spark, rows, schema)


def fare_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fare model after dropping the training rides it flags as anomalies."""
    rides = RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    return train_trimmed_line(rides, new_work_dir(spark, "trimmed-model"))


def fit_quantile_regressions(
    rides: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Regress fare on distance and return the coefficients and mean quantile loss for each percentile."""
    models = fit_quantile_lines(rides, [percentile / 100 for percentile in percentiles])
    rows = [
        (
            percentile,
            model.intercept,
            model.slope,
            model.measures["mean_loss"],
            model.observations,
        )
        for percentile, model in zip(percentiles, models)
    ]
    schema = "fare_percentile int, intercept double, slope double, mean_loss double, rides bigint"
    return create_literal_df(rides.sparkSession, rows, schema)


def fare_quantile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lower, median and upper quantile regressions, since fare variance grows with distance."""
    return fit_quantile_regressions(
        RideTables(spark, data_dir).history(*DISTANCE_FARE_COLUMNS)
    )


def train_hourly_rates(rides: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the hourly rate model, returning one row per term including the intercept."""
    spark = rides.sparkSession
    terms = []
    if model := fit_hourly_rates(rides):
        save_model(spark, model, model_path)
        terms = [
            ("intercept", model.intercept),
            *zip(model.spec.features, model.coefficients),
        ]
    return create_literal_df(spark, terms, "term string, coefficient double")


def fare_hourly_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the price per kilometre varies by hour of day."""
    rides = RideTables(spark, data_dir).history(*DISTANCE_FARE_TIME_COLUMNS)
    return train_hourly_rates(rides, new_work_dir(spark, "hourly-rate-model"))


def train_and_evaluate_price_curve(rides: DataFrame, model_path: str) -> DataFrame:
    """Train the price curve, then score a holdout of every fifth day with it and with a linear baseline.

    Whole days are held out to avoid leakage, because rides on the same day share price surges.
    """
    spark = rides.sparkSession
    is_holdout = (
        clock.period_of_cycle("event_time", clock.DAY, HOLDOUT_CYCLE_DAYS * clock.DAY)
        == 0
    )
    training_rides = rides.filter(~is_holdout)
    try:
        linear_model = fit_fare_model(training_rides)
    except NoTrainingDataError:
        schema = "arrival_id bigint, fare_amount double, line_fare double, predicted_fare double"
        return create_literal_df(spark, [], schema)
    fit_price_curve(training_rides).save(spark, model_path)
    return rides.filter(is_holdout).select(
        "arrival_id",
        "fare_amount",
        linear_model.prediction().alias("line_fare"),
        PriceCurve.load(spark, model_path).prediction().alias("predicted_fare"),
    )


def fare_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model fares from distance and time of week, and compare with the linear model on holdout days."""
    rides = RideTables(spark, data_dir).events(*DISTANCE_FARE_TIME_COLUMNS)
    return train_and_evaluate_price_curve(rides, new_work_dir(spark, "price-curve"))


def segment_rides(rides: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each ride's ``segment`` and its centroid. Segments are numbered by increasing ride distance."""
    clustered = rides.withColumn("nearest", fit_segments(rides, num_segments).nearest())
    return clustered.select(
        "arrival_id", "nearest.segment", "nearest.centre_km", "nearest.centre_fare"
    )


def ride_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rides by distance and fare to reveal price regimes that a single linear model misses."""
    return segment_rides(RideTables(spark, data_dir).events(*DISTANCE_FARE_COLUMNS))
