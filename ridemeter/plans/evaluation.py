"""Model evaluation: error metrics, error breakdowns and model comparisons."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ridemeter.functions.clock import hour_of_day
from ridemeter.functions.fares import distance_band, root_mean_square
from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.fare import FARE_SPEC, fit_fare_model
from ridemeter.models.linear import LinearModel
from ridemeter.models.registry import filter_valid_versions
from ridemeter.models.trend import fit_trend_model
from ridemeter.operators.ordered import running_total
from ridemeter.operators.projections import aggregate_rows
from ridemeter.operators.windows import (
    WINDOW_SECONDS,
    fare_series,
    time_features,
    with_shifted_fares,
)
from ridemeter.session import materialize
from ridemeter.sources.tables import (
    DISTANCE_FARE_COLUMNS,
    DISTANCE_FARE_TIME_COLUMNS,
    FARE_TIME_COLUMNS,
    RideTables,
)

# Sentinel for "all bands" or "all hours" in subtotal rows.
ALL = -1


def compute_error_metrics(
    rides: DataFrame, model: LinearModel, dataset: str
) -> DataFrame:
    """Return one row of error metrics labelled ``dataset``. ``r2`` is null if fares are constant."""
    abs_error = F.abs(model.residual())
    unexplained_fraction = try_divide(
        avg(abs_error * abs_error), var_pop("fare_amount")
    )
    return rides.agg(
        lit(dataset).alias("dataset"),
        count("*").alias("rides"),
        root_mean_square(abs_error).alias("rmse"),
        avg(abs_error).alias("mae"),
        F.max(abs_error).alias("max_deviation"),
        when(
            F.max("fare_amount") > F.min("fare_amount"), 1 - unexplained_fraction
        ).alias("r2"),
    )


def fare_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fare model's error on its training history and on later rides."""
    tables = RideTables(spark, data_dir)
    model = fit_fare_model(tables.history())
    return compute_error_metrics(
        tables.history(*DISTANCE_FARE_COLUMNS), model, "history"
    ).unionByName(
        compute_error_metrics(tables.events(*DISTANCE_FARE_COLUMNS), model, "events")
    )


def break_down_errors(
    rides: DataFrame, model: LinearModel, band_km: int = 5
) -> DataFrame:
    """Compute error metrics by distance band and hour of day, with subtotals and a grand total.

    Rides are pre-aggregated so that the cube does not expand every ride into four grouping sets.
    """
    residual = model.residual()
    band_hour_totals = rides.groupBy(
        distance_band(band_km).alias("km_band"),
        hour_of_day("event_time").alias("hour_of_day"),
    ).agg(
        count("*").alias("rides"),
        F.sum("fare_amount").alias("fares"),
        F.sum(residual).alias("residuals"),
        F.sum(residual * residual).alias("squares"),
    )
    ride_count = F.sum("rides")
    subtotals = band_hour_totals.cube("km_band", "hour_of_day").agg(
        ride_count.alias("rides"),
        (F.sum("fares") / ride_count).alias("avg_fare"),
        (F.sum("residuals") / ride_count).alias("mean_residual"),
        sqrt(F.sum("squares") / ride_count).alias("rmse"),
    )
    return subtotals.fillna(ALL, ["km_band", "hour_of_day"])


def fare_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fare model's bias by distance band and hour of day."""
    tables = RideTables(spark, data_dir)
    return break_down_errors(
        tables.events(*DISTANCE_FARE_TIME_COLUMNS), fit_fare_model(tables.history())
    )


def compare_trend_predictors(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Compute error metrics for the trend model and the training-mean and previous-window baselines.

    All three are evaluated on the same windows: those that directly follow a window with fares.
    """
    windows = time_features(
        with_shifted_fares(fare_series(rides), previous_fare=WINDOW_SECONDS)
    )
    predictions = {
        "trend": model.prediction(),
        "constant": lit(model.measures["label_mean"]),
        "previous": col("previous_fare"),
    }
    metrics = [
        struct(
            lit(predictor).alias("predictor"),
            count("*").alias("window_count"),
            root_mean_square(col("avg_fare") - predicted).alias("rmse"),
            avg(F.abs(col("avg_fare") - predicted)).alias("mae"),
        )
        for predictor, predicted in predictions.items()
    ]
    return aggregate_rows(windows, metrics)


def trend_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trend model against constant and previous-window baselines on later rides."""
    tables = RideTables(spark, data_dir)
    return compare_trend_predictors(
        tables.events(*FARE_TIME_COLUMNS), fit_trend_model(tables.history())
    )


def compare_saved_models(
    rides: DataFrame, saved_models: DataFrame, per_pass: int = 50
) -> DataFrame:
    """Evaluate and rank every complete fare model in ``saved_models`` on the same rides.

    ``closest_rides`` counts the rides that a version predicts best; ties go to the lowest id. Each
    version is a set of columns in an aggregation, so rides are neither duplicated nor shuffled. Versions
    are fetched in batches of ``per_pass``, and each ride's best version is tracked across batches.
    """
    schema = (
        "model_id bigint, rides bigint, mean_residual double, rmse double, mae double"
    )
    metrics = create_literal_df(rides.sparkSession, [], schema)
    rides = rides.select(
        *DISTANCE_FARE_COLUMNS,
        lit(None).cast("struct<error double, model_id bigint>").alias("closest"),
    )
    versions = filter_valid_versions(saved_models, FARE_SPEC).select(
        "model_id", "intercept", "coefficients"
    )
    for batch_index, batch in enumerate(batched(versions.toLocalIterator(), per_pass)):
        if batch_index > 0:
            rides = materialize(rides)
        models = {
            model_id: LinearModel(FARE_SPEC, *params) for model_id, *params in batch
        }
        metrics = materialize(metrics.unionByName(_errors_per_version(rides, models)))
        rides = rides.withColumn(
            "closest", least("closest", *_error_version_pairs(models))
        )

    closest_counts = rides.groupBy("closest.model_id").count()
    ranked = running_total(
        metrics.filter(col("rides") > 0), [], ["rmse", "model_id"], models=lit(1)
    )
    return ranked.join(closest_counts, "model_id", "left").select(
        *metrics.columns,
        coalesce("count", lit(0)).alias("closest_rides"),
        (col("models_before") + 1).cast("int").alias("model_rank"),
    )


def _errors_per_version(
    rides: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    metrics = [
        struct(
            lit(model_id).cast("bigint").alias("model_id"),
            count("*").alias("rides"),
            avg(model.residual()).alias("mean_residual"),
            root_mean_square(model.residual()).alias("rmse"),
            avg(F.abs(model.residual())).alias("mae"),
        )
        for model_id, model in models.items()
    ]
    return aggregate_rows(rides, metrics)


def _error_version_pairs(models: Mapping[int, LinearModel]) -> list[Column]:
    """Build an (absolute error, model id) struct per version, so ``least`` selects a ride's best version."""
    return [
        struct(
            F.abs(model.residual()).alias("error"),
            lit(model_id).cast("bigint").alias("model_id"),
        )
        for model_id, model in models.items()
    ]


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same rides with every saved version of the fare model and rank the versions."""
    tables = RideTables(spark, data_dir)
    return compare_saved_models(
        tables.events(*DISTANCE_FARE_COLUMNS), tables.raw("saved_models")
    )
