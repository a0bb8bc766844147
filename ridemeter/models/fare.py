"""The fare model: a base fare plus a price per kilometre."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridemeter.functions.fares import abs_deviation
from ridemeter.models.linear import LinearModel, ModelSpec, fit_least_squares
from ridemeter.operators.projections import filter_not_null
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS

FARE_SPEC = ModelSpec("fare", features=("distance_km",), label="fare_amount")

# A fare is anomalous when it deviates from the prediction by more than this multiple of the training RMSE.
ANOMALY_RMSE_MULTIPLIER = 3


def fit_fare_model(rides: DataFrame) -> LinearModel:
    """Fit a least squares model on rides with a non-null distance and fare, including duplicates."""
    return fit_least_squares(
        filter_not_null(rides.select(*DISTANCE_FARE_COLUMNS), *DISTANCE_FARE_COLUMNS),
        FARE_SPEC,
    )


def score_rides(rides: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_fare`` and the fare's absolute ``deviation`` from it (null if the fare is null)."""
    predicted = rides.withColumn("predicted_fare", model.prediction())
    return predicted.withColumn("deviation", abs_deviation())
