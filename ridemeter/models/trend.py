"""Trend models that predict the mean fare of a 5-minute window from its time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.models.linear import LinearModel, ModelSpec, fit_least_squares
from ridemeter.operators.projections import filter_not_null
from ridemeter.operators.windows import (
    WINDOW_SECONDS,
    fare_series,
    time_features,
    with_shifted_fares,
)
from ridemeter.sources.tables import FARE_TIME_COLUMNS

TREND_SPEC = ModelSpec(
    "trend", features=("hour_of_day", "minute_of_hour"), label="avg_fare"
)
NEXT_WINDOW_SPEC = ModelSpec(
    "next_window", features=(*TREND_SPEC.features, "avg_fare"), label="next_avg_fare"
)


def fit_trend_model(rides: DataFrame) -> LinearModel:
    """Regress a window's mean fare on its start hour and minute, used as raw numeric features.

    Windows with a fare are weighted equally. The ``rides`` metric is their total ride count.
    """
    return fit_least_squares(
        time_features(_build_training_windows(rides)), TREND_SPEC, rides=F.sum("rides")
    )


def fit_next_window_model(rides: DataFrame) -> LinearModel:
    """Regress the next window's mean fare on the current window's hour, minute and mean fare."""
    training_df = with_shifted_fares(
        _build_training_windows(rides), next_avg_fare=-WINDOW_SECONDS
    )
    return fit_least_squares(time_features(training_df), NEXT_WINDOW_SPEC)


def score_windows(windows: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_next_avg_fare`` and the time features derived from ``window_start``.

    Despite the column name, the trend model predicts the input window itself. Only the
    next-window model forecasts the following one.
    """
    return time_features(windows).withColumn(
        "predicted_next_avg_fare", model.prediction()
    )


def _build_training_windows(rides: DataFrame) -> DataFrame:
    return fare_series(
        filter_not_null(rides.select(*FARE_TIME_COLUMNS), *FARE_TIME_COLUMNS)
    )
