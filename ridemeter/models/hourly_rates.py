"""Per-kilometre rates by hour of day, with elastic net regularization to zero out weak coefficients."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridemeter.functions.clock import hour_of_day
from ridemeter.functions.lookup import create_literal_df
from ridemeter.models.features import assemble_features
from ridemeter.models.linear import LinearModel, ModelSpec, Moments
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS

HOUR_FEATURES = tuple(f"km_hour_{hour:02}" for hour in range(24))
HOURLY_RATES_SPEC = ModelSpec(
    "hourly_rates", ("distance_km", *HOUR_FEATURES), label="fare_amount"
)

# Elastic net parameters: overall regularization strength and the L1 share of the penalty.
PENALTY = 0.2
L1_RATIO = 0.5


def with_hourly_distances(rides: DataFrame) -> DataFrame:
    """Add one feature per hour: the distance if the hour matches the row's ``hour_of_day``, otherwise 0."""
    return rides.withColumns(
        {
            name: expr(f"if(hour_of_day = {hour}, distance_km, 0)")
            for hour, name in enumerate(HOUR_FEATURES)
        }
    )


def fit_hourly_rates(rides: DataFrame, penalty: float = PENALTY) -> LinearModel | None:
    """Fit the elastic net on rides that have a distance, a fare and a time. Return None for empty input.

    Each hour's count, means and covariances are sufficient statistics for the squared error. They are
    computed in one pass, and MLlib then fits on four weighted points per hour with the same moments.
    """
    summaries = (
        rides.groupBy(hour_of_day("event_time"))
        .agg(Moments.aggregate(DISTANCE_FARE_COLUMNS))
        .collect()
    )
    hourly_moments = {
        hour: Moments.from_row(DISTANCE_FARE_COLUMNS, summary)
        for hour, summary in summaries
    }
    if not hourly_moments:
        return None
    pooled_moments = Moments.pool(hourly_moments.values())
    feature_cols = _non_constant_features(hourly_moments, pooled_moments)

    intercept, weights = pooled_moments.average("fare_amount"), {}
    if feature_cols and pooled_moments.deviation("fare_amount") > 0:
        points = create_literal_df(
            rides.sparkSession,
            [
                point
                for hour, moments in hourly_moments.items()
                for point in _moment_matched_points(hour, moments)
            ],
            "hour_of_day int, distance_km double, fare_amount double, rides double",
        )
        regression = LinearRegression(
            labelCol=HOURLY_RATES_SPEC.label,
            weightCol="rides",
            regParam=penalty,
            elasticNetParam=L1_RATIO,
            solver="normal",
            maxIter=1000,
            tol=1e-12,
        )
        model = regression.fit(
            assemble_features(with_hourly_distances(points), feature_cols)
        )
        intercept, weights = model.intercept, dict(
            zip(feature_cols, model.coefficients.toArray().tolist())
        )
    coefficients = tuple(weights.get(name, 0.0) for name in HOURLY_RATES_SPEC.features)
    return LinearModel(
        HOURLY_RATES_SPEC,
        intercept,
        coefficients,
        {"observations": pooled_moments.count},
    )


def _non_constant_features(
    hourly_moments: dict[int, Moments], pooled_moments: Moments
) -> list[str]:
    feature_cols = (
        ["distance_km"] if pooled_moments.deviation("distance_km") > 0 else []
    )
    for hour, moments in sorted(hourly_moments.items()):
        differs_from_other_hours = (
            len(hourly_moments) > 1 and moments.average("distance_km") != 0
        )
        if differs_from_other_hours or moments.deviation("distance_km") > 0:
            feature_cols.append(HOUR_FEATURES[hour])
    return feature_cols


def _moment_matched_points(hour: int, moments: Moments) -> list[tuple]:
    """Return four weighted points, two per principal axis, that match the moments of an hour's rides."""
    variances, axes = np.linalg.eigh(moments.products / moments.count)
    offsets = (axes * np.sqrt(2 * variances.clip(min=0))).T
    points = moments.mean + np.vstack([offsets, -offsets])
    return [(hour, km, fare, moments.count / 4) for km, fare in points.tolist()]
