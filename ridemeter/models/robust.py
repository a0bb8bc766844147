"""Fare regression that is robust to refunds and overcharges. Distance and fare must be non-null."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.models.fare import ANOMALY_RMSE_MULTIPLIER, FARE_SPEC
from ridemeter.models.features import assemble_features, count_distance_fare_pairs
from ridemeter.models.linear import LinearModel, ModelSpec, Moments
from ridemeter.session import cached, materialize

# Residuals beyond this multiple of the fitted scale are penalized linearly instead of quadratically.
HUBER_THRESHOLD = 1.35
# Rides with a residual of up to a cent are never trimmed, however small the RMSE.
NEGLIGIBLE_ERROR = 0.01
MAX_REFITS = 100


def fit_huber_line(rides: DataFrame) -> LinearModel | None:
    """Fit a Huber regression, storing its scale as ``sigma``. Return None if distance never varies."""
    points = materialize(count_distance_fare_pairs(rides))
    ride_count, distance_varies = points.agg(
        F.sum("rides"), F.max("distance_km") > F.min("distance_km")
    ).first()
    if not distance_varies:
        return None
    regression = LinearRegression(
        labelCol=FARE_SPEC.label,
        weightCol="rides",
        loss="huber",
        epsilon=HUBER_THRESHOLD,
        maxIter=500,
        # An extreme fare adds a large constant to the loss, so a looser tolerance would stop too early.
        tol=1e-14,
    )
    mllib_model = regression.fit(assemble_features(points, FARE_SPEC.features))
    model = LinearModel(
        FARE_SPEC, mllib_model.intercept, (float(mllib_model.coefficients[0]),)
    )
    return model.with_measures(observations=ride_count, sigma=mllib_model.scale)


def iter_trimmed_fits(
    rides: DataFrame, max_refits: int = MAX_REFITS
) -> Iterator[LinearModel]:
    """Fit, drop outliers from all later iterations, and refit until no more rides are dropped.

    Yields every fit, with the metrics ``observations``, ``rmse`` and ``dropped``.
    """
    with cached(materialize(count_distance_fare_pairs(rides))) as points:
        model = _refit_on_residuals(LinearModel(FARE_SPEC, 0.0, (0.0,)), points)
        for _ in range(max_refits if model else 0):
            threshold = max(ANOMALY_RMSE_MULTIPLIER * model.rmse, NEGLIGIBLE_ERROR)
            points = points.filter(F.abs(model.residual()) <= threshold)
            next_model = _refit_on_residuals(model, points)
            dropped_count = model.observations - next_model.observations
            yield model.with_measures(dropped=dropped_count)
            if not dropped_count:
                break
            model = next_model


def _refit_on_residuals(model: LinearModel, points: DataFrame) -> LinearModel | None:
    """Fit a weighted least-squares line, or return None if ``points`` is empty.

    Fitting to the residuals of the previous ``model`` keeps the sums small and numerically stable.
    """
    residual_spec = ModelSpec("correction", FARE_SPEC.features, label="residual")
    residuals = points.withColumn("residual", model.residual())
    moments = Moments.of_weighted(
        residuals, ("distance_km", "residual"), weight="rides"
    )
    if moments is None:
        return None
    correction = moments.fit(residual_spec)
    updated_model = LinearModel(
        FARE_SPEC,
        model.intercept + correction.intercept,
        (model.slope + correction.slope,),
    )
    return updated_model.with_measures(observations=moments.count, rmse=correction.rmse)
