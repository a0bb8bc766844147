"""Quantile regression of fare on distance in a few passes, with a bounded optimality gap.

Each pass bins the rides into a grid by distance and by residual from the candidate line. No cell
crosses that line, so the cell means give its exact loss. Because the loss is convex, the best fit to
the cell means also gives a lower bound on the loss of any line on the full data. That fit becomes the
next candidate, until a candidate's exact loss is within tolerance of the bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, avg, col, count, expr, floor, inline

from ridemeter.functions.lookup import rows_literal
from ridemeter.functions.values import clamp
from ridemeter.models.fare import FARE_SPEC
from ridemeter.models.linear import EPSILON, LinearModel, Moments
from ridemeter.session import cached
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS

# A fit has converged when its loss is within this relative tolerance of the lower bound.
TOLERANCE = 0.002
# Grid bins per unit of asinh, one entry per pass. Most fits converge on the second pass.
RESOLUTIONS = (4, 4, 8, 8, *[16] * 8, *[32] * 8)
# The grid extends this many units of asinh from its centre, which bounds the number of cells.
GRID_RADIUS = 8


@dataclass
class _QuantileSearchState:
    """Optimization state for a single quantile."""

    share: float
    trial: LinearModel
    error_scale: float
    best: LinearModel | None = None
    best_loss: float = np.inf
    loss_bound: float = 0.0

    def advance(self, cells: np.ndarray) -> None:
        """Run one iteration on the candidate's grid cells: (ride count, mean distance, mean residual)."""
        counts, km, residual = cells.T
        loss = _mean_pinball_loss(self.share, residual, counts)
        if loss < self.best_loss:
            self.best_loss = self.error_scale = loss
            self.best = self.trial.with_measures(
                observations=int(counts.sum()), mean_loss=loss
            )
        intercept_delta, slope_delta = _fit_weighted_quantile_line(
            self.share, km, residual, counts
        )
        self.loss_bound = max(
            self.loss_bound,
            _mean_pinball_loss(
                self.share, residual - intercept_delta - slope_delta * km, counts
            ),
        )
        self.trial = LinearModel(
            FARE_SPEC,
            self.trial.intercept + intercept_delta,
            (self.trial.slope + slope_delta,),
        )


def fit_quantile_lines(
    rides: DataFrame, quantiles: Sequence[float]
) -> list[LinearModel]:
    """Fit one regression line per quantile, each with a ``mean_loss`` metric.

    Distance and fare must be non-null. Returns an empty list if distance never varies. Raises
    ``ArithmeticError`` if any fit has not converged even at the finest grid resolution.
    """
    with cached(rides.select(*DISTANCE_FARE_COLUMNS)) as rides:
        moments = Moments.of(rides, DISTANCE_FARE_COLUMNS)
        if moments is None or moments.deviation("distance_km") == 0:
            return []
        ols_model = moments.fit(FARE_SPEC)
        abs_tol = EPSILON * (1 + abs(moments.average("fare_amount")))
        states = unconverged = [
            _QuantileSearchState(quantile, ols_model, ols_model.rmse)
            for quantile in quantiles
        ]
        for resolution in RESOLUTIONS:
            cells = _aggregate_grid_cells(
                rides, moments, unconverged, resolution, abs_tol
            )
            for index, state in enumerate(unconverged):
                state.advance(cells[cells[:, 0] == index, 1:])
            unconverged = [
                state
                for state in unconverged
                if state.best_loss > (1 + TOLERANCE) * state.loss_bound + abs_tol
            ]
            if not unconverged:
                return [state.best for state in states]
    raise ArithmeticError(
        f"The {unconverged[0].share} quantile line could not be proven to be near the best."
    )


def _aggregate_grid_cells(
    rides: DataFrame,
    moments: Moments,
    states: Sequence[_QuantileSearchState],
    resolution: int,
    abs_tol: float,
) -> np.ndarray:
    """Return (search index, ride count, mean distance, mean residual) per search and non-empty cell."""

    def bucketize(value: Column) -> Column:
        return floor(clamp(asinh(value), -GRID_RADIUS, GRID_RADIUS) * resolution)

    candidate_schema = "search int, intercept double, slope double, finest double"
    candidates = [
        (
            index,
            state.trial.intercept,
            state.trial.slope,
            max(state.error_scale, abs_tol) / 8,
        )
        for index, state in enumerate(states)
    ]
    km = col("distance_km")
    # Bin on both raw and standardized distance to handle long tails as well as narrow ranges.
    km_bin = bucketize(km) + bucketize(
        (km - moments.average("distance_km")) / moments.deviation("distance_km")
    )
    residual = expr("fare_amount - intercept - slope * distance_km")
    cells = (
        rides.withColumn("km_step", km_bin)
        .select("*", inline(rows_literal(candidates, candidate_schema)))
        .groupBy("search", "km_step", bucketize(residual / col("finest")), residual > 0)
        .agg(
            count("*").alias("rides"),
            avg(km).alias("km"),
            avg(residual).alias("residual"),
        )
    )
    return np.array(
        cells.select("search", "rides", "km", "residual").collect(), dtype=float
    )


def _mean_pinball_loss(
    quantile: float, residuals: np.ndarray, weights: np.ndarray
) -> float:
    return float(
        np.average(
            np.maximum(quantile * residuals, (quantile - 1) * residuals),
            weights=weights,
        )
    )


def _fit_weighted_quantile_line(
    quantile: float, x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope that minimize the weighted pinball loss.

    For a given slope the optimal intercept is a quantile of the residuals. The remaining loss is
    convex in the slope, so a ternary search finds its minimum.
    """

    def compute_intercept(slope: float) -> float:
        return float(
            np.quantile(y - slope * x, quantile, weights=weights, method="inverted_cdf")
        )

    def compute_loss(slope: float) -> float:
        return _mean_pinball_loss(
            quantile, y - slope * x - compute_intercept(slope), weights
        )

    slope_bound = 1.0
    while min(compute_loss(-slope_bound), compute_loss(slope_bound)) < compute_loss(
        0.0
    ):
        slope_bound *= 4
    low, high = -slope_bound, slope_bound
    for _ in range(100):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right) if compute_loss(left) < compute_loss(right) else (left, high)
        )
    return compute_intercept(low), low
