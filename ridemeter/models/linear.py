"""Ordinary least squares from Spark's covariance aggregates.

A single pass aggregates any number of rows into means and covariances, from which the coefficients
are solved. A fitted model is applied as plain column arithmetic, so scoring stays inside
generated code and is the same for batch and streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, struct

# Relative differences below this tolerance are treated as floating-point error.
EPSILON = 1e-12


class NoTrainingDataError(ValueError):
    """Raised when there are no valid rows to fit a model on."""


@dataclass(frozen=True)
class ModelSpec:
    """A model's registry name, feature columns and label column."""

    name: str
    features: tuple[str, ...]
    label: str


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``measures`` holds training metrics, such as ``rmse``, and is saved with it."""

    spec: ModelSpec
    intercept: float
    coefficients: tuple[float, ...]
    measures: Mapping[str, float] = field(default_factory=dict)

    @property
    def slope(self) -> float:
        """The coefficient of a model with a single feature."""
        (slope,) = self.coefficients
        return slope

    @property
    def observations(self) -> int:
        """The number of training rows."""
        return self._measure("observations")

    @property
    def rmse(self) -> float:
        """The root mean squared error on the training rows."""
        return self._measure("rmse")

    def with_measures(self, **measures: float) -> LinearModel:
        return replace(self, measures={**self.measures, **measures})

    def prediction(self) -> Column:
        """Return the prediction, neither rounded nor clamped. Null if any feature is null."""
        terms = (
            col(name) * weight
            for name, weight in zip(self.spec.features, self.coefficients)
        )
        return sum(terms, lit(self.intercept))

    def residual(self) -> Column:
        """Return the label minus the prediction."""
        return col(self.spec.label) - self.prediction()

    def _measure(self, name: str) -> float:
        if name not in self.measures:
            raise ValueError(
                f"The '{self.spec.name}' model was saved without its {name}. Train it again."
            )
        return self.measures[name]


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of columns: count, mean, min, max and centred sums of products."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression parsed by :meth:`from_row`. The columns must not contain nulls."""
        pairs = combinations_with_replacement(columns, 2)
        return struct(
            F.count("*").alias("rows"),
            array([avg(name) for name in columns]).alias("mean"),
            array([F.min(name) for name in columns]).alias("low"),
            array([F.max(name) for name in columns]).alias("high"),
            array([covar_pop(left, right) for left, right in pairs]).alias(
                "covariances"
            ),
        )

    @classmethod
    def from_row(cls, columns: Sequence[str], row: Row) -> Moments:
        if row.rows == 0:
            raise NoTrainingDataError(f"No row has all of {', '.join(columns)}")
        products = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        products[upper_indices] = products.T[upper_indices] = (
            np.array(row.covariances) * row.rows
        )
        mean, low, high = np.array([row.mean, row.low, row.high], dtype=float)
        return cls(tuple(columns), row.rows, mean, low, high, products)

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments | None:
        """Compute the moments of a DataFrame, or return None if it is empty."""
        row = df.agg(cls.aggregate(columns)).first()[0]
        return cls.from_row(columns, row) if row.rows else None

    @classmethod
    def of_weighted(
        cls, df: DataFrame, columns: Sequence[str], weight: str
    ) -> Moments | None:
        """Like :meth:`of`, using the ``weight`` column as frequency weights.

        This subtracts raw sums, so it loses precision if a column's mean is much larger than its spread.
        """

        def build_array_expr(template: str) -> str:
            return f"array({', '.join(map(template.format, columns))})"

        count, sums, low, high, *products = df.selectExpr(
            f"sum({weight})",
            build_array_expr(f"sum({weight} * {{}})"),
            build_array_expr("min({})"),
            build_array_expr("max({})"),
            *[build_array_expr(f"sum({weight} * {name} * {{}})") for name in columns],
        ).first()
        if not count:
            return None
        mean = np.array(sums) / count
        centred = np.array(products) - count * np.outer(mean, mean)
        np.fill_diagonal(centred, centred.diagonal().clip(min=0))
        return cls(tuple(columns), count, mean, np.array(low), np.array(high), centred)

    @classmethod
    def pool(cls, partials: Iterable[Moments]) -> Moments | None:
        """Merge the moments of several sets of rows, or return None if ``partials`` is empty."""
        partials = list(partials)
        if not partials:
            return None
        count = sum(partial.count for partial in partials)
        mean = sum(partial.mean * partial.count for partial in partials) / count
        return cls(
            partials[0].columns,
            count,
            mean,
            low=np.min([partial.low for partial in partials], axis=0),
            high=np.max([partial.high for partial in partials], axis=0),
            products=sum(
                partial.products
                + partial.count * np.outer(partial.mean - mean, partial.mean - mean)
                for partial in partials
            ),
        )

    def average(self, column: str) -> float:
        return float(self.mean[self.columns.index(column)])

    def deviation(self, column: str) -> float:
        """Return the population standard deviation, which is exactly 0 for a constant column."""
        index = self.columns.index(column)
        if math.isclose(self.low[index], self.high[index], rel_tol=EPSILON):
            return 0.0
        return math.sqrt(self.products[index, index] / self.count)

    def rmse(self, model: LinearModel) -> float:
        """Compute the root mean squared error of any linear model on the summarized rows."""
        terms = {
            model.spec.label: -1.0,
            **dict(zip(model.spec.features, model.coefficients)),
        }
        weights = np.array([terms.get(name, 0.0) for name in self.columns])
        bias = model.intercept + weights @ self.mean
        # Floating-point error can make the sum of squares slightly negative for a perfect fit.
        sum_of_squares = max(weights @ self.products @ weights, 0.0)
        return math.sqrt(sum_of_squares / self.count + bias**2)

    def fit(self, spec: ModelSpec, **measures: float) -> LinearModel:
        """Fit a least-squares model with an intercept. Constant features get a coefficient of 0.

        The ``unique`` metric is false if features are constant or collinear, in which case the
        result is one of many equally good solutions.
        """
        varying_features = [name for name in spec.features if self.deviation(name) > 0]
        indices = [self.columns.index(name) for name in varying_features]
        label_index = self.columns.index(spec.label)

        scale = np.sqrt(np.diag(self.products)[indices])
        correlations = self.products[np.ix_(indices, indices)] / np.outer(scale, scale)
        scaled_weights, _, rank, _ = np.linalg.lstsq(
            correlations, self.products[indices, label_index] / scale, EPSILON
        )
        weights = scaled_weights / scale

        weights_by_feature = dict(zip(varying_features, weights.tolist()))
        model = LinearModel(
            spec,
            intercept=float(self.mean[label_index] - weights @ self.mean[indices]),
            coefficients=tuple(
                weights_by_feature.get(name, 0.0) for name in spec.features
            ),
        )
        return model.with_measures(
            observations=self.count,
            label_mean=self.average(spec.label),
            rmse=self.rmse(model),
            unique=bool(rank == len(spec.features)),
            **measures,
        )


def fit_least_squares(
    df: DataFrame, spec: ModelSpec, **measures: Column
) -> LinearModel:
    """Fit ``spec`` by unweighted least squares. Feature and label columns must not contain nulls.

    ``measures`` are additional aggregates to store with the model, computed in the same pass.
    """
    columns = (*spec.features, spec.label)
    summary, *metric_values = df.agg(
        Moments.aggregate(columns), *measures.values()
    ).first()
    return Moments.from_row(columns, summary).fit(
        spec, **dict(zip(measures, metric_values))
    )
