"""Poisson bootstrap of the fare regression, computing all resamples in a single pass.

Sampling with replacement gives each ride a Poisson(1) count, so a distance-fare pair shared by ``n`` rides
has a Poisson(``n``) count. Each task samples these counts for its own partition and accumulates only five
weighted sums per resample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from ridemeter.models.features import count_distance_fare_pairs
from ridemeter.models.linear import EPSILON, LinearModel


def bootstrap_lines(
    rides: DataFrame, model: LinearModel, mean_km: float, n_resamples: int, seed: int
) -> DataFrame:
    """Return each resample's ``intercept`` and ``slope``, or nulls if it has only one distinct distance.

    ``model`` and ``mean_km`` must come from all ``rides``. Sums are centred on them for numerical stability.
    """
    stat_names = ["n", "x", "y", "xx", "xy"]

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros((n_resamples, len(stat_names)))
        for batch in batches:
            counts, x, y = (column.to_numpy() for column in batch.columns)
            terms = np.array([np.ones_like(x), x, y, x * x, x * y])
            for resample_sums in sums:
                resample_sums += terms @ rng.poisson(counts)
        yield pa.RecordBatch.from_arrays(
            [np.arange(n_resamples), *sums.T], ["resample", *stat_names]
        )

    schema = ", ".join(["resample bigint", *[f"{name} double" for name in stat_names]])
    totals = (
        count_distance_fare_pairs(rides)
        .select(
            "rides",
            (col("distance_km") - mean_km).alias("x"),
            model.residual().alias("y"),
        )
        # Sort so that a retried task assigns the same random counts to each row.
        .sortWithinPartitions("x", "y")
        .mapInArrow(compute_weighted_sums, schema)
        .groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in stat_names])
    )
    n, x, y, xx, xy = map(col, stat_names)
    slope_delta = when(
        n * xx - x * x > n * xx * EPSILON, try_divide(n * xy - x * y, n * xx - x * x)
    )
    intercept_delta = try_divide(y - slope_delta * x, n) - slope_delta * mean_km
    return totals.select(
        (intercept_delta + model.intercept).alias("intercept"),
        (slope_delta + model.slope).alias("slope"),
    )
