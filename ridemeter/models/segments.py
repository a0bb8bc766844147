"""k-means clustering on standardized distance and fare.

The many early iterations run on a pre-aggregated grid of the rides. Passes over the full data then
verify or refine the centroids; two are usually enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    struct,
)

from ridemeter.models.linear import Moments
from ridemeter.sources.tables import DISTANCE_FARE_COLUMNS

# Grid bins per unit of asinh. None of n rides is more than sqrt(n) standard deviations from the mean,
# so even 10^18 rides span fewer than 700 bins per axis.
GRID_RESOLUTION = 16
# The fit has converged when each centroid is within this many standard deviations of its cluster mean.
TOLERANCE = 0.02
MAX_STEPS = 200


@dataclass(frozen=True)
class Segments:
    """Cluster ``centres`` as sorted (km, fare) rows, and the ``scale`` that standardizes both features."""

    centres: np.ndarray
    scale: np.ndarray

    def nearest(self) -> Column:
        """Return the nearest centroid's squared distance (``gap``), 1-based ``segment`` and coordinates."""
        km_scale, fare_scale = self.scale.tolist()
        candidates = []
        for segment_id, (km, fare) in enumerate(self.centres.tolist(), start=1):
            km_delta = (col("distance_km") - km) * km_scale
            fare_delta = (col("fare_amount") - fare) * fare_scale
            candidates.append(
                struct(
                    (km_delta * km_delta + fare_delta * fare_delta).alias("gap"),
                    lit(segment_id).alias("segment"),
                    lit(km).alias("centre_km"),
                    lit(fare).alias("centre_fare"),
                )
            )
        return array_min(array(candidates))

    def moved_to(self, centroids: np.ndarray) -> Segments:
        return Segments(np.unique(centroids, axis=0), self.scale)


def fit_segments(rides: DataFrame, k: int) -> Segments:
    """Cluster rides into ``k`` non-empty segments. Distance and fare must be non-null.

    Returns fewer segments only if there are fewer than ``k`` distinct points.
    """
    moments = Moments.of(rides, DISTANCE_FARE_COLUMNS)
    if moments is None:
        return Segments(np.zeros((1, 2)), np.zeros(2))
    stddevs = [moments.deviation(name) for name in DISTANCE_FARE_COLUMNS]
    scale = np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])
    segments = Segments(
        np.unique(_fit_grid_kmeans(rides, moments.mean, scale, k), axis=0), scale
    )

    for iteration in range(MAX_STEPS):
        summaries = rides.groupBy(segments.nearest()["segment"]).agg(
            Moments.aggregate(DISTANCE_FARE_COLUMNS)
        )
        clusters = [
            Moments.from_row(DISTANCE_FARE_COLUMNS, summary)
            for _, summary in sorted(summaries.collect())
        ]
        # Clip away floating-point error so the mean of identical points equals that point exactly.
        means = np.array(
            [cluster.mean.clip(cluster.low, cluster.high) for cluster in clusters]
        )
        can_split = any(
            ((cluster.high - cluster.low) * scale).any() for cluster in clusters
        )
        if len(clusters) < k and can_split:
            squared_distance = segments.moved_to(means).nearest()["gap"]
            means = np.vstack(
                [
                    means,
                    rides.select(*DISTANCE_FARE_COLUMNS)
                    .orderBy(squared_distance.desc())
                    .first(),
                ]
            )
        elif iteration > 0 and len(means) == len(segments.centres):
            if (
                np.linalg.norm((means - segments.centres) * scale, axis=1).max()
                <= TOLERANCE
            ):
                return segments
        segments = segments.moved_to(means)
    raise RuntimeError(f"Segments did not settle within {MAX_STEPS} passes")


def _fit_grid_kmeans(
    rides: DataFrame, mean: np.ndarray, scale: np.ndarray, k: int
) -> np.ndarray:
    """Run weighted k-means on the grid, initialized with equal-sized clusters ordered by distance."""
    bins = [
        floor(asinh((col(name) - col_mean) * col_scale) * GRID_RESOLUTION)
        for name, col_mean, col_scale in zip(
            DISTANCE_FARE_COLUMNS, mean.tolist(), scale.tolist()
        )
    ]
    grid = rides.groupBy(*bins).agg(
        array(*map(avg, DISTANCE_FARE_COLUMNS), count("*")).alias("cell")
    )
    cells = np.array(sorted(row.cell for row in grid.collect()))
    points, counts = cells[:, :2], cells[:, 2]

    # assignments[i, j] is the number of rides from cell j assigned to cluster i.
    cum_counts = np.cumsum(counts)
    bounds = np.linspace(0, cum_counts[-1], k + 1)[:, None]
    assignments = (
        np.minimum(cum_counts, bounds[1:])
        - np.maximum(cum_counts - counts, bounds[:-1])
    ).clip(min=0)
    for _ in range(MAX_STEPS):
        assignments = assignments[assignments.any(axis=1)]
        centroids = assignments @ points / assignments.sum(axis=1, keepdims=True)
        nearest = np.linalg.norm((points - centroids[:, None]) * scale, axis=2).argmin(
            axis=0
        )
        new_assignments = (nearest == np.arange(len(centroids))[:, None]) * counts
        if np.array_equal(new_assignments, assignments):
            break
        assignments = new_assignments
    return centroids
