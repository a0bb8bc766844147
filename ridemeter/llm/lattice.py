"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table projects a vector onto random directions, eight per block, and quantizes every block to the
nearest E8 point. Together these points identify the vector's home cell; its probes are the closest neighbouring
cells. Two vectors collide in a table if the home cell or a probe of one is the home cell of the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np

# Offsets from an E8 point to its 240 nearest neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(0.5) % 2 == 0]
)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_cols]
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: all integers or all half-integers, with an even sum."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2 - (points - half_integers) ** 2).sum(
        axis=1, keepdims=True
    ) <= 0
    return np.where(integer_is_nearer, integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH. More ``blocks`` reduce false positives; more ``tables`` and ``probes`` improve recall.

    ``width`` is the lattice scale, as a multiple of the distance between two vectors at the similarity threshold.
    """

    tables: int = 24
    blocks: int = 3
    probes: int = 5
    width: float = 5.5
    seed: int = 8

    def cells(
        self, unit_vectors: np.ndarray, table: int, min_cosine: float
    ) -> np.ndarray:
        """Return one row of cell keys per unit vector: its home cell followed by its probes."""
        projection, shift, multipliers, salt = _generate_table_params(
            self.seed, table, unit_vectors.shape[1], self.blocks
        )
        scale = self.width * max(np.sqrt(2 - 2 * min_cosine), 1e-3)
        points = (unit_vectors @ projection / scale + shift).reshape(-1, 8)
        nearest = nearest_e8(points)
        # Keys are linear in the coordinates, so each neighbour's key is a fixed offset from the home key.
        home_keys = (2 * nearest).astype(np.int64).reshape(
            len(unit_vectors), -1
        ) @ multipliers.ravel() + salt
        key_offsets = (multipliers @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        distance_scores = ((nearest - points) @ E8_ROOTS.T).reshape(
            len(unit_vectors), -1
        )
        probe_indices = distance_scores.argpartition(self.probes, axis=1)[
            :, : self.probes
        ]
        return np.column_stack(
            [home_keys, home_keys[:, None] + key_offsets[probe_indices]]
        )


@lru_cache(maxsize=256)
def _generate_table_params(
    seed: int, table: int, dimensions: int, blocks: int
) -> tuple[np.ndarray, ...]:
    """Generate a hash table's projection, shift, key multipliers and salt, deterministically across tasks."""
    rng = np.random.default_rng([seed, table, dimensions])
    # Orthogonal directions distort distances less than independent ones.
    u, _, vh = np.linalg.svd(
        rng.standard_normal((dimensions, 8 * blocks)), full_matrices=False
    )
    projection = u @ vh * np.sqrt(max(dimensions, 8 * blocks))
    coefficients = rng.integers(-(2**63), 2**63, 8 * blocks + 1)
    return (
        projection,
        rng.uniform(0, 2, 8 * blocks),
        coefficients[1:].reshape(blocks, 8),
        coefficients[:1],
    )
