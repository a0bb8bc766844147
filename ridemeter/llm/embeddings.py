"""Near-duplicate detection for embeddings using lattice hashing and exact cosine similarity.

1. Deduplicate identical vectors, keeping a row count for each.
2. Hash each vector to its home and probe cells in every table. Only ids and cell keys are shuffled here.
3. In oversized cells, group vectors within half the threshold angle of a leader into a clique. Members are
   linked without pairwise comparison, so the cost of a large near-duplicate group is linear in its size.
4. Split each cell's remaining comparisons into tiles of bounded size, then join the vectors onto the tiles.
5. Verify each tile's similarities with one matrix product. A matching pair counts only at its first collision,
   so tiles return counts and spanning edges rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ridemeter.llm.batches import to_numpy_columns, run_offsets, rebatch_by_group
from ridemeter.llm.components import connected_components, union_sets
from ridemeter.llm.lattice import LatticeHash
from ridemeter.llm.tiles import replicate_to_tiles
from ridemeter.llm.workers import configure_workers
from ridemeter.session import materialize

VECTORS_PER_BATCH = 1024
PAIRS_PER_BATCH = 200_000


def _l2_normalize(column: pa.Array) -> np.ndarray:
    """Scale vectors of the same dimension to unit length in double precision."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield each group with its unit vectors."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            yield group, _l2_normalize(group["vector"])


@dataclass(frozen=True)
class LatticeSearch:
    """Executor-side steps of the similarity search: hashing, clique assignment and tile verification."""

    lattice: LatticeHash
    min_cosine: float

    def list_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, VECTORS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), VECTORS_PER_BATCH)
        )
        for rows, unit_vectors in _group_by_dimension(slices):
            cells = np.hstack(
                [
                    self.lattice.cells(unit_vectors, table, self.min_cosine)
                    for table in range(self.lattice.tables)
                ]
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * cells.shape[1]
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "cells": pa.ListArray.from_arrays(offsets, cells.ravel()),
                }
            )

    def admit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep vectors within half the threshold angle of their clique's ``centre``, with a rounding margin."""
        min_centre_cosine = np.sqrt((1 + self.min_cosine) / 2) + 1e-9
        for rows, unit_vectors in _group_by_dimension(batches):
            cosines = (unit_vectors * _l2_normalize(rows["centre"])).sum(axis=1)
            yield rows.select(["node", "clique", "copies"]).filter(
                cosines >= min_centre_cosine
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each matched vector with its count of matching rows in these tiles and its local root node."""
        for rows, unit_vectors in _group_by_dimension(
            rebatch_by_group(batches, "cell", "tile")
        ):
            ids, row_counts, tables = to_numpy_columns(rows, "node", "copies", "table")
            nodes, first_rows, node_indices = np.unique(
                ids, return_index=True, return_inverse=True
            )
            degrees = np.zeros(len(nodes), np.int64)
            roots = np.arange(len(nodes))
            for left, right in self._close_pairs(rows, unit_vectors):
                is_first = self._first_meetings(
                    unit_vectors[first_rows],
                    node_indices[left],
                    node_indices[right],
                    tables[left],
                )
                left, right = left[is_first], right[is_first]
                np.add.at(degrees, node_indices[left], row_counts[right])
                np.add.at(degrees, node_indices[right], row_counts[left])
                union_sets(roots, node_indices[left], node_indices[right])
            yield pa.record_batch(
                {"node": nodes, "other": nodes[roots], "links": degrees}
            ).filter(degrees > 0)

    def _close_pairs(
        self, rows: pa.RecordBatch, unit_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each tile's matching (home, probe) row indices in bounded batches, skipping same-clique pairs."""
        cliques, is_home, is_probe = to_numpy_columns(
            rows, "clique", "is_host", "is_guest"
        )
        tile_offsets = run_offsets(*to_numpy_columns(rows, "cell", "tile")).tolist()
        buffered_pairs, n_buffered = [], 0
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            home_rows = is_home[start:end].nonzero()[0] + start
            probe_rows = is_probe[start:end].nonzero()[0] + start
            left, right = (
                unit_vectors[home_rows] @ unit_vectors[probe_rows].T >= self.min_cosine
            ).nonzero()
            buffered_pairs.append((home_rows[left], probe_rows[right]))
            n_buffered += len(left)
            if n_buffered >= PAIRS_PER_BATCH or end == len(rows):
                pairs = np.array(
                    [np.concatenate(side) for side in zip(*buffered_pairs)]
                )
                yield pairs[:, cliques[pairs[0]] != cliques[pairs[1]]]
                buffered_pairs, n_buffered = [], 0

    def _first_meetings(
        self,
        unit_vectors: np.ndarray,
        home_indices: np.ndarray,
        probe_indices: np.ndarray,
        tables: np.ndarray,
    ) -> np.ndarray:
        """Flag pairs that collide in no earlier table. For mutual collisions, keep the smaller home index."""
        is_first = np.zeros(len(home_indices), bool)
        cells = np.zeros((len(unit_vectors), 1 + self.lattice.probes), np.int64)
        pending, table = np.arange(len(home_indices)), 0
        while len(pending):
            home = home_indices[pending]
            probe = probe_indices[pending]
            active_indices = np.flatnonzero(np.bincount(np.concatenate([home, probe])))
            for chunk in np.array_split(
                active_indices, 1 + len(active_indices) // VECTORS_PER_BATCH
            ):
                cells[chunk] = self.lattice.cells(
                    unit_vectors[chunk], table, self.min_cosine
                )
            forward_hit = (cells[probe] == cells[home, :1]).any(axis=1)
            reverse_hit = (cells[home] == cells[probe, :1]).any(axis=1)
            in_current_table = tables[pending] == table
            is_first[pending[in_current_table & ((home < probe) | ~reverse_hit)]] = True
            pending = pending[~(in_current_table | forward_hit | reverse_hit)]
            table = table + 1
        return is_first


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _find_cell_collisions(
    distinct_vectors: DataFrame, search: LatticeSearch
) -> DataFrame:
    """Return colliding cell assignments, with the cell's size (``crowd``) and smallest home node (``leader``)."""
    cells_per_table = 1 + search.lattice.probes
    node_cells = distinct_vectors.select("node", "vector").mapInArrow(
        search.list_cells, "node long, cells array<long>"
    )
    assignments = (
        materialize(node_cells)
        .select("node", posexplode("cells").alias("place", "cell"))
        .select(
            "node",
            "cell",
            (col("place") / cells_per_table).cast("int").alias("table"),
            (col("place") % cells_per_table == 0).alias("at_home"),
        )
    )
    leader = F.min(when(col("at_home"), col("node")))
    cell_stats = assignments.groupBy("cell").agg(
        count("*").alias("crowd"), leader.alias("leader")
    )
    # Materialize the cells separately so that Spark can split skewed partitions in the join.
    collision_cells = materialize(cell_stats.filter("crowd > 1 AND leader IS NOT NULL"))
    return materialize(assignments.join(collision_cells.hint("shuffle_hash"), "cell"))


def _assign_cliques(
    oversized_collisions: DataFrame, distinct_vectors: DataFrame, search: LatticeSearch
) -> DataFrame:
    """Assign each vector to its largest cell's leader if close enough. Clique ids are negative, unlike node ids."""
    node_leaders = oversized_collisions.groupBy("node").agg(
        F.max(struct("crowd", "leader"))["leader"].alias("leader")
    )
    centres = distinct_vectors.selectExpr(
        "node AS leader", "-1 - node AS clique", "vector AS centre"
    )
    candidates = node_leaders.join(
        distinct_vectors.select("node", "copies", "vector"), "node"
    ).join(centres, "leader")
    return materialize(
        candidates.mapInArrow(search.admit, "node long, clique long, copies long")
    )


def _build_clique_edges(members: DataFrame) -> DataFrame:
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return members.join(materialize(cliques), "clique").selectExpr(
        "node", "other", "size - copies AS links"
    )


def _build_similarity_edges(
    distinct_vectors: DataFrame, search: LatticeSearch, tile_rows: int
) -> DataFrame:
    """Build spanning edges (``node``, ``other``). Summing ``links`` per node gives its matching row count."""
    collisions = _find_cell_collisions(distinct_vectors, search)
    is_oversized = col("crowd") > tile_rows
    members = _assign_cliques(collisions.filter(is_oversized), distinct_vectors, search)

    def with_clique(df: DataFrame) -> DataFrame:
        joined = df.join(members.select("node", "clique"), "node", "left")
        return joined.withColumn("clique", coalesce("clique", "node"))

    single_tile_cells = collisions.filter(~is_oversized).selectExpr(
        "cell", "table", "node", "0L AS tile", "at_home AS is_host", "true AS is_guest"
    )
    split_cells = replicate_to_tiles(
        materialize(with_clique(collisions.filter(is_oversized))), tile_rows
    )
    vectors = with_clique(distinct_vectors.select("node", "copies", "vector"))
    tiles = single_tile_cells.unionByName(
        split_cells.select(single_tile_cells.columns)
    ).join(vectors, "node")
    sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    verified_edges = sorted_tiles.mapInArrow(
        search.verify, "node long, other long, links long"
    )
    edges = verified_edges.unionByName(_build_clique_edges(members))
    return materialize(
        edges.groupBy("node", "other").agg(F.sum("links").alias("links"))
    )


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    lattice: LatticeHash = LatticeHash(),
    tile_rows: int = 256,
) -> DataFrame:
    """Cluster ``vectors`` by linking rows whose ``embedding`` cosine similarity is at least ``min_cosine``.

    For each input row, return ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the two ids are equal).
    Pairs below the threshold are never linked. The default hash has over 99% recall at the threshold and
    misses far fewer pairs above it.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither
    are rows with a null id, which are kept, nor vectors of different dimensions. Duplicate rows link to each
    other. Empty input returns no rows, and other columns are ignored.
    """
    configure_workers(vectors.sparkSession)
    vec_id = col("vec_id").cast("long")
    vector = col("embedding")
    # Use two hashes as the deduplication key to find exact duplicates without comparing arrays.
    digest = struct(
        xxhash64(vector).alias("first"), xxhash64(lit("second"), vector).alias("second")
    )
    hashed_vectors = vectors.select(
        vec_id,
        vector.alias("vector"),
        when(vec_id.isNotNull() & _is_valid_vector(vector), digest).alias("digest"),
    )
    deduplicated = (
        hashed_vectors.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    distinct_vectors = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    edges = _build_similarity_edges(
        distinct_vectors, LatticeSearch(lattice, min_cosine), tile_rows
    )
    components = connected_components(
        edges.join(
            distinct_vectors.select("node", col("first_id").alias("label")), "node"
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("label", "first_id").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed_vectors.join(results, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
