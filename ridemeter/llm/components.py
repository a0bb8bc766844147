"""Distributed connected components for graphs too large for a single machine.

Nodes are hash-partitioned. In each iteration, a partition receives the edges incident to its nodes and
contracts each local component into a tree of depth two. Each node points to a representative in its own
partition, and only representatives point to the root. This shortens paths quickly without collecting a giant
component in a single task. Before the first iteration, edges are partitioned by a hash of both endpoints and
contracted the same way, which mitigates skew from high-degree nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from ridemeter.llm.batches import to_numpy_columns, splitmix64
from ridemeter.llm.workers import configure_workers
from ridemeter.session import materialize

EDGES_PER_PARTITION = 250_000
CONTRACTED_SCHEMA = (
    "node long, other long, label long, at_home boolean, changed boolean"
)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots`` maps each item to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(links: pa.Table) -> pa.Table:
    src, dst, src_partition, dst_partition, labels = to_numpy_columns(
        links, "node", "other", "node_part", "other_part", "label"
    )
    endpoints = np.concatenate([src, dst])
    # Choose roots in hash order: with id order, the edges of a long chain would double every iteration.
    _, first_indices, node_indices = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    partition_ids = np.concatenate([src_partition, dst_partition])[first_indices]
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    union_sets(roots, left, right)

    min_labels = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, roots[left], labels)
    _, first_indices, group_indices = np.unique(
        roots << 32 | partition_ids, return_index=True, return_inverse=True
    )
    representatives = first_indices[group_indices]
    return pa.table(
        {
            "node": nodes,
            "other": nodes[
                np.where(
                    representatives == np.arange(len(nodes)), roots, representatives
                )
            ],
            "label": min_labels[roots],
            "at_home": partition_ids == links["part"][0].as_py(),
            "changed": np.isin(roots, roots[left][labels != min_labels[roots[left]]]),
        }
    )


def _hash_partition_id(n_partitions: int, *key_columns: str) -> Column:
    return pmod(xxhash64(*key_columns), lit(n_partitions))


def _contract_partitions(
    links: DataFrame, n_partitions: int, *target_partitions: Column
) -> DataFrame:
    """Replicate each edge to its ``target_partitions`` and contract each partition's subgraph."""
    partitioned_edges = links.select(
        "node",
        "other",
        "label",
        *(
            _hash_partition_id(n_partitions, endpoint).alias(f"{endpoint}_part")
            for endpoint in ("node", "other")
        ),
        explode(array_distinct(array(*target_partitions))).alias("part"),
    )
    return (
        partitioned_edges.groupBy("part")
        .applyInArrow(_contract, CONTRACTED_SCHEMA)
        .coalesce(n_partitions)
    )


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(df.observe(observation, count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def connected_components(
    links: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` in the edge list with the minimum edge ``label`` in its connected component.

    ``links`` must have the non-null long columns ``node``, ``other`` and ``label``. Iteration stops once each
    node's incident edges share the same label. Every iteration is checkpointed to the shared directory.
    """
    configure_workers(links.sparkSession)
    links = materialize(links.select("node", "other", "label"))
    n_edges = links.count()
    if not n_edges:
        return links.select("node", "label")
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        -(-n_edges // links_per_part),
    )
    links = _contract_partitions(
        links, n_partitions, _hash_partition_id(n_partitions, "node", "other")
    )
    n_changed = n_edges
    while n_changed:
        contracted = _contract_partitions(
            links,
            n_partitions,
            _hash_partition_id(n_partitions, "node"),
            _hash_partition_id(n_partitions, "other"),
        )
        links, n_changed = _materialize_and_count(contracted, col("changed"))
    return links.filter("at_home").select("node", "label")
