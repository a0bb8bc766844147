"""Tests that lattice hashing finds the same similar pairs as a brute-force comparison."""

import math

import numpy as np

from ridemeter.llm.embeddings import cluster_embeddings
from ridemeter.llm.lattice import E8_ROOTS, nearest_e8
from ridemeter.llm.tiles import replicate_to_tiles
from tests.llm.made_up import components, to_sorted_tuples, with_extra_columns
from tests.made_up import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
DENSE_CLUSTER_SPECS = [(150, 0.9945), (50, 0.965)]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-12).all()


def test_matches_brute_force_on_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((200, 64)))
    # The cluster's core is a clique. Its periphery is linked to the core but only partly to itself.
    core, periphery = (
        vectors_at_cosine(np.tile(base_vectors[0], (n, 1)), cosine, rng)
        for n, cosine in DENSE_CLUSTER_SPECS
    )
    dense_cluster = np.vstack([core, periphery])
    chain = [base_vectors[1]]
    for _ in range(25):
        chain.append(vectors_at_cosine(chain[-1], 0.97, rng))
    below_threshold = vectors_at_cosine(base_vectors[10:60], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                chain,
                below_threshold,
                *[dense_cluster[:2]] * 20,
                3 * dense_cluster[:3],
            ]
        )
    )

    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    labels = [
        min(component) for component in components(len(vectors), np.argwhere(adjacency))
    ]
    expected = [
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels)
    ]
    result = cluster_embeddings(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), tile_rows=40
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_tiling_emits_each_pair_once_and_skips_pairs_within_largest_clique(spark):
    cell_assignments = [
        (1, node, -1 if node < 60 else node // 3, node % 4 > 0) for node in range(90)
    ]
    cell_assignments += [(2, node, -1, True) for node in range(60)]
    tiled_df = replicate_to_tiles(
        table(
            spark,
            "cell long, node long, clique long, at_home boolean",
            cell_assignments,
        ),
        10,
    )
    hosts, guests = (
        tiled_df.filter(f"is_{role}").withColumnRenamed("node", role)
        for role in ("host", "guest")
    )
    pairs = hosts.join(guests, ["cell", "tile"]).select("host", "guest").collect()
    assert sorted(pairs) == [
        (a, b) for a in range(90) for b in range(90) if a % 4 and max(a, b) >= 60
    ]
    assert all(
        cell == 1 and size < 40
        for cell, _, size in tiled_df.groupBy("cell", "tile").count().collect()
    )


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((500, 64)))
    vectors = np.vstack([base_vectors, vectors_at_cosine(base_vectors, 0.950001, rng)])
    neighbor_counts = [
        row.n_links
        for row in cluster_embeddings(
            table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
        ).collect()
    ]
    assert max(neighbor_counts) == 1 and np.mean(neighbor_counts) >= 0.98


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (21, [1.0, -1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = with_extra_columns(
        table(spark, VECTOR_SCHEMA, rows),
        ["n_links", "kept", "vector", "digest", "label"],
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 21, 22, None)
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert to_sorted_tuples(cluster_embeddings(vectors).collect()) == to_sorted_tuples(
        expected
    )
    assert cluster_embeddings(vectors.limit(0)).collect() == []
