"""Tests that SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ridemeter.llm.jobs import read_table, simhash_duplicates
from ridemeter.llm.simhash import (
    COVERING_RADIUS,
    AnchorCover,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.made_up import (
    components,
    documents,
    to_sorted_tuples,
    edge_case_rows,
    words,
)


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = components(len(rows), edges)
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, exact duplicates (a third of the rows) and a chain of single-word edits."""
    tokens, edit_chain = words("drift", 600), []
    for i in range(60):
        tokens[i * 9] = "Changed"
        edit_chain.append((200 - i, " ".join(tokens)))
    return [
        *edge_case_rows(),
        *edit_chain,
        *[(doc_id, "The SAME three") for doc_id in range(-5, 30)],
        (40, "the same\nthree"),
    ]


@pytest.mark.parametrize(
    "max_distance, shard_bits", [(4, 8), (4, 13), (3, 8), (1, 8), (0, 8)]
)
def test_anchors_link_exactly_the_pairs_within_max_distance(max_distance, shard_bits):
    rng = random.Random(max_distance)
    cover = AnchorCover(max_distance, shard_bits)
    base_fingerprints = [rng.getrandbits(64) for _ in range(40)]
    pairs = [
        (base, base ^ sum(1 << bit for bit in rng.sample(range(64), 1 + n % 5)))
        for n, base in enumerate(base_fingerprints)
    ]
    edges = set()
    for shard in cover.deal(np.array(pairs, np.uint64).ravel()).to_pylist():
        fingerprints = np.frombuffer(shard["prints"], np.uint64)
        edges |= {
            frozenset(edge)
            for edge in zip(
                fingerprints.tolist(),
                fingerprints[cover.link(fingerprints, shard["shard"])].tolist(),
            )
        }
    expected = {
        frozenset(pair)
        for pair in pairs
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    assert {edge for edge in edges if len(edge) == 2} == expected


def crowd(count, max_flips, num_low_bits):
    """Generate a cluster of distinct fingerprints by flipping random low-order bits of a fixed center."""
    rng = random.Random(count)
    flips = (
        rng.sample(range(num_low_bits), rng.randint(0, max_flips)) for _ in range(count)
    )
    return np.unique(
        np.array(
            [0x5A5A << 48 | sum(1 << bit for bit in bits) for bits in flips], np.uint64
        )
    )


def anchored_groups(cover, fingerprints):
    edges = []
    for shard in cover.deal(fingerprints).to_pylist():
        shard_fingerprints = np.frombuffer(shard["prints"], np.uint64)
        indices = fingerprints.searchsorted(shard_fingerprints)
        edges += zip(indices, indices[cover.link(shard_fingerprints, shard["shard"])])
    return components(len(fingerprints), edges)


@pytest.mark.parametrize(
    "count, most_flips, loose_bits", [(900, 7, 40), (500, 9, 24), (60, 4, 48)]
)
def test_dense_cluster_with_outliers_matches_brute_force_groups(
    count, most_flips, loose_bits
):
    fingerprints = crowd(count, most_flips, loose_bits)
    edges = np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    assert anchored_groups(AnchorCover(4, 8), fingerprints) == components(
        len(fingerprints), edges
    )


def test_full_search_radius_yields_same_groups():
    class FullRadiusCover(AnchorCover):
        @staticmethod
        def reach(max_distance):
            return COVERING_RADIUS + max_distance

    fingerprints = crowd(300, 6, 30)
    assert anchored_groups(FullRadiusCover(2, 8), fingerprints) == anchored_groups(
        AnchorCover(2, 8), fingerprints
    )


def test_groups_edge_cases_duplicates_and_edit_chains(spark, rows):
    actual = simhash_groups(
        documents(spark, rows, ["fingerprint", "component_id", "node", "label"])
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert to_sorted_tuples(unsigned) == to_sorted_tuples(reference_groups(rows))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, rows):
    docs_df = documents(spark, rows, ["id", "version", "row", "listing"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # The duplicate ID (905) has two different texts, so it appears in two groups.
    expected = [905, *{group_id for _, _, group_id in reference_groups(rows)}]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "id").collect()
    ) == to_sorted_tuples((doc_id, "extra") for doc_id in expected)


def test_empty_table_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_job_groups_all_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert to_sorted_tuples(
        simhash_duplicates(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
