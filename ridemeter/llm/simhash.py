"""SimHash near-duplicate detection, using the anchor-points algorithm for the similarity join.

The anchors are the codewords of a covering code: the 63-bit Hamming code with a free 64th bit, which has an
anchor within one bit of every fingerprint. Each fingerprint is replicated to all anchors within its search
radius, and only fingerprints that share an anchor are compared.

The search radius is the covering radius plus half the distance threshold. Half is enough because both
fingerprints of a pair are replicated, and their midpoint lies within the covering radius of an anchor, so no
matching pair is missed. At a threshold of 4, a fingerprint has about 680 anchors. Regardless of corpus size
or the number of duplicates, an anchor holds at most the 43,745 fingerprints within 3 bits of it.

Anchors are partitioned into shards by XOR-folding their bits. A fingerprint is sent once to each shard that
contains one of its anchors, and is replicated within that shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, nullif, struct
from xxhash import xxh64_intdigest

from ridemeter.llm.batches import (
    build_binary_array,
    iter_binary_values,
    find_matching_indices,
    flatten_binary_array,
    run_offsets,
    splitmix64,
)
from ridemeter.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    utf8,
)
from ridemeter.llm.components import connected_components, union_sets
from ridemeter.llm.workers import configure_workers
from ridemeter.session import materialize

HASH_SEED = 42
COVERING_RADIUS = 1
SYNDROME_BITS = 6
# Beyond this distance a fingerprint would have over a hundred thousand anchors.
MAX_HAMMING_DISTANCE = 6
REPLICAS_PER_SHARD = 1_000_000
MIN_SHARD_BITS = 8


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bits = np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column over word shingles, lowercasing only ASCII letters.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_simhash(text, shingle_words)
                for text in iter_binary_values(texts)
            ],
            pa.int64(),
        )

    return simhash(utf8(text_col))


class AnchorCover:
    """Finds the anchors within the search radius of each fingerprint.

    The address of a 64-bit word is its Hamming syndrome followed by its shard id, and both are linear in its
    bits. Anchors have a zero syndrome, so the flip masks that map a fingerprint to an anchor in a given
    shard can be looked up by their own address.
    """

    def __init__(self, max_distance: int, shard_bits: int) -> None:
        self.max_distance = max_distance
        self.shard_bits = shard_bits
        shard_folds = [range(start, 64, shard_bits) for start in range(shard_bits)]
        parity_checks = [
            [bit for bit in range(64) if bit >> shift & 1]
            for shift in range(SYNDROME_BITS)
        ]
        self.parity_masks = [
            np.uint64(sum(1 << bit for bit in bits))
            for bits in (*shard_folds, *parity_checks)
        ]
        bit_masks = [1 << bit for bit in range(64)]
        hamming_weights = range(self.reach(max_distance) + 1)
        flips = np.array(
            [
                sum(bits)
                for weight in hamming_weights
                for bits in combinations(bit_masks, weight)
            ],
            np.uint64,
        )
        addresses = self.address(flips)
        self.flips = flips[np.argsort(addresses)]
        self.flip_addresses = np.sort(addresses)

    @staticmethod
    def reach(max_distance: int) -> int:
        return COVERING_RADIUS + math.ceil(max_distance / 2)

    @classmethod
    def mean_anchors(cls, max_distance: int) -> float:
        return (
            sum(math.comb(64, weight) for weight in range(cls.reach(max_distance) + 1))
            / 2**SYNDROME_BITS
        )

    def address(self, values: np.ndarray) -> np.ndarray:
        parities = (
            (np.bitwise_count(values & mask) & 1).astype(np.int64)
            for mask in self.parity_masks
        )
        return sum(parity << shift for shift, parity in enumerate(parities))

    def deal(self, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Return one row per shard, packing the fingerprints that have an anchor in that shard."""
        deltas = np.unique(self.flip_addresses)
        addresses = self.address(fingerprints)
        indices, delta_indices = find_matching_indices(
            deltas >> self.shard_bits, addresses >> self.shard_bits
        )
        sort_keys = np.sort(
            (addresses[indices] ^ deltas[delta_indices]) * len(fingerprints) + indices
        )
        shards, indices = np.divmod(sort_keys, len(fingerprints))
        offsets = run_offsets(shards)
        return pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "prints": build_binary_array(fingerprints[indices], offsets),
            }
        )

    def _replicas(
        self, fingerprints: np.ndarray, shard_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted anchor hashes and fingerprint indices for a shard's anchors with 2+ fingerprints."""
        indices, flip_indices = find_matching_indices(
            self.flip_addresses, self.address(fingerprints) ^ shard_id
        )
        # Pack the anchor hash and fingerprint index into one sort key. A collision only adds comparisons.
        index_bits = len(fingerprints).bit_length()
        sort_keys = np.sort(
            splitmix64(fingerprints[indices] ^ self.flips[flip_indices]) << index_bits
            | indices.view(np.uint64)
        )
        has_next = _has_next(sort_keys >> index_bits)
        sort_keys = sort_keys[has_next | np.roll(has_next, 1)]
        return sort_keys >> index_bits, (sort_keys & ((1 << index_bits) - 1)).view(
            np.int64
        )

    def _unite_close(
        self,
        fingerprints: np.ndarray,
        roots: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> None:
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= self.max_distance
        )
        union_sets(roots, left[is_match], right[is_match])

    def link(self, fingerprints: np.ndarray, shard_id: int) -> np.ndarray:
        """Compare the fingerprints at each anchor of a shard, and return each one's lowest connected index.

        A first pass over adjacent fingerprints at each anchor already merges most of a large near-duplicate
        cluster. Pairs within an anchor's largest component are then redundant, so only the remaining
        fingerprints are compared with all others at that anchor.
        """
        anchors, indices = self._replicas(fingerprints, shard_id)
        roots = np.arange(len(fingerprints))
        has_next = _has_next(anchors)
        self._unite_close(
            fingerprints, roots, indices[has_next], indices[np.roll(has_next, 1)]
        )

        components = roots[indices]
        ranks = np.bincount(roots)[components] * len(fingerprints) + components
        offsets = run_offsets(anchors)
        in_largest = ranks == np.repeat(
            np.maximum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        largest_last = np.argsort(anchors << 1 | in_largest, kind="stable")
        indices = indices[largest_last]
        pending = np.flatnonzero(~in_largest[largest_last])
        stride = 1
        while len(pending):
            self._unite_close(
                fingerprints, roots, indices[pending], indices[pending + stride]
            )
            pending = pending[has_next[pending + stride]]
            stride = stride + 1
        return roots


def _has_next(anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that are followed by another with the same anchor."""
    mask = np.zeros(len(anchors), bool)
    mask[:-1] = anchors[1:] == anchors[:-1]
    return mask


@lru_cache(maxsize=1)
def _get_anchor_cover(max_distance: int, shard_bits: int) -> AnchorCover:
    return AnchorCover(max_distance, shard_bits)


def link_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as all pairs within ``max_distance`` would. Every
    fingerprint with a match appears as a ``node``. ``n_fingerprints`` is only used to size the shards.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_HAMMING_DISTANCE} bits.")
    target_shards = (
        n_fingerprints * AnchorCover.mean_anchors(max_distance) / REPLICAS_PER_SHARD
    )
    shard_bits = max(MIN_SHARD_BITS, int(target_shards).bit_length())

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = int(
            2 * REPLICAS_PER_SHARD / AnchorCover.mean_anchors(max_distance)
        )
        for batch in batches:
            values = batch["node"].to_numpy().view(np.uint64)
            for start in range(0, len(values), chunk_size):
                yield _get_anchor_cover(max_distance, shard_bits).deal(
                    values[start : start + chunk_size]
                )

    def find_edges(shard: pa.Table) -> pa.Table:
        values = np.sort(
            flatten_binary_array(shard["prints"].combine_chunks())[0].view(np.uint64)
        )
        roots = _get_anchor_cover(max_distance, shard_bits).link(
            values, shard["shard"][0].as_py()
        )
        has_match = np.bincount(roots)[roots] > 1
        return pa.table(
            {
                "node": values[has_match].view(np.int64),
                "other": values[roots[has_match]].view(np.int64),
            }
        )

    sharded = fingerprints.select("node").mapInArrow(
        assign_shards, "shard long, prints binary"
    )
    return sharded.groupBy("shard").applyInArrow(find_edges, "node long, other long")


def _label_components(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Set each distinct fingerprint's ``label`` to the minimum label in its connected component."""
    edges = link_fingerprints(nodes, nodes.count(), max_distance).distinct()
    components = connected_components(edges.join(nodes, "node")).withColumnRenamed(
        "label", "least"
    )
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("label", coalesce("least", "label")).drop("least")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Texts are not truncated. Null and empty ones have fingerprint
    zero and match like any other. Duplicate rows are preserved. Rows with a null id also match but never
    supply the component id, so a component of only such rows has a null ``component_id``. Empty input
    returns no rows, and other columns are ignored.
    """
    configure_workers(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            col("doc_id").cast("long"), fingerprint("text", shingle_words).alias("node")
        )
    )
    # Deduplicate identical fingerprints into one node before replicating them.
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            coalesce(F.min("doc_id"), lit(NULL_ID_SENTINEL)).alias("label")
        )
    )
    # Materialize this side so Spark can split skewed join partitions when one fingerprint has many rows.
    components = materialize(_label_components(nodes, max_distance))
    return fingerprints.join(components, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        nullif("label", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` component, preserving all its columns.

    Null ids sort last, ties are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    configure_workers(docs.sparkSession)
    fingerprints = docs.select(
        struct(*document_key()).alias("document"),
        fingerprint("text", shingle_words).alias("node"),
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("document").alias("document"))
    )
    components = _label_components(nodes.withColumn("label", col("node")), max_distance)
    canonical_keys = (
        components.groupBy("label")
        .agg(F.min("document").alias("document"))
        .select("document.*")
    )
    # Spark also applies this window group limit before the shuffle, so heavily duplicated rows cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("id")
    )
    keyed = docs.select(*document_key(), struct("*").alias("row")).withColumn(
        "listing", row_number
    )
    return (
        keyed.filter(col("listing") == 1)
        .join(canonical_keys, DOCUMENT_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )
