"""Exact substring deduplication across documents, using a word-level sparse suffix array.

For each n-gram of ``min_words`` words, only the suffix at its minimiser is indexed: the start of the seed
(``seed_words`` consecutive words) with the smallest hash. Identical n-grams have the same minimiser, so
indexing about one suffix in thirteen is enough to find every duplicate.

1. Count suffixes by seed and drop seeds that occur only once, since they cannot match anything.
2. Sort the remaining suffixes by right context and, separately, by left context. The longest common prefix
   (LCP) of adjacent suffixes gives the match length in each direction.
3. Salt frequent seeds into several blocks, then deduplicate each block's first occurrences by n-gram hash.
   This keeps a single copy of a passage without sending all of its copies to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    rank,
    sqrt,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from ridemeter.llm.batches import (
    build_binary_array,
    to_numpy_columns,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    slice_batches,
    rebatch_by_group,
)
from ridemeter.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, utf8
from ridemeter.llm.workers import configure_workers
from ridemeter.operators.projections import flatten_struct
from ridemeter.session import materialize

SUFFIX_SCHEMA = (
    "seed long, block long, divided boolean, id long, version long, position long,"
    " least_left long, most_left long, context binary"
)
SPAN_SCHEMA = (
    "repeated boolean, digest long, id long, version long, start long, end long"
)
SUFFIXES_PER_BATCH = 20_000


@dataclass(frozen=True)
class SuffixSample:
    """Suffixes sampled from a batch of texts. Positions are word offsets into the concatenated texts."""

    words: np.ndarray
    text_offsets: np.ndarray
    positions: np.ndarray
    seeds: np.ndarray
    # Minimum and maximum distance, in words, from a suffix back to the start of an n-gram that selected it.
    least_left: np.ndarray
    most_left: np.ndarray


def _rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashes, covered = words, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum hash by upper 32 bits, taking the first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _compute_ranks_and_lcp(
    blocks: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's rank when sorted by block and words, and the LCP array in rank order.

    The LCP is the number of leading words shared with the previous row, or -1 for the first row of a block.
    """
    keys = np.ascontiguousarray(np.column_stack([blocks, words]), np.uint32)
    order = keys.view(f"S{keys.itemsize * keys.shape[1]}").ravel().argsort()
    equal = np.pad(keys[order[1:]] == keys[order[:-1]], ((1, 0), (0, 1)))
    return order.argsort(), equal.argmin(axis=1) - 1


@dataclass(frozen=True)
class SparseSuffixArray:
    """Executor-side operations for sampling and comparing suffixes."""

    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """Number of words around a seed, left and right combined, that must match to form a duplicate."""
        return self.min_words - self.seed_words

    def sample(self, texts: pa.Array) -> SuffixSample:
        hashed = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts.to_pylist()
        ]
        words = np.concatenate(hashed)
        offsets = lengths_to_offsets([len(text) for text in hashed])
        seeds = _rolling_hashes(words, self.seed_words)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.flatnonzero(np.arange(len(words)) + self.min_words <= text_ends)
        minimisers = _rolling_argmin(seeds, self.reach + 1)[starts]
        runs = run_offsets(minimisers)
        positions = minimisers[runs[:-1]]
        first_starts = starts[runs[:-1]]
        last_starts = starts[runs[1:] - 1]
        return SuffixSample(
            words,
            offsets,
            positions,
            seeds[positions],
            positions - last_starts,
            positions - first_starts,
        )

    def list_seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches, "text"):
            sample = self.sample(docs["text"])
            offsets = sample.positions.searchsorted(sample.text_offsets).astype(
                np.int32
            )
            seeds = pa.ListArray.from_arrays(offsets, sample.seeds.view(np.int64))
            yield docs.select(DOCUMENT_KEY_COLUMNS).append_column("seeds", seeds)

    def list_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes whose seed is in their document's ``shared`` column, with their context words."""
        for docs in slice_batches(batches, "text"):
            sample = self.sample(docs["text"])
            seeds = sample.seeds.view(np.int64)
            shared = pa.RecordBatch.from_struct_array(docs["shared"].flatten()).sort_by(
                "seed"
            )
            shared_seeds, block_counts = to_numpy_columns(shared, "seed", "blocks")
            shared_idx = shared_seeds[:-1].searchsorted(seeds)
            matched_idx = np.flatnonzero(shared_seeds[shared_idx] == seeds)
            for suffix_idx in np.array_split(
                matched_idx, 1 + len(matched_idx) // SUFFIXES_PER_BATCH
            ):
                doc_idx = (
                    sample.text_offsets.searchsorted(
                        sample.positions[suffix_idx], "right"
                    )
                    - 1
                )
                ids, versions = (
                    column[doc_idx]
                    for column in to_numpy_columns(docs, *DOCUMENT_KEY_COLUMNS)
                )
                positions = sample.positions[suffix_idx] - sample.text_offsets[doc_idx]
                n_blocks = block_counts[shared_idx[suffix_idx]]
                yield pa.record_batch(
                    {
                        "seed": seeds[suffix_idx],
                        "block": splitmix64(ids + versions + positions).view(np.int64)
                        % n_blocks,
                        "divided": n_blocks > 1,
                        "id": ids,
                        "version": versions,
                        "position": positions,
                        "least_left": sample.least_left[suffix_idx],
                        "most_left": sample.most_left[suffix_idx],
                        "context": self._contexts(sample, suffix_idx),
                    }
                )

    def _contexts(self, sample: SuffixSample, suffix_idx: np.ndarray) -> pa.Array:
        """Return the word hashes of each seed's left and then right context, both ordered outwards.

        Words outside all of the suffix's n-grams are masked with zero.
        """
        steps = np.arange(self.reach)
        positions = sample.positions[suffix_idx, None]
        word_idx = np.hstack(
            [positions - 1 - steps, positions + self.seed_words + steps]
        )
        max_left = sample.most_left[suffix_idx, None]
        max_right = self.reach - sample.least_left[suffix_idx, None]
        words = sample.words.take(word_idx, mode="clip").astype(np.uint32)
        words *= np.hstack([steps < max_left, steps < max_right])
        return build_binary_array(
            words.ravel(), np.arange(len(suffix_idx) + 1) * 2 * self.reach
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spans that duplicate an earlier document in their block, plus cross-block candidates."""
        for suffixes in rebatch_by_group(batches, "seed", "block"):
            yield from self._compare_blocks(suffixes)

    def _compare_blocks(self, suffixes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_suffixes = len(suffixes)
        block_sizes = np.diff(run_offsets(*to_numpy_columns(suffixes, "seed", "block")))
        numbered = suffixes.append_column(
            "number", pa.array(np.repeat(np.arange(len(block_sizes)), block_sizes))
        )
        suffixes = numbered.sort_by(
            [(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]
        )
        blocks, seeds, is_salted, ids, versions, positions, min_left, max_left = (
            to_numpy_columns(
                suffixes,
                "number",
                "seed",
                "divided",
                *DOCUMENT_KEY_COLUMNS,
                "position",
                "least_left",
                "most_left",
            )
        )
        context = np.frombuffer(
            b"".join(suffixes["context"].to_pylist()), np.uint32
        ).reshape(n_suffixes, -1)
        left_ranks, left_lcp = _compute_ranks_and_lcp(blocks, context[:, : self.reach])
        right_ranks, right_lcp = _compute_ranks_and_lcp(
            blocks, context[:, self.reach :]
        )

        def build_span_batch(
            rows: np.ndarray, repeated: bool, digests: np.ndarray, *bounds: np.ndarray
        ) -> pa.RecordBatch:
            columns = [
                np.full(len(rows), repeated),
                digests.view(np.int64),
                ids[rows],
                versions[rows],
                *bounds,
            ]
            return pa.record_batch(
                columns, ["repeated", "digest", *DOCUMENT_KEY_COLUMNS, "start", "end"]
            )

        starts = np.zeros(n_suffixes, np.int64)
        ends = np.zeros(n_suffixes, np.int64)
        for left in range(self.reach + 1):
            # Two suffixes share an n-gram if their match extends far enough in both directions.
            rows = np.flatnonzero((min_left <= left) & (left <= max_left))
            left_class = np.cumsum(left_lcp < left)[left_ranks[rows]]
            right_class = np.cumsum(right_lcp < self.reach - left)[right_ranks[rows]]
            _, first_idx, ngram_ids = np.unique(
                left_class << 32 | right_class, return_index=True, return_inverse=True
            )
            earliest = rows[first_idx[ngram_ids]]
            is_duplicate = (ids[earliest] != ids[rows]) | (
                versions[earliest] != versions[rows]
            )
            duplicates = rows[is_duplicate]
            candidates = rows[~is_duplicate & is_salted[rows]]
            starts[duplicates] = positions[duplicates] - left
            ends[duplicates] = np.maximum(
                ends[duplicates], starts[duplicates] + self.min_words
            )
            if len(candidates):
                word_idx = np.r_[:left, self.reach : 2 * self.reach - left]
                digests = splitmix64(seeds[candidates] + left) + context[candidates][
                    :, word_idx
                ] @ splitmix64(word_idx)
                ngram_starts = positions[candidates] - left
                yield build_span_batch(
                    candidates,
                    False,
                    digests,
                    ngram_starts,
                    ngram_starts + self.min_words,
                )
        # Confirmed duplicates need no further comparison, so their digest only spreads them across partitions.
        duplicates = np.flatnonzero(ends)
        yield build_span_batch(
            duplicates,
            True,
            ids[duplicates] + versions[duplicates],
            starts[duplicates],
            ends[duplicates],
        )


def _remove_spans(text: bytes, spans: pa.StructArray) -> dict:
    """Remove word spans with their trailing whitespace, or their leading whitespace at the end of the text."""
    data = np.frombuffer(text, np.uint8)
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    word_starts = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
    n_starts, n_ends = (
        np.bincount(bound.to_numpy(), minlength=len(word_starts))
        for bound in spans.flatten()
    )
    bounds = np.flatnonzero(np.diff(np.cumsum(n_starts - n_ends) > 0, prepend=False))
    byte_offsets = [0, *word_starts[bounds].tolist(), len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return {
        "text": (
            deduped_text.rstrip() if byte_offsets[-2] == len(text) else deduped_text
        ),
        "cuts": [
            {"start": start, "end": end}
            for start, end in bounds.reshape(-1, 2).tolist()
        ],
    }


def _find_duplicate_spans(
    keyed_docs: DataFrame, suffix_array: SparseSuffixArray, block_rows: int
) -> DataFrame:
    """Return the duplicate word ``spans``, which may overlap, for each document that has any."""
    text = utf8("row.text").alias("text")
    doc_seeds = keyed_docs.select(*DOCUMENT_KEY_COLUMNS, text).mapInArrow(
        suffix_array.list_seeds, "id long, version long, seeds array<long>"
    )
    seeds = materialize(doc_seeds).select(
        *DOCUMENT_KEY_COLUMNS, explode("seeds").alias("seed")
    )
    # Materialize the counts so that Spark can apply skew join optimization to hot seeds.
    seed_counts = materialize(seeds.groupBy("seed").count().filter(col("count") > 1))
    # For the hottest seeds, each block and the cross-block merge both hold about sqrt(count) rows.
    n_blocks = ceil(least(col("count") / block_rows, sqrt("count")))
    shared_seeds = seeds.join(
        seed_counts.select("seed", n_blocks.alias("blocks")), "seed"
    )
    shared_by_doc = shared_seeds.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("seed", "blocks")).alias("shared")
    )

    # Join on the full row, as the final join does, so that Spark reuses one shuffle of the texts for both.
    suffixes = (
        keyed_docs.join(shared_by_doc, DOCUMENT_KEY_COLUMNS)
        .select("*", text)
        .mapInArrow(suffix_array.list_suffixes, SUFFIX_SCHEMA)
    )
    partitioned_suffixes = suffixes.repartition("seed", "block").sortWithinPartitions(
        "seed", "block"
    )
    spans = partitioned_suffixes.mapInArrow(suffix_array.compare, SPAN_SCHEMA)
    digest_window = Window.partitionBy("repeated", "digest").orderBy(
        *DOCUMENT_KEY_COLUMNS
    )
    ranked = spans.withColumn("rank", rank().over(digest_window))
    duplicates = ranked.filter(col("repeated") | (col("rank") > 1))
    return duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 25, block_rows: int = 1000
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Documents are ordered by ascending ``doc_id``,
    nulls last, with ties broken by a hash of the text. Rows with the same id and hash are treated as one
    document and get the same result. Passages repeated only within a single document are kept.

    Every row is returned, with ``cuts`` (the ``start`` and ``end`` word offsets of each removed passage in
    the original text) and ``removed_words``. Existing columns with those names are overwritten; other columns
    pass through. Null, empty and duplicate-free texts are unchanged, long texts are not truncated, and empty
    input gives empty output. ``seed_words`` and ``block_rows`` affect performance only.
    """
    configure_workers(docs.sparkSession)
    if not 0 < seed_words < min_words:
        raise ValueError(
            "A seed must have at least one word, and fewer than a passage."
        )

    @arrow_udf("text binary, cuts array<struct<start: long, end: long>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(text.as_py(), doc_spans.values)
                if doc_spans.is_valid
                else {"cuts": []}
            )
            for text, doc_spans in zip(texts, spans)
        ]
        return pa.array(results, pa.struct({"text": pa.binary(), "cuts": spans.type}))

    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    spans = _find_duplicate_spans(
        keyed_docs, SparseSuffixArray(min_words, seed_words), block_rows
    )
    docs_with_spans = keyed_docs.join(spans, DOCUMENT_KEY_COLUMNS, "left")
    result = remove_spans_udf(when(col("spans").isNotNull(), utf8("row.text")), "spans")
    removed_words = aggregate(
        "result.cuts",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    row = (
        col("row")
        .withField("text", coalesce(col("result.text").cast("string"), "row.text"))
        .withField("cuts", col("result.cuts"))
        .withField("removed_words", removed_words)
    )
    return flatten_struct(docs_with_spans.select("row", result.alias("result")), row)
