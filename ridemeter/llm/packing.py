"""Retrieval-based packing of lexically similar documents into training sequences.

Documents are tokenized once and partitioned into bounded-size shards, co-locating those with the same
TF-IDF-weighted MinHash of their words. Each shard builds a BM25 inverted index using corpus-wide statistics.
Each context window starts with a seed document and is filled with the shard's remaining documents, ranked by
their score against the seed. The document that overflows is split and seeds the next window, so only the last
sequence of a shard needs padding.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ridemeter.llm.batches import (
    build_binary_array,
    expand_ranges,
    flatten_binary_array,
    to_numpy_columns,
    lengths_to_offsets,
    iter_row_slices,
    run_offsets,
    splitmix64,
)
from ridemeter.llm.bpe import TOKEN_ID_DTYPE, Vocabulary, encode_texts
from ridemeter.llm.columns import valid_utf8
from ridemeter.llm.workers import configure_workers
from ridemeter.session import new_work_dir

# Words are hashed to terms and MinHashes to routes (buckets). These sizes bound all collected or broadcast data.
TERM_BITS = 18
NUM_TERMS = 1 << TERM_BITS
NUM_ROUTES = 1 << 16
NUM_BRANCHES = 1 << 6
# sequence_id = shard id * SEQUENCES_PER_SHARD + sequence index within the shard.
SEQUENCES_PER_SHARD = 1 << 32
# Number of neighbours initially ranked per seed, and the factor k grows by until the window is full.
INITIAL_TOP_K = 16
# Terms in more than this fraction of a shard's documents get a dense weight row, which is faster to sum.
COMMON_TERM_FRACTION = 1 / 8

ENCODED_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "repeat", "tokens"], pa.int64())
    | {"ids": pa.binary(), "term": pa.list_(pa.int64()), "docs": pa.list_(pa.int64())}
)
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Lexicon:
    """Derives word-level terms from token ids, so the original text does not need to be stored."""

    opens_word: np.ndarray
    token_hashes: np.ndarray
    # The smallest dtype that fits every token id, used for storage and shuffles.
    id_type: np.dtype

    @classmethod
    def of(cls, vocabulary: Vocabulary, separator_id: int) -> Lexicon:
        token_bytes = vocabulary.spellings.to_pylist()
        token_bytes += [b""] * (separator_id + 1 - len(token_bytes))
        is_word_start = np.array(
            [not token[:1].isalnum() and token[:1].isascii() for token in token_bytes]
        )
        is_word_start[separator_id] = True
        hashes = splitmix64(np.arange(len(token_bytes))).astype(np.uint32)
        return cls(
            is_word_start,
            hashes,
            np.min_scalar_type(len(token_bytes)).newbyteorder("<"),
        )

    def term_counts(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of document index, term and term frequency, sorted by document and term."""
        is_word_start = self.opens_word.take(ids)
        is_word_start[offsets[:-1]] = True
        word_starts = np.flatnonzero(is_word_start)
        terms = np.add.reduceat(
            self.token_hashes.take(ids), word_starts, dtype=np.uint32
        ) >> (32 - TERM_BITS)
        doc_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(word_starts.searchsorted(offsets))
        )
        keys = np.sort(doc_indices << TERM_BITS | terms)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return keys >> TERM_BITS, keys & (NUM_TERMS - 1), np.diff(runs)


@dataclass(frozen=True)
class Bm25:
    """BM25 weighting with corpus-wide statistics. Lengths are in tokens."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weights(
        self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b / self.mean_length * lengths)
        return self.idf[terms] * (self.k1 + 1) * counts / (counts + length_norm)


@dataclass(frozen=True)
class TermRouter:
    """Samples two terms per document by weighted MinHash, to co-locate documents that repeat the same rare words.

    A term's sampling probability grows with its squared TF-IDF weight, its contribution to cosine similarity.
    """

    lexicon: Lexicon
    # Sampling priority per term: an exponentially distributed hash divided by squared IDF. Lowest is sampled first.
    lots: np.ndarray

    @classmethod
    def of(cls, lexicon: Lexicon, idf: np.ndarray, doc_freqs: np.ndarray) -> TermRouter:
        # Exclude terms that occur in only one document, since they cannot match a neighbour.
        shared_terms = np.flatnonzero(doc_freqs > 1)
        priorities = np.full(NUM_TERMS, np.inf, np.float32)
        priorities[shared_terms] = (
            -np.log(((splitmix64(shared_terms) >> 32) + 0.5) / 2**32)
            / idf[shared_terms] ** 2
        )
        return cls(lexicon, priorities)

    def branches(self, packed_ids: pa.Array) -> np.ndarray:
        """Return one key per document, combining its first term's route and second term's branch (sub-bucket)."""
        data, byte_offsets = flatten_binary_array(packed_ids)
        id_type = self.lexicon.id_type
        doc_indices, terms, counts = self.lexicon.term_counts(
            data.view(id_type), byte_offsets // id_type.itemsize
        )
        # Positive floats sort like their bit patterns, so the minimum packed key also identifies its term.
        priorities = self.lots[terms] / counts.astype(np.float32) ** 2
        keys = priorities.view(np.int32).astype(np.int64) << TERM_BITS | terms
        starts = run_offsets(doc_indices)[:-1]
        min_keys = np.minimum.reduceat(keys, starts)
        keys[keys == min_keys[doc_indices]] = np.iinfo(np.int64).max
        return (
            min_keys % NUM_ROUTES * NUM_BRANCHES
            + np.minimum.reduceat(keys, starts) % NUM_BRANCHES
        )


class ShardIndex:
    """The inverted index of one shard."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, bm25: Bm25
    ) -> None:
        self.lengths = np.diff(offsets)
        doc_indices, self.terms, counts = lexicon.term_counts(ids, offsets)
        self.doc_offsets = run_offsets(doc_indices)
        weights = bm25.weights(self.terms, counts, self.lengths[doc_indices])
        term_order = (
            np.sort(self.terms << 32 | np.arange(len(doc_indices))) & 0xFFFFFFFF
        )
        self.posting_docs = doc_indices[term_order]
        self.posting_weights = weights[term_order]
        self.posting_counts = np.bincount(self.terms, minlength=NUM_TERMS)
        self.posting_starts = lengths_to_offsets(self.posting_counts)
        common_terms = np.flatnonzero(
            self.posting_counts > COMMON_TERM_FRACTION * len(self.lengths)
        )
        self.common_rows = np.full(NUM_TERMS, -1, np.int32)
        self.common_rows[common_terms] = np.arange(len(common_terms))
        rows = self.common_rows[self.terms]
        common_entries = np.flatnonzero(rows >= 0)
        self.common_weights = np.zeros((len(common_terms), len(self.lengths)))
        self.common_weights[rows[common_entries], doc_indices[common_entries]] = (
            weights[common_entries]
        )

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of the seed document as the query."""
        query = self.terms[self.doc_offsets[seed_idx] : self.doc_offsets[seed_idx + 1]]
        rows = self.common_rows[query]
        rare_terms = query[rows < 0]
        postings = expand_ranges(
            self.posting_starts[rare_terms], self.posting_counts[rare_terms]
        )
        rare_scores = np.bincount(
            self.posting_docs[postings],
            self.posting_weights[postings],
            len(self.lengths),
        )
        return rare_scores + self.common_weights[rows[rows >= 0]].sum(axis=0)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first, breaking ties by lowest index."""
    cutoff = np.sort(scores)[-k:][0]
    above = np.flatnonzero(scores > cutoff)
    tied = np.flatnonzero(scores == cutoff)
    return np.concatenate(
        [above[np.argsort(-scores[above], kind="stable")], tied[: k - len(above)]]
    )


def _take_until_overflow(
    scores: np.ndarray, lengths: np.ndarray, token_budget: int
) -> np.ndarray:
    """Return document indices by descending score, up to and including the first to overflow ``token_budget``."""
    k = INITIAL_TOP_K
    while True:
        top_indices = _top_k_indices(scores, k)
        n_fitting = np.cumsum(lengths[top_indices]).searchsorted(token_budget, "right")
        if n_fitting < k:
            return top_indices[: n_fitting + 1]
        k *= INITIAL_TOP_K


def compute_packing_order(index: ShardIndex, window: int) -> np.ndarray:
    """Return a shard's document indices in packing order, breaking ties by lowest index.

    The shard is scored once per window, regardless of how many short documents are needed to fill it.
    """
    order = [np.array([0])]
    remaining = np.arange(1, len(index.lengths))
    n_packed_tokens = index.lengths[0]
    while len(remaining):
        seed_idx = order[-1][-1]
        token_budget = -n_packed_tokens % window
        selected = _take_until_overflow(
            index.scores(seed_idx)[remaining], index.lengths[remaining], token_budget
        )
        order.append(remaining[selected])
        n_packed_tokens += index.lengths[order[-1]].sum()
        remaining = np.delete(remaining, selected)
    return np.concatenate(order)


def _split_at_boundaries(
    docs: pa.Table, id_type: np.dtype, window: int, first_sequence_id: int
) -> pa.Table:
    """Concatenate the ordered documents and split them into chunks at every document or window boundary."""
    data, byte_offsets = flatten_binary_array(docs["ids"].combine_chunks())
    offsets = byte_offsets // id_type.itemsize
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], window))
    starts = boundaries[:-1]
    doc_indices = offsets.searchsorted(starts, "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "ids": build_binary_array(
                data.view(id_type).astype(TOKEN_ID_DTYPE), boundaries
            ),
        }
    )


def _encode_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    lexicon: Lexicon,
    separator_id: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a row of token ids per document, then a final row with the partition's document frequencies."""
    doc_freqs = np.zeros(NUM_TERMS, np.int64)
    occurrence_counters = defaultdict(count)
    pending_doc_ids = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for packed_ids in encode_texts(vocabulary, iter_texts()):
        doc_ids = [pending_doc_ids.popleft() for _ in range(len(packed_ids))]
        data, byte_offsets = flatten_binary_array(packed_ids)
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(
            data.view(TOKEN_ID_DTYPE).astype(lexicon.id_type), offsets[1:], separator_id
        )
        offsets += np.arange(len(offsets))
        _, terms, _ = lexicon.term_counts(ids, offsets)
        np.add.at(doc_freqs, terms, 1)
        yield _build_encoded_batch(
            len(packed_ids),
            doc_id=doc_ids,
            repeat=[next(occurrence_counters[doc_id]) for doc_id in doc_ids],
            tokens=np.diff(offsets),
            ids=build_binary_array(ids, offsets),
        )
    seen_terms = np.flatnonzero(doc_freqs)
    yield _build_encoded_batch(1, term=[seen_terms], docs=[doc_freqs[seen_terms]])


def _build_encoded_batch(n_rows: int, **columns: object) -> pa.RecordBatch:
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in ENCODED_SCHEMA
    ]
    return pa.record_batch(arrays, ENCODED_SCHEMA)


def _encode_and_store(
    docs_df: DataFrame, vocabulary: Vocabulary, lexicon: Lexicon, separator_id: int
) -> DataFrame:
    """Tokenize to Parquet in the shared work directory, so statistics can be read without scanning token ids."""
    spark = docs_df.sparkSession
    vocab_broadcast = spark.sparkContext.broadcast((vocabulary, lexicon))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_partition(batches, *vocab_broadcast.value, separator_id)

    work_dir = new_work_dir(spark, "token-ids")
    schema = from_arrow_schema(ENCODED_SCHEMA)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), valid_utf8("text").alias("text")
    )
    texts_df.mapInArrow(encode_batches, schema).write.parquet(work_dir)
    return spark.read.schema(schema).parquet(work_dir)


def _document_frequencies(encoded_df: DataFrame) -> np.ndarray:
    partial_counts_df = encoded_df.select(inline(arrays_zip("term", "docs")))
    totals_df = partial_counts_df.groupBy("term").agg(F.sum("docs").alias("n"))
    terms, counts = to_numpy_columns(totals_df.toArrow(), "term", "n")
    doc_freqs = np.zeros(NUM_TERMS, np.int64)
    doc_freqs[terms] = counts
    return doc_freqs


def _fit_bm25(encoded_df: DataFrame, doc_freqs: np.ndarray) -> Bm25:
    n_docs, n_tokens = encoded_df.agg(F.count("tokens"), F.sum("tokens")).first()
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return Bm25(idf, (n_tokens or 0) / max(n_docs, 1))


def _assign_shards(
    encoded_df: DataFrame, router: TermRouter, shard_tokens: int
) -> DataFrame:
    """Range-partition documents by route and branch into shards with roughly equal token counts.

    Skewed routes are therefore split by content. A hashed salt positions each document within its branch, which
    spreads even large duplicate groups across shards. Branches are computed twice to avoid copying all token ids.
    """
    sc = encoded_df.sparkSession.sparkContext
    docs_df = encoded_df.dropna(subset="tokens")
    router_broadcast = sc.broadcast(router)

    def compute_branches(ids: pa.Array) -> pa.Array:
        chunks = [
            router_broadcast.value.branches(ids[rows]) for rows in iter_row_slices(ids)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    routed_df = docs_df.select(
        arrow_udf(compute_branches, "long")("ids").alias("branch"), "tokens"
    )
    totals_df = routed_df.groupBy("branch").agg(F.sum("tokens").alias("tokens"))
    branches, sizes = to_numpy_columns(
        totals_df.toArrow().sort_by("branch"), "branch", "tokens"
    )
    total_tokens = max(int(sizes.sum()), 1)
    shard_length = math.ceil(total_tokens / math.ceil(total_tokens / shard_tokens))
    layout_broadcast = sc.broadcast((branches, lengths_to_offsets(sizes)))

    @arrow_udf("long")
    def assign_shard_udf(ids: pa.Array, salts: pa.Array) -> pa.Array:
        branch_keys, offsets = layout_broadcast.value
        idx = branch_keys.searchsorted(compute_branches(ids).to_numpy())
        return pa.array(
            (offsets[idx] + salts.to_numpy() % (offsets[idx + 1] - offsets[idx]))
            // shard_length
        )

    shard_id = assign_shard_udf("ids", xxhash64("doc_id", "repeat", "tokens"))
    return docs_df.select(shard_id.alias("shard"), "doc_id", "ids")


def pack_by_retrieval(
    docs_df: DataFrame,
    tokenizer: str | None = None,
    window: int = 2048,
    separator_id: int = 1,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize each document's ``text``, append ``separator_id`` and pack the tokens into sequences.

    Returns one row per document chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``offset`` in sequence ``sequence_id``, and its packed token ``ids``.
    Every token belongs to exactly one chunk. Sequence ids are unique but not consecutive. Neighbours are
    retrieved within a shard of about ``shard_tokens`` tokens, using all terms of the seed document as the query.

    Null or empty text produces only the separator, and long text spans multiple sequences. Score ties are broken
    by lowest ``doc_id``. Every row is packed, including duplicates and rows with a null ``doc_id``. Empty input
    produces no chunks, and other columns are ignored.
    """
    configure_workers(docs_df.sparkSession)
    vocabulary = Vocabulary.load(tokenizer)
    lexicon = Lexicon.of(vocabulary, separator_id)
    encoded_df = _encode_and_store(docs_df, vocabulary, lexicon, separator_id)
    doc_freqs = _document_frequencies(encoded_df)
    bm25 = _fit_bm25(encoded_df, doc_freqs)
    scoring_broadcast = docs_df.sparkSession.sparkContext.broadcast((lexicon, bm25))
    id_type = lexicon.id_type

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        data, byte_offsets = flatten_binary_array(shard["ids"].combine_chunks())
        index = ShardIndex(
            data.view(id_type),
            byte_offsets // id_type.itemsize,
            *scoring_broadcast.value,
        )
        ordered_docs = shard.take(compute_packing_order(index, window))
        return _split_at_boundaries(
            ordered_docs,
            id_type,
            window,
            shard["shard"][0].as_py() * SEQUENCES_PER_SHARD,
        )

    shards = _assign_shards(
        encoded_df, TermRouter.of(lexicon, bm25.idf, doc_freqs), shard_tokens
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, PIECES_SCHEMA)
