"""Tests that sequence packing preserves all tokens, leaves no gaps and groups related documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridemeter.llm.batches import lengths_to_offsets
from ridemeter.llm.jobs import packed_sequences, read_table
from ridemeter.llm.packing import (
    SEQUENCES_PER_SHARD,
    TERM_BITS,
    Bm25,
    Lexicon,
    ShardIndex,
    compute_packing_order,
    pack_by_retrieval,
)
from tests.llm.made_up import documents, edge_case_rows, generate_text, words


def sequence_lengths(segments):
    """Return the length of each sequence, asserting that its segments are contiguous and non-empty."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return lengths


def build_test_index(docs, idf):
    """Build a shard index that treats each token ID as a separate word."""
    hashes = np.arange(len(idf), dtype=np.uint32) << (32 - TERM_BITS)
    lexicon = Lexicon(np.ones(len(idf), bool), hashes, np.dtype("u2"))
    return ShardIndex(
        np.concatenate(docs),
        lengths_to_offsets(list(map(len, docs))),
        lexicon,
        Bm25(idf, 3.0),
    )


def test_index_computes_bm25_scores():
    docs = [[0, 1, 1, 2], [1, 3], [2, 2, 2, 4, 4, 1], [5]]
    idf = np.array([3.0, 0.5, 1.0, 3.0, 3.0, 3.0])
    index = build_test_index(docs, idf)

    def bm25_weight(term, doc):
        return (
            idf[term]
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 3))
        )

    assert index.scores(0) == pytest.approx(
        [sum(bm25_weight(term, doc) for term in (0, 1, 2)) for doc in docs]
    )


def test_scores_include_rare_and_common_terms_of_long_seed_document():
    rng = random.Random(0)
    idf = np.linspace(0.1, 3, 2000)
    docs = [
        rng.choices(range(20), k=10) + rng.choices(range(2000), k=90)
        for _ in range(100)
    ]

    def bm25_weight(term, doc):
        return (
            idf[term]
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 3))
        )

    expected = [sum(bm25_weight(term, doc) for term in set(docs[0])) for doc in docs]
    assert build_test_index(docs, idf).scores(0) == pytest.approx(expected)


def test_many_low_weight_terms_outrank_few_high_weight_terms(spark):
    high_weight = words("heavy", 60)
    low_weight = words("light", 100)
    texts = [
        high_weight * 3 + low_weight,
        *(high_weight[i : i + 3] for i in range(0, 60, 3)),
        low_weight,
    ]
    docs_df = documents(spark, enumerate(" " + " ".join(text) for text in texts))
    segments = pack_by_retrieval(docs_df, window=8192).orderBy("offset").collect()
    assert [segment.doc_id for segment in segments[:2]] == [0, len(texts) - 1]


@pytest.mark.parametrize("longest, window", [(1, 300), (3, 64), (40, 16), (16, 16)])
def test_packing_order_matches_greedy_reference(longest, window):
    rng = random.Random(longest)
    docs = [rng.choices(range(30), k=rng.randint(1, longest)) for _ in range(700)]
    index = build_test_index(docs, np.linspace(0.1, 3, 30))
    order = []
    remaining = list(range(len(docs)))
    scores = [0] * len(docs)
    offset = 0
    while remaining:
        order.append(best := max(remaining, key=scores.__getitem__))
        remaining.remove(best)
        if offset == 0 or offset + len(docs[best]) > window:
            scores = index.scores(best)
        offset = (offset + len(docs[best])) % window
    assert compute_packing_order(index, window).tolist() == order


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, library_tokenizer):
    rows = [
        *edge_case_rows(),
        *[(n, generate_text(n, n)) for n in range(60)],
        (60, "a<|endoftext|>b"),
    ]
    docs_df = documents(spark, rows, ["ids", "shard", "route", "offset"])
    segments = pack_by_retrieval(docs_df, window=128, shard_tokens=3000).collect()
    packed = Counter(
        (segment.doc_id, segment.doc_tokens, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    encoded = [
        (doc_id, [*library_tokenizer.encode(text or "").ids, 1])
        for doc_id, text in rows
    ]
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = sequence_lengths(segments)
    padded_shards = [
        seq_id // SEQUENCES_PER_SHARD
        for seq_id, length in lengths.items()
        if length < 128
    ]
    assert max(lengths.values()) == 128 and len(padded_shards) == len(
        set(padded_shards)
    )
    assert pack_by_retrieval(docs_df.limit(0)).collect() == []


def test_same_topic_documents_share_windows(spark):
    rng = random.Random(0)
    topics = [words(f"topic {i}", 40) for i in range(8)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 8] + words("common", 30), k=40)))
        for n in range(400)
    ]
    topics_by_sequence = defaultdict(set)
    for segment in pack_by_retrieval(documents(spark, rows), window=512).collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 8)
    # A window mixes topics only when one topic's documents are exhausted.
    assert (
        len(topics_by_sequence) > 80
        and sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 7
    )


def shard_colocation_rate(spark, texts, num_groups, shard_tokens):
    """Return the fraction of texts in their group's most common shard, grouping by index modulo ``num_groups``."""
    segments_df = pack_by_retrieval(
        documents(spark, enumerate(texts)), shard_tokens=shard_tokens
    )
    shard_counts = defaultdict(Counter)
    for segment in segments_df.filter("start = 0").collect():
        shard_counts[segment.doc_id % num_groups][
            segment.sequence_id // SEQUENCES_PER_SHARD
        ] += 1
    assert len(set().union(*shard_counts.values())) >= 8
    return sum(max(counts.values()) for counts in shard_counts.values()) / len(texts)


def test_documents_repeating_same_rare_words_share_a_shard(spark):
    rng = random.Random(0)
    common_words = words("common", 100)
    texts = [
        " ".join(rng.sample(common_words, 50) + words(f"topic {n % 60}", 3) * 3)
        for n in range(600)
    ]
    assert shard_colocation_rate(spark, texts, 60, 10_000) > 0.8


def test_skewed_routing_key_is_split_by_content(spark):
    skewed_texts = [
        f"the{' taxi' * 150} {generate_text(n % 40, 1)}" for n in range(400)
    ]
    other_texts = [f"the {generate_text(n % 40, 1)}" for n in range(40)]
    assert shard_colocation_rate(spark, skewed_texts + other_texts, 40, 7000) > 0.7


def test_duplicates_are_distributed_across_shards(spark):
    rows = [
        (doc_id, generate_text("same", 30)) for doc_id in [*range(300), *[None] * 300]
    ]
    segments_df = pack_by_retrieval(documents(spark, rows), shard_tokens=5000)
    shard_sizes_df = segments_df.groupBy(
        (segments_df.sequence_id / SEQUENCES_PER_SHARD).cast("long")
    ).sum("length")
    assert max(size for _, size in shard_sizes_df.collect()) < 2 * 5000


def test_job_packs_all_sample_documents(spark, sample_dir, library_tokenizer):
    tokens_by_doc = {
        doc.doc_id: [*library_tokenizer.encode(doc.text).ids, 1]
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    segments = packed_sequences(spark, sample_dir).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    for segment in segments:
        token_ids = np.array(tokens_by_doc[segment.doc_id], "<u4")
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[segment.start :][: segment.length]),
        )
    lengths = sequence_lengths(segments)
    assert (sum(lengths.values()), len(lengths)) == (
        total_tokens,
        math.ceil(total_tokens / 2048),
    )
