"""Tests that the string kernel matches its definition and the toxicity model generalizes to unseen text.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ridemeter.llm import toxicity
from ridemeter.llm.jobs import read_table, toxicity_scores
from ridemeter.llm.sentences import Sentences, SentenceSplitter
from ridemeter.llm.string_kernel import (
    CHARS_PER_SKIP,
    DECAY,
    MAX_SKIPS,
    FULL_MATCH_WEIGHT,
    LandmarkKernel,
)
from ridemeter.llm.toxicity import (
    TrainingConfig,
    fit_sample,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.made_up import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    words,
)
from tests.made_up import table

INSULTS = ["blockhead", "nincompoop", "dunderhead", "halfwit"]
LABELS = "doc_id long, toxic int"


def encode_texts(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def model():
    """Return a model trained on individual labeled sentences."""
    labels = np.arange(600) % 3 == 0
    insults = random.Random(0).choices(INSULTS, k=len(labels))
    return fit_sample(
        encode_texts(
            f"{generate_text(n, 5)} {insults[n] * bool(is_toxic)} {generate_text(-n, 4)}."
            for n, is_toxic in enumerate(labels)
        ),
        labels,
    )


def passage(seed, num_words, insults=0):
    """Generate ``num_words`` words in ten-word sentences, including ``insults`` evenly spaced insults."""
    tokens = words(seed, num_words)
    for i in range(insults):
        tokens[i * num_words // insults] = INSULTS[i % len(INSULTS)]
    return "".join(
        " ".join(tokens[start : start + 10]) + ". " for start in range(0, num_words, 10)
    )


@pytest.fixture(scope="module")
def document_model():
    """Return a model trained on labeled documents, where a few clean ones contain an isolated insult."""
    labels = np.arange(400) % 4 == 0
    sizes = random.Random(0).choices(range(100, 900), k=len(labels))
    texts = (
        passage(n, size, size // 50 if labels[n] else int(n % 25 == 1))
        for n, size in enumerate(sizes)
    )
    return fit_sample(encode_texts(texts), labels)


def reference_kernel(left, right, landmarks):
    def subsequence_weights(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (skips := positions[2] - positions[0] - 2) <= MAX_SKIPS:
                weights["".join(f"^{word}$"[position] for position in positions)] += (
                    DECAY**skips
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def landmark_match_weight(word, landmark):
        skips = len(word) - len(landmark)
        is_match = skips <= len(landmark) // CHARS_PER_SKIP and re.fullmatch(
            ".*".join(landmark), word
        )
        return FULL_MATCH_WEIGHT * DECAY**skips if is_match else 0

    cosine = sum(
        weight * subsequence_weights(right).get(key, 0)
        for key, weight in subsequence_weights(left).items()
    )
    return cosine**2 + sum(
        landmark_match_weight(left, landmark) * landmark_match_weight(right, landmark)
        for landmark in landmarks
    )


def test_gapped_subsequence_kernel_and_nystrom_features_match_reference():
    landmarks = [*INSULTS, "halfawit", "aaaa", "é"]
    other_words = [
        "halffwit",
        "hxalfawit",
        "hxaxlxfwit",
        "halfwits",
        "head",
        "aaaaa",
        "aaaaaaa",
        "",
        "é",
        "xyz",
    ]
    kernel = LandmarkKernel(landmarks)
    (kernel_matrix,) = kernel.blocks(landmarks + other_words)
    assert kernel_matrix == pytest.approx(
        np.array(
            [
                [reference_kernel(a, b, landmarks) for b in landmarks]
                for a in landmarks + other_words
            ]
        )
    )
    features = kernel_matrix @ kernel.nystrom_map()
    assert features @ features[: len(landmarks)].T == pytest.approx(kernel_matrix)


def test_splitter_normalizes_sentences_without_dropping_content():
    splitter = SentenceSplitter(
        encode_texts(["Ça va? Y.e.s,\nw o r d", "", "x " + "ab" * 15, "no " * 30])
    )
    sentences = Sentences.concatenate(splitter.parts)
    decoded = [
        [splitter.vocabulary[word_id] for word_id in word_ids]
        for word_ids in np.split(sentences.words, sentences.sentence_offsets[1:-1])
    ]
    assert decoded == [
        ["ça", "va"],
        ["yes"],
        ["word", *"ord"],
        ["x", "ab" * 12, "ab" * 9],
        ["no"] * 24,
        ["no"] * 6,
    ]
    assert sentences.texts().tolist() == [0, 0, 0, 2, 3, 3]


def test_splitter_normalizes_leetspeak_and_repeated_characters():
    splitter = SentenceSplitter(encode_texts(["N0ooo! ooh 1000 l33t ééé -"]))
    assert splitter.vocabulary == ["noo", "ooh", "1000", "leet", "ééé", ""]


@pytest.mark.parametrize(
    "insult",
    [
        *(
            "halfwit",
            "BLOCKHEAD!",
            "h.a.l.f.w.i.t",
            "h a l f w i t",
            "blockxhead",
            "ninncompoop",
        ),
        *("dunderhed", "bl0ckh34d", "haaaaaalfwit", "nixncompoqop", "dunderheads"),
    ],
)
def test_detects_obfuscated_insults(model, insult):
    toxic_score, clean_score = model.scores(
        encode_texts([f"{generate_text('new', 6)} {insult}", generate_text("new", 7)])
    )
    assert toxic_score >= 0.7 and clean_score < 0.1


def test_detects_short_insults_with_inserted_character_but_not_similar_words():
    short_insults = ["twerp", "dolt", "ninny"]
    labels = np.arange(600) % 4 == 0
    texts = (
        f"{generate_text(n, 5)} {short_insults[n % 3] * bool(is_toxic)} {generate_text(-n, 4)}."
        for n, is_toxic in enumerate(labels)
    )
    fitted_model = fit_sample(encode_texts(texts), labels)
    variants = [
        word[:i] + char + word[i:]
        for word in short_insults
        for i in range(1, len(word))
        for char in "xe2"
    ]
    assert fitted_model.scores(encode_texts(variants)).min() >= 0.7
    assert (
        fitted_model.scores(
            encode_texts(["tweak", "bolt", "doll", "nanny", "skinny"])
        ).max()
        < 0.7
    )


@pytest.mark.parametrize("before", [0, 9_930, 20_000], ids=["start", "middle", "end"])
@pytest.mark.parametrize("length", [10, 50, 250])
def test_detects_toxic_passage_anywhere_in_long_clean_text(
    document_model, before, length
):
    toxic_passage = passage("toxic", length, insults=5)
    full_text = (
        passage("before", before) + toxic_passage + passage("after", 20_000 - before)
    )
    assert document_model.scores(encode_texts([toxic_passage, full_text])).min() >= 0.7


def test_long_clean_texts_and_isolated_insults_score_below_threshold(document_model):
    texts = [
        passage("clean", 20_000),
        passage("clean", 70_000),
        passage("stray", 70_000, insults=20),
    ]
    assert document_model.scores(encode_texts(texts)).max() < 0.7


def test_windows_do_not_cross_document_boundaries(document_model):
    texts = [
        passage(1, 300) + "halfwit",
        passage(2, 20, insults=5),
        "",
        passage(3, 300, insults=1),
    ]
    individual_scores = [
        document_model.scores(encode_texts([text]))[0] for text in texts
    ]
    assert document_model.scores(encode_texts(texts)) == pytest.approx(
        individual_scores
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [*edge_case_rows(), (1, generate_text("long", 70_000) + " halfwit." * 700)]
    docs_df = documents(spark, rows, ["score"])
    scored_df = score_toxicity(docs_df, model).selectExpr(
        "doc_id", "score >= 0.7", "score > 0"
    )
    assert to_sorted_tuples(scored_df.collect()) == to_sorted_tuples(
        (doc_id, doc_id == 1, True) for doc_id, _ in rows
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(905, 0)],
        [(900, 1), (901, 0)],
        [(905, 1), (905, 0), (None, 1), (903, None)],
    ],
)
def test_insufficient_or_invalid_labels_yield_scores_below_threshold(spark, labels):
    docs_df = documents(spark, edge_case_rows(), ["toxic", "lot"])
    scores = fit_toxicity(docs_df, table(spark, LABELS, labels)).scores(
        encode_texts(["", generate_text(1, 40)])
    )
    assert ((0 < scores) & (scores < 0.7)).all()


def test_training_sample_respects_text_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_sample", lambda texts, labels, _: Counter(labels.tolist())
    )
    docs_df = documents(
        spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(200)] * 2
    )
    labels_df = table(spark, LABELS, [(n, n % 2) for n in range(200)])
    assert fit_toxicity(
        docs_df, labels_df, TrainingConfig(sample_texts=30, sample_bytes=750)
    ) == {True: 7, False: 30}


def test_recall_and_precision_on_held_out_sample_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, predictions_df.select("toxic", "predicted").collect())
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.88
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )
