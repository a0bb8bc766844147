"""Identify cue words that distinguish toxic from clean texts using only document-level labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from ridemeter.llm.batches import splitmix64
from ridemeter.llm.sentences import Sentences

NGRAM_LENGTHS = (4, 5, 6)
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a cue's character n-gram.
MIN_CUE_ENRICHMENT = 12.0
MIN_CUE_EVIDENCE = 9.0


def flag_original_texts(sentences: Sentences) -> np.ndarray:
    """Flag texts that do not consist mostly of previously seen sentences, so duplicates count only once."""
    hashes = np.add.reduceat(
        splitmix64(sentences.words), sentences.sentence_offsets[:-1]
    )
    signed_lengths = -np.diff(sentences.sentence_offsets)
    signed_lengths[np.unique(hashes, return_index=True)[1]] *= -1
    return (
        np.bincount(sentences.texts(), signed_lengths, len(sentences.text_offsets) - 1)
        >= 0
    )


def count_document_frequencies(
    sentences: Sentences, text_mask: np.ndarray, n_words: int
) -> np.ndarray:
    """Return each word's document frequency among the texts selected by ``text_mask``."""
    text_ids = np.repeat(sentences.texts(), np.diff(sentences.sentence_offsets))
    text_word_keys = np.sort(
        (text_ids * n_words + sentences.words)[text_mask[text_ids]]
    )
    return np.bincount(
        text_word_keys[np.diff(text_word_keys, prepend=-1) > 0] % n_words,
        minlength=n_words,
    )


def _iter_char_ngrams(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield parallel arrays of word ids and n-gram ids, one entry per occurrence."""
    code_points = np.frombuffer(
        "".join(f"\t{word}\n" for word in words).encode("utf-32-le"), "<u4"
    )
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), [len(word) + 2 for word in words]
    )
    hashes = code_points
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = splitmix64(hashes[:-1]) + code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[: len(hashes)][within_word], pa.array(
                hashes[within_word]
            ).dictionary_encode().indices.to_numpy()


def flag_cue_words(
    words: Sequence[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Flag words that contain an n-gram associated with toxic texts and are themselves rare in clean texts."""
    prior_odds = (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    evidence = np.zeros(len(words))
    for word_ids, ngram_ids in _iter_char_ngrams(words):
        toxic, clean = (
            np.bincount(ngram_ids, counts[word_ids])
            for counts in (toxic_counts, clean_counts)
        )
        expected_clean = (toxic + clean + 1e-9) / (1 + prior_odds)
        llr = toxic * np.log(np.maximum(toxic, 1) / (prior_odds * expected_clean))
        llr += clean * np.log(np.maximum(clean, 1) / expected_clean)
        np.maximum.at(
            evidence,
            word_ids,
            (llr * (toxic >= MIN_CUE_ENRICHMENT * prior_odds * clean))[ngram_ids],
        )
    # Small labelled samples cannot reach MIN_CUE_EVIDENCE, so lower the threshold to keep their strongest cues.
    has_evidence = evidence > min(MIN_CUE_EVIDENCE, evidence.max(initial=0) / 2)
    return has_evidence & (
        toxic_counts > MIN_CUE_ENRICHMENT / 3 * prior_odds * clean_counts
    )
