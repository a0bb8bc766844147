"""The gap-weighted subsequence kernel between words and a fixed set of landmark words.

Similarity is based on shared character subsequences, contiguous or not. An occurrence's weight is multiplied
by ``DECAY`` for each skipped character, and the start and end markers of a word count as characters. The
kernel sums over two kinds of subsequences:

- Gapped trigrams, which match a word to its inflections, misspellings and substrings.
- Full landmarks, which distinguish an insult obfuscated with inserted characters (the original is still a
  subsequence) from a harmless word that differs from it by one letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from ridemeter.llm.batches import (
    find_matching_indices,
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)

DECAY = 0.8
# Occurrences that skip more characters than this have little weight and are pruned.
MAX_SKIPS = 2
# A full landmark match may skip one character per CHARS_PER_SKIP landmark characters. Its weight is relative
# to all of a word's trigrams combined; a larger one would underweight the trigrams, which match inflections.
CHARS_PER_SKIP = 3
FULL_MATCH_WEIGHT = 0.45
# Subsequences are keyed by a KEY_BITS-bit hash and looked up by its leading SLOT_BITS bits.
KEY_BITS = 44
SLOT_BITS = 18
WORDS_PER_BATCH = 512


class DelimitedWords:
    """The concatenated code points of words, with each word wrapped in start and end markers."""

    def __init__(self, words: Sequence[str]) -> None:
        self.chars = np.frombuffer(
            "".join([f"\t{word}\n" for word in words]).encode("utf-32-le"), "<u4"
        )
        self.lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths

    def frames(self) -> np.ndarray:
        """Pack the first and last character of each word into one integer key."""
        return (
            self.chars[self.starts + 1].astype(np.int64) << 32
            | self.chars[self.ends - 2]
        )


def find_full_matches(
    words: DelimitedWords, landmarks: DelimitedWords
) -> tuple[np.ndarray, ...]:
    """Find landmarks that occur as a subsequence spanning a word. Return word ids, landmark ids and weights."""
    order = np.argsort(landmarks.frames())
    word_ids, sorted_indices = find_matching_indices(
        landmarks.frames()[order], words.frames()
    )
    landmark_ids = order[sorted_indices]
    word_pos = words.starts[word_ids]
    landmark_pos = landmarks.starts[landmark_ids]
    skips = np.zeros(len(word_ids), np.int64)
    skip_limits = (landmarks.lengths[landmark_ids] - 2) // CHARS_PER_SKIP
    active = np.flatnonzero(words.lengths[word_ids] >= landmarks.lengths[landmark_ids])
    while len(active):
        matches = words.chars[word_pos[active]] == landmarks.chars[landmark_pos[active]]
        skips[active] += ~matches
        landmark_pos[active] += matches
        word_pos[active] += 1
        active = active[
            ((word_pos < words.ends[word_ids]) & (skips <= skip_limits))[active]
        ]
    is_full_match = landmark_pos == landmarks.ends[landmark_ids]
    return (
        word_ids[is_full_match],
        landmark_ids[is_full_match],
        FULL_MATCH_WEIGHT * DECAY ** skips[is_full_match],
    )


def compute_trigram_weights(
    words: DelimitedWords,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word id, hash key and weight of each gapped trigram, with weights L2-normalised per word."""
    first_hashes = splitmix64(np.pad(words.chars, (0, 2 + MAX_SKIPS)))
    second_hashes = splitmix64(first_hashes)
    third_hashes = splitmix64(second_hashes)
    n_chars = len(words.chars)
    id_prefixes = np.repeat(
        np.arange(len(words.lengths), dtype=np.uint64) << KEY_BITS, words.lengths
    )
    remaining_chars = np.repeat(words.ends, words.lengths) - np.arange(n_chars)

    occurrences = []
    for skips in range(MAX_SKIPS + 1):
        span = 2 + skips
        endpoint_hashes = first_hashes[:n_chars] + third_hashes[span : span + n_chars]
        for middle in range(1, span):
            keys = (endpoint_hashes + second_hashes[middle : middle + n_chars]) >> (
                64 - KEY_BITS
            )
            occurrences.append(
                ((id_prefixes | keys) << 2 | skips)[remaining_chars > span]
            )
    sorted_occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)
    starts = run_offsets(sorted_occurrences >> 2)[:-1]
    weights = np.add.reduceat((DECAY ** np.arange(4))[sorted_occurrences & 3], starts)
    distinct = sorted_occurrences[starts] >> 2
    word_ids = distinct >> KEY_BITS
    keys = distinct & ((1 << KEY_BITS) - 1)
    return (
        word_ids,
        keys,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


class LandmarkKernel:
    """Compares words with landmarks using an inverted index of the landmarks' subsequences.

    The normalised trigram kernel is squared. The result is still a valid kernel, and it downweights the many
    words that share only a syllable with a landmark.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        self.marked = DelimitedWords(landmarks)
        landmark_ids, keys, weights = compute_trigram_weights(self.marked)
        order = np.argsort(keys, kind="stable")
        self.numbers = landmark_ids[order]
        self.keys = keys[order]
        self.weights = weights[order]
        slots = keys >> (KEY_BITS - SLOT_BITS)
        self.slot_sizes = np.bincount(slots, minlength=1 << SLOT_BITS).astype(np.int32)
        self.slot_starts = lengths_to_offsets(self.slot_sizes).astype(np.int32)
        # held_by[i, j] is the weight of a full match of landmark i within landmark j.
        self.held_by = np.zeros((len(landmarks), len(landmarks)))
        containing_ids, matched_ids, weights = find_full_matches(
            self.marked, self.marked
        )
        self.held_by[matched_ids, containing_ids] = weights

    def _triple_cosines(self, words: DelimitedWords) -> np.ndarray:
        word_ids, keys, weights = compute_trigram_weights(words)
        slots = keys >> (KEY_BITS - SLOT_BITS)
        hits = np.flatnonzero(self.slot_sizes[slots])
        sizes = self.slot_sizes[slots[hits]]
        query_pos = np.repeat(hits, sizes)
        index_pos = expand_ranges(self.slot_starts[slots[hits]], sizes)
        products = (
            weights[query_pos]
            * self.weights[index_pos]
            * (keys[query_pos] == self.keys[index_pos])
        )
        n_rows = len(words.lengths)
        n_cols = len(self.landmarks)
        cosines = np.bincount(
            word_ids[query_pos] * n_cols + self.numbers[index_pos],
            products,
            n_rows * n_cols,
        )
        return cosines.reshape(n_rows, n_cols)

    def _rows(self, words: DelimitedWords) -> np.ndarray:
        kernel_rows = np.square(self._triple_cosines(words), dtype=np.float64)
        word_ids, landmark_ids, weights = find_full_matches(words, self.marked)
        np.add.at(kernel_rows, word_ids, weights[:, None] * self.held_by[landmark_ids])
        return kernel_rows

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of up to ``WORDS_PER_BATCH`` rows."""
        for start in range(0, max(len(words), 1), WORDS_PER_BATCH):
            yield self._rows(DelimitedWords(words[start : start + WORDS_PER_BATCH]))

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection from kernel rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.blocks(self.landmarks)))
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
