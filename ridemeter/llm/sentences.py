"""Split texts into sentences of normalised words, processing each distinct word only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridemeter.llm.batches import (
    build_binary_array,
    expand_ranges,
    flatten_binary_array,
    lengths_to_offsets,
    iter_row_slices,
)

# Longer sentences are split into several, and longer words into overlapping chunks. Nothing is truncated.
MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARS = 24
# Minimum number of consecutive single letters to treat as one spelled-out word.
MIN_SPELLED_LETTERS = 4
# Maps leetspeak digits to the letters they stand for.
LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch of texts, with words encoded as vocabulary ids."""

    words: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each sentence belongs to."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )

    def reduce(self, ufunc: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate ``word_values``, indexed by vocabulary id, over the words of each sentence."""
        return ufunc.reduceat(word_values[self.words], self.sentence_offsets[:-1])

    @classmethod
    def concatenate(cls, parts: list[Sentences]) -> Sentences:
        return cls(
            np.concatenate([part.words for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.sentence_offsets) for part in parts])
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(part.text_offsets) for part in parts])
            ),
        )


def _split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return whitespace-delimited tokens, including trailing whitespace, and each text's token offset."""
    data, offsets = flatten_binary_array(texts)
    is_token_start = np.zeros(len(data) + 1, bool)
    is_token_start[1:-1] = (data[:-1] <= ord(" ")) & (data[1:] > ord(" "))
    is_token_start[offsets] = True
    token_offsets = np.flatnonzero(is_token_start)
    return build_binary_array(data, token_offsets).view(
        pa.string()
    ), token_offsets.searchsorted(offsets)


def _collapse_repeated_chars(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Limit runs of the same ASCII character in each word to two, and return the new bytes and offsets."""
    is_repeat = np.append((data == np.roll(data, 1)) & (data < 0x80), False)
    is_repeat[offsets] = False
    drop_indices = np.flatnonzero(is_repeat & np.roll(is_repeat, 1))
    return np.delete(data, drop_indices), offsets - drop_indices.searchsorted(offsets)


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens, strip non-alphanumerics, decode leetspeak and collapse repeated characters.

    For example, "N0ooo!" becomes "noo". Purely numeric tokens keep their digits.
    """
    words = pc.replace_substring_regex(
        pc.utf8_lower(pc.ascii_rtrim(tokens, " \n.,")), r"[^\pL\pN]+", ""
    )
    data, offsets = flatten_binary_array(words)
    decoded = np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8)
    normalised = build_binary_array(*_collapse_repeated_chars(decoded, offsets)).view(
        pa.string()
    )
    return pc.if_else(pc.ascii_is_decimal(words), words, normalised)


class SentenceSplitter:
    """Splits one array of UTF-8 texts into ``parts``, whose sentences share one ``vocabulary``."""

    def __init__(self, texts: pa.Array) -> None:
        token_batches = [_split_tokens(texts[rows]) for rows in iter_row_slices(texts)]
        encoded = pa.chunked_array(
            [tokens for tokens, _ in token_batches], pa.string()
        ).dictionary_encode()
        tokens = (
            encoded.chunk(0).dictionary
            if encoded.num_chunks
            else pa.array([], pa.string())
        )
        words = _normalise_tokens(tokens).dictionary_encode()
        self.vocabulary: list[str] = words.dictionary.to_pylist()
        self._added: dict[str, int] = {}
        self._lengths = pc.utf8_length(words.dictionary).to_numpy()
        self._token_words = words.indices.to_numpy()
        self._token_ends = pc.match_substring_regex(tokens, r"\n|[.!?]\s*$").to_numpy(
            zero_copy_only=False
        )

        self.parts: list[Sentences] = []
        token_ids = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )
        while token_batches:
            _, offsets = token_batches.pop(0)
            self.parts.append(
                self._sentences(token_ids[: offsets[-1]].to_numpy(), offsets)
            )
            token_ids = token_ids[offsets[-1] :]
        pa.default_memory_pool().release_unused()

    def _add_words(self, words: list[str]) -> np.ndarray:
        for word in words:
            if word not in self._added:
                self._added[word] = len(self.vocabulary)
                self.vocabulary.append(word)
        return np.array([self._added[word] for word in words], np.int32)

    def _join_spelled(
        self, word_ids: np.ndarray, is_letter: np.ndarray, is_text_start: np.ndarray
    ) -> None:
        """Replace the first id in each run of single letters with the id of the word they spell, in place."""
        continues_run = np.pad(is_letter[1:] & is_letter[:-1] & ~is_text_start[1:], 1)
        starts, ends = (
            np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
        )
        is_spelled = ends - starts + 1 >= MIN_SPELLED_LETTERS
        runs = (
            word_ids[start : end + 1]
            for start, end in zip(starts[is_spelled], ends[is_spelled])
        )
        word_ids[starts[is_spelled]] = self._add_words(
            ["".join(self.vocabulary[i] for i in run) for run in runs]
        )

    def _cut_long(
        self, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split long words into overlapping chunks. Return the new ids and each original word's offset."""
        step = MAX_WORD_CHARS // 2
        chunk_counts = np.maximum((lengths - 1) // step, 1)
        long_indices = np.flatnonzero(chunk_counts > 1)
        word_offsets = lengths_to_offsets(chunk_counts)
        long_words = [self.vocabulary[word_id] for word_id in word_ids[long_indices]]
        chunks = [
            word[i : i + MAX_WORD_CHARS]
            for word in long_words
            for i in range(0, len(word) - step, step)
        ]
        word_ids = np.repeat(word_ids, chunk_counts)
        word_ids[
            expand_ranges(word_offsets[long_indices], chunk_counts[long_indices])
        ] = self._add_words(chunks)
        return word_ids, word_offsets

    def _sentences(self, token_ids: np.ndarray, text_offsets: np.ndarray) -> Sentences:
        word_ids = self._token_words[token_ids]
        lengths = self._lengths[word_ids]
        is_start = np.zeros(len(token_ids) + 1, bool)
        is_start[text_offsets] = True
        self._join_spelled(word_ids, lengths == 1, is_start[:-1])
        is_start[1:] |= self._token_ends[token_ids]
        boundaries = np.flatnonzero(is_start)
        if (lengths > MAX_WORD_CHARS).any():
            word_ids, word_offsets = self._cut_long(word_ids, lengths)
            boundaries = word_offsets[boundaries]
            text_offsets = word_offsets[text_offsets]
        chunk_counts = -(-np.diff(boundaries) // MAX_SENTENCE_WORDS)
        starts = np.repeat(
            boundaries[:-1], chunk_counts
        ) + MAX_SENTENCE_WORDS * expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        return Sentences(
            word_ids,
            np.append(starts, len(word_ids)),
            starts.searchsorted(text_offsets),
        )
