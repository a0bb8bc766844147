"""Pre-tokenization of UTF-8 text for byte-level BPE, which only merges within a pre-token.

A pre-token is a run of letters, numbers or other non-whitespace characters with an optional leading space, a
run of whitespace, or an English contraction. Boundary detection uses byte classes and is vectorized across texts.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ridemeter.llm.batches import (
    build_binary_array,
    expand_ranges,
    flatten_binary_array,
)

LETTER, NUMBER, OTHER, WHITE = range(4)
# Suffixes, after the apostrophe, of the contractions that form separate pre-tokens.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def _character_class(code_point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            kind
            for kind, example in examples.items()
            if len(split(example + chr(code_point))) == 1
        ),
        WHITE,
    )


@cache
def _ascii_classes() -> bytes:
    return bytes(map(_character_class, range(128))).ljust(256, b"\0")


def _byte_classes(raw: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    data = np.frombuffer(raw, np.uint8)
    classes = np.frombuffer(raw.translate(_ascii_classes()), np.uint8).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    char_classes = np.fromiter(map(_character_class, distinct.tolist()), np.uint8)
    classes[non_ascii] = char_classes[np.searchsorted(distinct, code_points)][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _mark_pretoken_starts(raw: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts and the end of the input. No pre-token or rule crosses ``boundaries``."""
    data = np.frombuffer(raw + b"\0\0", np.uint8)
    classes = _byte_classes(raw)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[boundaries] = True
    inner = slice(1, max(len(raw), 1))
    is_start = is_boundary.copy()
    is_start[inner] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace; a plain space joins the next pre-token.
    is_whitespace = classes == WHITE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[inner]
    is_prefix_space = is_last_whitespace & (data[: len(is_last_whitespace)] == ord(" "))
    is_start[inner] &= ~is_prefix_space
    is_start[: len(is_prefix_space)] |= is_prefix_space
    standalone_positions = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation_byte := data[standalone_positions] & 0xC0 == 0x80).any():
        standalone_positions -= is_continuation_byte
    is_start[standalone_positions] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if present_tokens := sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(raw, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and each text's offset into that array.

    Each occurrence of a string in ``special_tokens`` is a single pre-token.
    """
    data, offsets = flatten_binary_array(texts)
    raw = data.tobytes()
    special_starts, special_ends = _find_special_token_spans(
        raw, offsets, special_tokens
    ).T
    is_start = _mark_pretoken_starts(
        raw, np.concatenate([offsets, special_starts, special_ends])
    )
    is_start[expand_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    pretoken_offsets = np.flatnonzero(is_start)
    return build_binary_array(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, offsets
    )
