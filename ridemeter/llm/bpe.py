"""Byte-level BPE encoding using an inverted index of token pairs, plus decoding.

Each task concatenates the distinct pre-tokens of its texts and indexes the positions of every mergeable pair.
It then processes the indexed ranks in ascending order, merges all occurrences of a rank at once, and adds the
resulting pairs to the index. No shuffle is required.

Ids are stored as a binary column of little-endian unsigned 32-bit integers, the format training loaders expect.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from ridemeter.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    iter_row_slices,
    run_offsets,
)
from ridemeter.llm.columns import valid_utf8
from ridemeter.llm.pretokens import pretokenize
from ridemeter.llm.workers import configure_workers

TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text to buffer per pair index. A larger value re-encodes fewer pre-tokens but uses more memory.
INDEX_BYTES = 14 << 20
NONE = -1


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to byte values. Visible characters map to their own code point."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Array-backed byte-level BPE vocabulary. Bounded by the tokenizer file's size, so safe to broadcast."""

    spellings: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    # The (left, right, merged) token ids, indexed by merge rank.
    merges: np.ndarray
    # All mergeable pairs as ``left << 32 | right`` in ascending order, and their ranks.
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if it is not plain byte-level BPE."""
        spec = json.loads(
            Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        split_options = [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        is_plain_bpe = model["type"] == "BPE" and not model.get("ignore_merges")
        if (
            spec["normalizer"]
            or split_options != ["ByteLevel", True, False]
            or not is_plain_bpe
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation."
            )

        ids, alphabet = model["vocab"], _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        token_bytes = {token_id: text for text, token_id in special_ids.items()}
        token_bytes |= {
            i: bytes(map(alphabet.get, token))
            for token, i in ids.items()
            if i not in token_bytes
        }
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in rules],
            np.int64,
        )
        pairs = merges[:, 0] << 32 | merges[:, 1]
        return cls(
            spellings=pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ]
            ),
            byte_ids=np.array(
                [ids[character] for character in sorted(alphabet, key=alphabet.get)],
                np.int32,
            ),
            special_ids=special_ids,
            merges=merges,
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NONE`` if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs[:-1].searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NONE
        )


class PairIndex:
    """Pre-token symbols stored as doubly linked lists, with an index from merge rank to pair positions."""

    def __init__(self, vocabulary: Vocabulary, pretokens: pa.Array) -> None:
        data, self.offsets = flatten_binary_array(pretokens)
        self.vocabulary = vocabulary
        self.symbols = vocabulary.byte_ids[data]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = NONE
        for text, token_id in vocabulary.special_ids.items():
            if (pretoken_idx := pretokens.index(text).as_py()) >= 0:
                start, end = self.offsets[pretoken_idx : pretoken_idx + 2]
                self.symbols[start:end] = self.after[start:end] = NONE
                self.symbols[start] = token_id
        # Position lists may contain stale entries; ``rank_at`` holds the current rank at each position.
        self.rank_at = np.full(len(data), NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(data), 1 << 16):
            self._list_pairs(
                start + np.flatnonzero(self.after[start : start + (1 << 16)] != NONE)
            )

    def _list_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        mergeable = (ranks != NONE).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions = positions[order].astype(np.int32)
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps by keeping every other pair in a run of identical symbols, starting from the left."""
        positions = np.sort(positions)
        runs = run_offsets(np.cumsum(self.before[positions] != np.roll(positions, 1)))
        return positions[
            (np.arange(len(positions)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        positions = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        left, right, merged = self.vocabulary.merges[rank].tolist()
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self.after[positions].astype(np.intp)
        self.symbols[positions] = merged
        self.symbols[right_positions] = self.rank_at[right_positions] = self.rank_at[
            positions
        ] = NONE
        prev_positions = self.before[positions]
        # Skip predecessors that were just merged away; their own merge indexes the new adjacent pair.
        prev_positions = prev_positions[
            (prev_positions != NONE) & (self.symbols[prev_positions] != NONE)
        ]
        self.after[positions] = next_positions = self.after[right_positions]
        has_next = next_positions != NONE
        self.before[next_positions[has_next]] = positions = positions[has_next]
        self._list_pairs(np.concatenate([prev_positions, positions]))

    def merge_all(self) -> pa.Array:
        """Apply all merges in rank order and return the packed token ids of each pre-token."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        remaining = np.flatnonzero(self.symbols != NONE)
        return build_binary_array(
            self.symbols[remaining].astype(TOKEN_ID_DTYPE),
            remaining.searchsorted(self.offsets),
        )


def _gather_and_concat(
    values: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``values`` at ``indices`` and concatenate those between consecutive offsets."""
    data, value_offsets = flatten_binary_array(values.take(indices))
    return build_binary_array(data, value_offsets[offsets])


def _merge_pieces(
    vocabulary: Vocabulary, slices: list[tuple[pa.Array, np.ndarray]]
) -> Iterator[pa.Array]:
    distinct = pa.concat_arrays(
        [pretokens.dictionary for pretokens, _ in slices]
    ).dictionary_encode()
    pa.default_memory_pool().release_unused()
    packed_ids = PairIndex(vocabulary, distinct.dictionary).merge_all()
    indices = distinct.indices
    for pretokens, offsets in slices:
        slice_indices = indices[: len(pretokens.dictionary)]
        indices = indices[len(pretokens.dictionary) :]
        yield _gather_and_concat(
            packed_ids.take(slice_indices), pretokens.indices, offsets
        )


def encode_texts(
    vocabulary: Vocabulary, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Yield packed token ids for a partition's UTF-8 texts in input order, one slice of rows at a time.

    Texts are buffered only as dictionary-encoded pre-tokens until their pair index is built.
    """
    buffered_slices, buffered_bytes = [], 0
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch, 2 * SLICE_BYTES)
    ):
        pretokens, offsets = pretokenize(texts, vocabulary.special_ids)
        buffered_slices.append((pretokens.dictionary_encode(), offsets))
        buffered_bytes += texts.nbytes
        if buffered_bytes >= INDEX_BYTES:
            yield from _merge_pieces(vocabulary, buffered_slices)
            buffered_slices, buffered_bytes = [], 0
    if buffered_slices:
        yield from _merge_pieces(vocabulary, buffered_slices)


def decode_ids(vocabulary: Vocabulary, packed_ids: pa.Array) -> pa.Array:
    data, offsets = flatten_binary_array(packed_ids)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("Token ids must be packed as four bytes each.")
    ids = data.view(TOKEN_ID_DTYPE)
    offsets = offsets // TOKEN_ID_DTYPE.itemsize
    if not (in_vocabulary := ids < len(vocabulary.spellings)).all():
        ids = ids[in_vocabulary]
        offsets = lengths_to_offsets(in_vocabulary)[offsets]
    texts = _gather_and_concat(vocabulary.spellings, ids, offsets)
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text", into: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text, matching the ``tokenizers`` library with no extra tokens inserted.

    Special tokens that appear in the text are encoded as their ids. Null or empty text produces no ids, and
    invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so duplicates are preserved and empty input
    returns no rows. Other columns pass through, including nulls; an existing ``into`` column is overwritten.
    """
    configure_workers(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_texts(vocabulary.value, batches)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses the ids.
    return docs.withColumn(into, encode_udf.asNondeterministic()(valid_utf8(text)))


def decode(
    df: DataFrame, tokenizer: str | None = None, ids: str = "ids", into: str = "text"
) -> DataFrame:
    """Add a column of text decoded from packed token ids, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and a truncated character becomes U+FFFD. Rows
    and other columns are handled as in ``encode``.
    """
    configure_workers(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            for row_slice in iter_row_slices(packed_ids):
                yield decode_ids(vocabulary.value, packed_ids[row_slice])

    return df.withColumn(into, decode_udf(coalesce(col(ids), lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column as in ``encode`` and a ``decoded`` column as in ``decode``.

    Both steps run in one Python worker, which uses less memory than chaining the two functions.
    """
    configure_workers(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer))

    @arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_texts(vocabulary.value, batches):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(vocabulary.value, ids)], ["ids", "decoded"]
            )

    result = round_trip_udf(valid_utf8(text))
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
