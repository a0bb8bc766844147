"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Text is worked through in slices of about this size, which bounds the arrays made from it.
SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_matching_indices(
    ascending: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions at which ``wanted`` and ``ascending`` hold the same value."""
    starts = ascending.searchsorted(wanted)
    counts = ascending.searchsorted(wanted, "right") - starts
    return np.repeat(np.arange(len(wanted)), counts), expand_ranges(starts, counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, followed by where the last one ends."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers. The constants are those of the SplitMix64 generator."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose values are the bytes of ``items`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(items)]
    )


def iter_row_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of a binary array that hold about ``size`` bytes. A longer value stays whole."""
    if len(values):
        bounds = run_offsets(flatten_binary_array(values)[1][:-1] // size).tolist()
        yield from map(slice, bounds, bounds[1:])


def iter_binary_values(values: pa.Array) -> Iterator[bytes]:
    """The values of a binary array, copied out a slice at a time."""
    for rows in iter_row_slices(values):
        yield from values[rows].to_pylist()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The batches, cut to about ``SLICE_BYTES`` of a binary column."""
    for batch in batches:
        for rows in iter_row_slices(batch[column]):
            yield batch[rows]


def to_numpy_columns(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``keys``, cut anew so that no group is divided. The caller bounds the groups."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        last_group = int(run_offsets(*to_numpy_columns(rows, *keys))[-2])
        if last_group:
            yield rows[:last_group]
        unfinished = rows[last_group:]
    if unfinished is not None:
        yield unfinished
