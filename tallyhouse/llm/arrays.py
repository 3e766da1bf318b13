"""Utilities for ragged arrays, stored as a flat values array plus list start ``offsets``.

As in Arrow, ``offsets`` has ``n + 1`` entries for ``n`` lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Booleans are summed as integers."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def count_occurrences(
    hashes: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's prior occurrence count in its list, and whether it is duplicated there."""
    keys = hashes + mix64(list_indices)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[matches]] = is_duplicate[order[matches + 1]] = True

    positions = np.flatnonzero(is_duplicate)
    positions = positions[np.argsort(keys[positions], kind="stable")]
    prior_counts = np.zeros(len(keys), np.int64)
    prior_counts[positions] = concat_ranges(0, np.diff(run_offsets(keys[positions])))
    return prior_counts, is_duplicate


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each list to a binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with Zstandard, byte-shuffled so that small values compress well."""
    byte_planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress(compressed: bytes) -> np.ndarray:
    """Restore the integers encoded by :func:`compress`."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(list(byte_planes), axis=1).view("<u4").ravel().astype(np.int64)
