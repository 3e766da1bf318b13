"""Vectorised word splitting and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
    to_binary,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Words delimited by ASCII whitespace, stored as byte spans of ``data``.

    ``data`` holds the UTF-8 bytes of all texts, each terminated by a newline. The words of text
    ``i`` have indices from ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, text_bounds = from_binary(terminated)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        word_bounds = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash over all bytes of each word, stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_offsets = sizes_to_offsets((self.ends - self.starts + 7) >> 3)
        word_indices = parent_indices(chunk_offsets)
        positions = (self.starts - 8 * chunk_offsets[:-1])[word_indices] + np.arange(
            0, 8 * len(word_indices), 8
        )
        remaining = self.ends[word_indices] - positions
        values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return segment_sums(
            mix64(mix64(values) + remaining.view(np.uint64)), chunk_offsets
        )

    def windows(
        self, size: int, tokens: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words within a single text.

        If given, ``tokens`` is used instead of the word hashes.
        """
        hashes = window_hashes(self.hashes if tokens is None else tokens, size)
        start_indices = np.flatnonzero(
            self.texts[: len(hashes)] == self.texts[size - 1 :]
        )
        return start_indices, hashes[start_indices]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``size`` hashes."""
    combined = hashes
    for step in range(1, size):
        combined = mix64(combined[:-1]) + hashes[step:]
    return combined


def split_texts(
    data: np.ndarray, text_bounds: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte set in ``split_mask``. Return the parts and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary(data, bounds).view(pa.string()), np.searchsorted(
        bounds, text_bounds
    )


class WordCache:
    """Applies a function to distinct words only and caches results for the most frequent ones.

    Memory is bounded: the cache holds at most ``capacity`` words of up to ``longest`` bytes each.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 600_000,
        longest: int = 48,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        distinct = encoded.dictionary
        indices = encoded.indices[n_cached:]
        results = pa.concat_arrays([self._results, self._compute(distinct[n_cached:])])

        counts = np.bincount(indices.to_numpy(), minlength=len(distinct))
        counts[:n_cached] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(distinct).to_numpy() <= self._longest
        )
        if len(retained) > self._capacity:
            retained = np.sort(
                retained[np.argsort(-counts[retained], kind="stable")[: self._capacity]]
            )
        self._words, self._results, self._uses = (
            distinct.take(retained),
            results.take(retained),
            counts[retained],
        )
        return results.take(indices)
