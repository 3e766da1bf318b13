"""Order MinHash sketches and exact edit-distance verification of candidate pairs.

The sketch follows Marçais et al., "Locality-sensitive Hashing for the Edit Distance" (2019).
Each shingle is labelled with its occurrence index, so repeats are counted separately. Each band
selects the labelled shingles with the smallest hashes and orders them by position, so two texts
match in a band only if they contain those shingles in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm import arrays
from tallyhouse.llm.alignment import within_edit_distance
from tallyhouse.llm.words import Words, window_hashes

_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF_00000000)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as a sequence of shingles: n-grams of ``shingle_words`` lowercase words.
    Two texts are similar if ``1 - edit_distance / max_length`` for their sequences is at least
    ``threshold``. With the defaults, a pair exactly at the threshold shares a band with
    probability 0.9998, and a pair at 0.85 has a false negative rate of 1 in 200,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    picks: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.picks) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be at least 1."
            )

    @property
    def least_share(self) -> float:
        """The threshold minus an epsilon, so rounding cannot reject a pair at the threshold."""
        return self.threshold - 1e-12


class Shingles:
    """Shingle sequences for a batch of texts. Texts shorter than a shingle are padded to one."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        words = Words(pc.utf8_lower(texts))
        shingle_size = similarity.shingle_words
        word_counts = np.diff(words.offsets)
        padding = np.maximum(shingle_size - word_counts, 0)
        padded_hashes = np.insert(
            words.hashes, np.repeat(words.offsets[1:], padding), 0
        )
        self.sizes = word_counts + padding - shingle_size + 1
        self.offsets = arrays.sizes_to_offsets(self.sizes)
        shingle_starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(word_counts + padding)[:-1], self.sizes
        )
        self.hashes = window_hashes(padded_hashes, shingle_size)[shingle_starts]
        occurrence_indices, _ = arrays.count_occurrences(
            self.hashes, arrays.parent_indices(self.offsets)
        )
        self.labelled = arrays.mix64(self.hashes + occurrence_indices.view(np.uint64))
        self._similarity = similarity

    def sequence(self, text_idx: int) -> np.ndarray:
        """Return the shingle hashes of the text at ``text_idx``."""
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each text's shingle sequence."""
        sequences = map(self.sequence, range(len(self.sizes)))
        return pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary())

    def sketches(self) -> np.ndarray:
        """Return one hash per text and band, computed from the band's shingles in text order."""
        positions = np.arange(len(self.labelled), dtype=np.uint64)
        keys = np.zeros((len(self.sizes), self._similarity.bands), np.uint64)
        for band, multiplier in enumerate(arrays.mix64(np.arange(keys.shape[1])) | 1):
            ranks = self.labelled * multiplier
            ranks &= _HIGH_BITS_MASK
            ranks |= positions
            min_positions = []
            for _ in range(self._similarity.picks):
                min_positions.append(
                    np.minimum.reduceat(ranks, self.offsets[:-1]) & ~_HIGH_BITS_MASK
                )
                ranks[min_positions[-1]] |= _HIGH_BITS_MASK
            keys[:, band] = multiplier
            for position in np.sort(min_positions, axis=0):
                keys[:, band] = arrays.mix64(keys[:, band] + self.labelled[position])
        return keys.view(np.int64)

    def spanning_links(
        self, components: np.ndarray, candidates: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning edges between ``components`` that connect all similar candidate pairs.

        ``candidates`` pairs a text index with the indices to compare it against. Alignment is
        skipped for pairs that are already connected, and for pairs that share too few labelled
        shingles, since each unmatched shingle costs one edit.
        """
        components = components.copy()
        threshold = self._similarity.least_share
        shingle_ids, unique_shingles = pd.factorize(self.labelled)
        last_seen_in = np.full(len(unique_shingles), -1, np.int32)
        for text_idx, other_indices in candidates:
            sizes = self.sizes[other_indices]
            length_mask = (sizes >= threshold * self.sizes[text_idx]) & (
                self.sizes[text_idx] >= threshold * sizes
            )
            other_indices = other_indices[
                length_mask & (components[other_indices] != components[text_idx])
            ]
            if not len(other_indices):
                continue
            last_seen_in[
                shingle_ids[self.offsets[text_idx] : self.offsets[text_idx + 1]]
            ] = text_idx
            sizes = self.sizes[other_indices]
            is_shared = (
                last_seen_in[
                    shingle_ids[
                        arrays.concat_ranges(self.offsets[other_indices], sizes)
                    ]
                ]
                == text_idx
            )
            max_lengths = np.maximum(sizes, self.sizes[text_idx])
            overlap_mask = (
                arrays.segment_sums(is_shared, arrays.sizes_to_offsets(sizes))
                >= threshold * max_lengths
            )
            for other_idx, length in zip(
                other_indices[overlap_mask], max_lengths[overlap_mask].tolist()
            ):
                component = components[text_idx]
                other_component = components[other_idx]
                max_edits = length - math.ceil(threshold * length)
                if component != other_component and within_edit_distance(
                    self.sequence(text_idx), self.sequence(other_idx), max_edits
                ):
                    components[components == other_component] = component
                    yield component, other_component
