"""Top-k retrieval from one shard of an inverted index using block-max WAND.

Pruning follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
A document is a *pivot* if the summed upper bounds of the posting lists that may contain it reach
the current k-th best score. Each pivot is then checked against the much tighter maxima of its
block. Only if it passes are the lagging lists advanced to it, highest bound first, and the check is
repeated as exact scores replace the bounds. A document that fails any check is never fully scored.

Advancing a cursor one posting at a time is too slow in Python, so each step is vectorised over all
remaining candidates in the shard. Short (leading) lists are scanned to select the pivots. Long
(lagging) lists hold most of a query's postings but contribute little score, and are only probed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges

# Scores are quantised to integer multiples of this unit so that sums are exact: term order does not
# matter, identical documents tie exactly, and rounding errors cannot violate an upper bound.
SCORE_UNIT = 2.0**-32

BLOCK_DOCS = 32

# A posting list is lagging if it covers at least 1 / _LAGGING_THRESHOLD of the shard's documents.
_LAGGING_THRESHOLD = 12
_MIN_POSTING_LISTS = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (``k1``) and length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, frequencies: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


class TopKCollector:
    """Collects the ``k`` highest-scoring documents, breaking ties by lowest document id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.doc_ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def threshold(self, extra_scores: np.ndarray = np.zeros(0)) -> float:
        """Return the minimum competitive score, including other documents' ``extra_scores``."""
        scores = np.sort(np.concatenate([self.scores, extra_scores]))
        return max(scores[-self.k], 1.0) if len(scores) >= self.k else 1.0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the given documents into the current results and keep the top ``k``."""
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class Shard:
    """An index shard of posting lists concatenated in ``terms`` order, with per-posting impacts."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        postings: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self.fully_scored = 0
        self._doc_ids = doc_ids
        self._terms = pd.Index(terms)
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)
        self._postings, self._impacts = postings, impacts

        # Store lagging lists as dense arrays indexed by document, so lookups need no search.
        lagging = np.flatnonzero(
            sizes * _LAGGING_THRESHOLD >= max(len(doc_ids), BLOCK_DOCS)
        )
        self._row_of = np.full(len(terms), -1, np.int32)
        self._row_of[lagging] = np.arange(len(lagging))
        num_blocks = -(-len(doc_ids) // BLOCK_DOCS)
        self._slots = np.zeros((len(lagging), num_blocks * BLOCK_DOCS))
        for row, term in enumerate(lagging):
            span = slice(self._starts[term], self._starts[term + 1])
            self._slots[row, postings[span]] = impacts[span]
        self._block_maxima = self._slots.reshape(
            len(lagging), num_blocks, BLOCK_DOCS
        ).max(axis=2)
        self._list_maxima = self._block_maxima.max(axis=1)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Pass all top-k candidates to ``collector``. Weights are in units of ``SCORE_UNIT``."""
        term_indices = self._terms.get_indexer(terms)
        term_indices, weights = (
            term_indices[term_indices >= 0],
            weights[term_indices >= 0],
        )
        rows = self._row_of[term_indices]
        scores = self._read_leading(term_indices[rows < 0], weights[rows < 0])

        rows, weights = rows[rows >= 0], weights[rows >= 0]
        list_bounds = np.ceil(weights * self._list_maxima[rows])
        probe_order = np.argsort(-list_bounds)
        rows = rows[probe_order]
        weights = weights[probe_order, None]

        # Fully score the documents with the highest partial scores to raise the threshold early.
        seed_docs = np.argpartition(scores, -min(2 * collector.k, len(scores)))[
            -2 * collector.k :
        ]
        threshold = collector.threshold(
            scores[seed_docs] + self._probe(rows, weights, seed_docs)
        )

        pivots = np.flatnonzero(scores >= threshold - list_bounds.sum())
        block_bounds = np.ceil(weights * self._block_maxima[rows])
        scores, num_probed = scores[pivots], 0
        while True:
            remaining_bounds = block_bounds[num_probed:].sum(axis=0)
            passing = np.flatnonzero(
                scores + remaining_bounds[pivots // BLOCK_DOCS] >= threshold
            )
            pivots, scores = pivots[passing], scores[passing]
            if num_probed >= len(rows) or not len(pivots):
                break
            # Probe more lists between threshold checks as the number of pivots shrinks.
            batch = slice(
                num_probed,
                num_probed + max(_MIN_POSTING_LISTS, len(self._doc_ids) // len(pivots)),
            )
            scores += self._probe(rows[batch], weights[batch], pivots)
            num_probed = batch.stop
        self.fully_scored += len(seed_docs) + len(pivots)
        collector.offer(self._doc_ids[pivots], scores)

    def _read_leading(
        self, term_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        sizes = self._sizes[term_indices]
        positions = concat_ranges(self._starts[term_indices], sizes)
        term_scores = np.repeat(weights, sizes)
        term_scores *= self._impacts.take(positions)
        doc_scores = np.bincount(
            self._postings.take(positions),
            np.ceil(term_scores, term_scores),
            len(self._doc_ids),
        )
        return doc_scores.astype(np.float64, copy=False)

    def _probe(
        self, rows: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        term_scores = self._slots.take(
            rows[:, None] * np.int64(self._slots.shape[1]) + docs
        )
        term_scores *= weights
        return np.ceil(term_scores, term_scores).sum(axis=0)
