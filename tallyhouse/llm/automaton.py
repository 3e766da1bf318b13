"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

The structure follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing
Statistical Language Models" (2003). Each state is a history observed in training. It has an arc for
each word observed after it, and a failure arc, carrying its backoff weight, to the history with the
oldest word dropped. The empty history has an arc for every word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import sizes_to_offsets

# End-of-text symbol. It also serves as the history for the first word of the next text.
END = 0

_ROOT_STATE = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing computed from n-gram counts alone.

    The unigram probability is ``(c + added) / (N + added * (V + 1))``. Given a history ``h``, the
    probability is ``(c(hw) + m * p) / (c(h) + m)``, where ``p`` is the lower-order probability and
    ``m = novelty * c(h) ** growth``. This is Witten-Bell smoothing with the number of distinct
    continuations estimated by Heaps' law. The probabilities for each history sum to one.
    """

    added: float = 0.1
    novelty: float = 4.0
    growth: float = 0.8

    def __post_init__(self) -> None:
        if min(self.added, self.novelty) <= 0:
            raise ValueError("added and novelty must be positive.")

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return (counts + self.added) / (num_tokens + self.added * (vocab_size + 1))

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order model for each history count."""
        mass = self.novelty * np.maximum(counts, 1) ** self.growth
        return mass / (counts + mass)


@dataclass(frozen=True)
class NGramTable:
    """N-grams of one order. ``history`` (prefix) and ``shorter`` (suffix) index the (n-1)-grams."""

    counts: np.ndarray
    symbols: np.ndarray
    history: np.ndarray
    shorter: np.ndarray


class BackoffAutomaton:
    """A backoff automaton built from n-gram tables in ascending order, starting with unigrams."""

    def __init__(
        self,
        tables: Sequence[NGramTable],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        # The root state comes first, followed by one state per n-gram below the highest order.
        state_offsets = sizes_to_offsets([1, *(len(table.counts) for table in tables)])
        failures = [np.array([_ROOT_STATE])]
        backoffs = [np.ones(1)]
        labels, weights, targets = [], [], []
        probs = unigram_probs
        prev_table = None
        next_states = np.array([_ROOT_STATE])
        for depth, table in enumerate(tables):
            seen = table.counts > 0
            next_states = next_states[table.shorter]
            if prev_table is not None:
                backoff = backoffs[depth][table.history]
                frequency = table.counts / np.maximum(
                    prev_table.counts[table.history], 1
                )
                probs = (1 - backoff) * frequency + backoff * probs[table.shorter]
            if depth + 1 < len(tables):
                failures.append(state_offsets[depth] + table.shorter)
                backoffs.append(smoothing.backoff(table.counts))
                # Histories must not cross text boundaries.
                states = np.flatnonzero(
                    seen & ((table.symbols != END) | (prev_table is None))
                )
                next_states[states] = state_offsets[depth + 1] + states
            arcs = np.flatnonzero(seen | (prev_table is None))
            labels.append(
                (state_offsets[depth] + table.history[arcs]) << 32 | table.symbols[arcs]
            )
            weights.append(np.log10(probs[arcs]))
            targets.append(next_states[arcs])
            prev_table = table

        self._arcs = pd.Index(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._backoffs = np.log10(np.concatenate(backoffs))

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state and return the next states and log10 probabilities."""
        weights = np.zeros(len(states))
        arcs = self._arcs.get_indexer(states << 32 | symbols)
        unmatched = np.flatnonzero(arcs < 0)
        states = states[unmatched]
        while len(unmatched):
            weights[unmatched] += self._backoffs[states]
            states = self._failures[states]
            arcs[unmatched] = matches = self._arcs.get_indexer(
                states << 32 | symbols[unmatched]
            )
            unmatched = unmatched[matches < 0]
            states = states[matches < 0]
        return self._targets[arcs], weights + self._weights[arcs]

    def traverse(self, symbols: np.ndarray, order: int) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols.

        The sequence is split into fixed-size lanes for a vectorised left-to-right scan. Each lane
        starts at the root ``order - 1`` symbols early to recover the previous lane's final state.
        """
        starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.zeros((_LANE_TOKENS, len(starts)))
        for offset in range(1 - order, _LANE_TOKENS):
            states, weight = self.step(
                states, symbols.take(starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[offset] = weight
        return weights.T.ravel()[: len(symbols)]
