"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import parent_indices, concat_ranges

# Sentinel for a missing training label. The element may take either label.
UNLABELLED = -1


@dataclass(frozen=True)
class LinearChainCrf:
    """Scores a label sequence as the sum of ``features @ weights`` for each element labelled 1
    and ``transitions[a, b]`` for each transition from label ``a`` to label ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties go to label 1."""
        emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                scores_0 = (best_0 + trans_00, best_1 + trans_10)
                scores_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append(
                    (scores_0[1] >= scores_0[0], scores_1[1] >= scores_1[0])
                )
                best_0 = max(scores_0)
                best_1 = max(scores_1) + emission
            label = labels[end - 1] = best_1 >= best_0
            for t in range(end - 2, start - 1, -1):
                label = labels[t] = backpointers[t - start][label]
        return np.array(labels, bool)

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        prior_precision: float = 2.0,
        num_iterations: int = 60,
    ) -> LinearChainCrf:
        """Return the MAP model for short, partially labelled sequences, with this one as the prior.

        The likelihood marginalises over missing labels. ``prior_precision`` sets the strength of
        the Gaussian prior, which determines any parameters the data leave unconstrained.
        """
        if not len(labels):
            return self
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        label_mask = np.stack([labels != 1, labels != 0], axis=1)
        params = prior
        step_sizes = np.full(len(prior), 0.1)
        prev_sign = np.zeros(len(prior))
        for _ in range(num_iterations):
            model = LinearChainCrf(params[:-4], params[-4:].reshape(2, 2))
            grad_sign = np.sign(
                model.expected_counts(features, label_mask, offsets)
                - model.expected_counts(features, np.ones_like(label_mask), offsets)
                - prior_precision * (params - prior)
            )
            # Rprop: increase each step size until its gradient changes sign, then halve it.
            step_sizes = np.minimum(
                step_sizes * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 1.0
            )
            params = params + grad_sign * step_sizes
            prev_sign = grad_sign
        return LinearChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def expected_counts(
        self, features: np.ndarray, label_mask: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return expected feature counts, then transition counts, over the allowed label sequences.

        Uses the forward-backward algorithm, vectorised across all sequences.
        """
        sizes = np.diff(offsets)
        indices = concat_ranges(0, sizes), parent_indices(offsets)
        odds = np.exp(np.clip(features @ self.weights, -50, 50))
        emissions = np.ones((sizes.max(), len(sizes), 2))
        emissions[indices] = label_mask * np.stack([np.ones(len(odds)), odds], axis=1)
        sequence_mask = (np.arange(len(emissions))[:, None] < sizes)[..., None]
        exp_transitions = np.exp(self.transitions)

        forward = _normalise_pairs(emissions)
        backward = np.ones_like(emissions)
        for t in range(1, len(emissions)):
            forward[t] = _normalise_pairs(
                forward[t - 1] @ exp_transitions * emissions[t]
            )
        for t in range(len(emissions) - 1, 0, -1):
            message = _normalise_pairs((backward[t] * emissions[t]) @ exp_transitions.T)
            backward[t - 1] = np.where(sequence_mask[t], message, 1)

        prefix = forward[:-1]
        suffix = (backward * emissions)[1:]
        suffix = (
            sequence_mask[1:]
            * suffix
            / (prefix @ exp_transitions * suffix).sum(axis=-1, keepdims=True)
        )
        transition_counts = (
            prefix.reshape(-1, 2).T @ suffix.reshape(-1, 2) * exp_transitions
        )
        return np.append(
            _normalise_pairs(forward * backward)[indices][:, 1] @ features,
            transition_counts,
        )


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
