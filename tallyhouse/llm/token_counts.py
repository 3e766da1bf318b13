"""Count tokens for a unigram tokenizer without materializing them.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens are
therefore inserted into a trie, and each node's forward score is computed once, however many
pre-tokens share that prefix. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import segment_sums
from tallyhouse.llm.tasks import sanitise_text, with_computed_columns
from tallyhouse.llm.vocabularies import TOKENIZER_BATCH_BYTES, PieceModel
from tallyhouse.llm.words import WordCache

# An out-of-vocabulary character scores this much below the lowest piece score, as in SentencePiece.
UNKNOWN_CHAR_PENALTY = 10.0

_OUTPUT_COLUMNS = {
    "n_pre_tokens": "bigint",
    "n_tokens": "bigint",
    "log_probability": "double",
}


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_pre_tokens``, and the ``n_tokens`` and ``log_probability`` of the best segmentation.

    Ties are broken by fewest tokens. An out-of-vocabulary character counts as one token per UTF-8
    byte, and BOS/EOS tokens are excluded. Null or empty text yields zeros. Rows are counted
    independently and are not deduplicated.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(PieceModel.load(model_path))
    )

    def count_batch(texts: pa.Array) -> dict:
        return counter.value.count(texts)

    return with_computed_columns(
        docs, sanitise_text(), count_batch, _OUTPUT_COLUMNS, TOKENIZER_BATCH_BYTES
    )


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Return document and token totals by ``keys``, such as source. Null keys form a group too."""
    total_tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    return token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_docs"), total_tokens.alias("n_tokens")
    )


def log_probabilities(model: PieceModel) -> dict[str, float]:
    """Return the natural log-probability of each piece.

    Unigram models store these directly. BPE models only rank their pieces, so the probabilities
    are estimated with Zipf's law.
    """
    ids = model.ids()
    if not model.merges_pairs:
        return {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    return {piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ids, 1)}


class TokenCounter:
    """Counts tokens in Arrow columns. Lookup tables are built lazily, once per worker."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :func:`count_tokens` for a batch of texts."""
        words, offsets = self._model.pre_tokens(texts)
        scores, counts = (field.to_numpy() for field in self._cache(words).flatten())
        return {
            "n_pre_tokens": np.diff(offsets),
            "n_tokens": segment_sums(counts, offsets),
            "log_probability": segment_sums(scores, offsets),
        }

    @cached_property
    def _cache(self) -> WordCache:
        suffix_index = PieceSuffixIndex(log_probabilities(self._model))

        def score_words(words: pa.Array) -> pa.Array:
            trie = ForwardTrie(suffix_index)
            terminals = np.array(
                [trie.insert(word) for word in words.to_pylist()], np.int64
            )
            fields = [
                np.array(trie.scores)[terminals],
                np.array(trie.counts)[terminals],
            ]
            return pa.StructArray.from_arrays(fields, ["score", "count"])

        return WordCache(score_words)


class PieceSuffixIndex:
    """Vocabulary index for finding the pieces that end at a given position, shortest first."""

    def __init__(self, scores: dict[str, float]) -> None:
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self.scores = dict.fromkeys(suffixes, -math.inf) | scores
        self.foreign_score = min(scores.values()) - UNKNOWN_CHAR_PENALTY


class ForwardTrie:
    """Trie that stores the score and token count of the best segmentation of each prefix."""

    def __init__(self, suffix_index: PieceSuffixIndex) -> None:
        self._endings = suffix_index
        self._children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> int:
        """Insert ``word`` and return its terminal node. Only new prefixes are scored."""
        children = self._children
        scores = self.scores
        counts = self.counts
        get_score = self._endings.scores.get
        neg_inf = -math.inf
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            parent = node
            node = children.setdefault(node << 21 | ord(char), len(scores))
            path.append(node)
            if node < len(scores):
                continue
            piece_score = get_score(char, neg_inf)
            n_tokens = 1
            if piece_score == neg_inf:
                piece_score = self._endings.foreign_score
                n_tokens = len(char.encode())
            best_score = scores[parent] + piece_score
            best_count = counts[parent] + n_tokens
            start = end - 2
            while (
                start >= 0 and (piece_score := get_score(word[start:end])) is not None
            ):
                ancestor = path[start]
                score = scores[ancestor] + piece_score
                if score >= best_score and (
                    score > best_score or counts[ancestor] < best_count
                ):
                    best_score = score
                    best_count = counts[ancestor] + 1
                start -= 1
            scores.append(best_score)
            counts.append(best_count)
        return node
