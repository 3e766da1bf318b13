"""Token counts from the shared trie match segmenting each text independently."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest
from tokenizers.models import Unigram

from tallyhouse.llm.token_counts import (
    ForwardTrie,
    PieceSuffixIndex,
    count_tokens,
    log_probabilities,
    aggregate_token_counts,
)
from tallyhouse.llm.vocabularies import PieceType, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
)
from tests.support import to_multiset

MODEL = PieceModel.load()
SCORES = log_probabilities(MODEL)


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        yield from ([word[:end], *rest] for rest in enumerate_segmentations(word[end:]))


def test_each_prefix_is_scored_once_and_ties_prefer_fewer_tokens():
    scores = {
        "a": -2.0,
        "b": -3.0,
        "ab": -5.0,
        "ba": -4.0,
        "aab": -6.0,
        "éb": -9.0,
        "bbbb": -12.0,
    }
    scores_with_fallback = scores | {"é": -22.0}
    words = [
        "".join(chars) for size in range(1, 7) for chars in product("abé", repeat=size)
    ]
    random.Random(0).shuffle(words)
    trie = ForwardTrie(PieceSuffixIndex(scores))
    for word in words:
        candidates = [
            seg
            for seg in enumerate_segmentations(word)
            if set(seg) <= set(scores_with_fallback)
        ]
        best = max(
            (sum(map(scores_with_fallback.get, seg)), -len(seg) - seg.count("é"))
            for seg in candidates
        )
        node = trie.insert(word)
        assert (trie.scores[node], -trie.counts[node]) == best
    assert len(trie.scores) == len(words) + 1


def test_piece_probabilities_sum_to_one():
    assert sum(map(math.exp, SCORES.values())) == pytest.approx(1)


def test_counts_match_reference_unigram_tokenizer(spark):
    min_score = min(SCORES.values())
    byte_pieces = [(piece, min_score) for piece in MODEL.ids(PieceType.BYTE)]
    reference = Unigram(
        [("<unknown>", min_score), *byte_pieces, *SCORES.items()], 0, True
    )
    # The reference tokenizer would treat a literal "<0x41>" in the text as a byte token.
    texts = [text and text.replace("<0x41>", "") for text in EDGE_CASE_TEXTS]
    texts += [row["text"] for row in read_sample_rows("documents")]
    for row in collect_sorted_by_id(count_tokens(documents(spark, texts))):
        tokens = (
            reference.tokenize(f" {row.text}".replace("▁", " ")) if row.text else []
        )
        assert row.n_tokens == len(tokens)
        if all(token.value in SCORES for token in tokens):
            assert row.log_probability == pytest.approx(
                sum(SCORES[t.value] for t in tokens)
            )


def test_totals_include_duplicate_rows_and_null_group(spark):
    counts_df = count_tokens(documents(spark, ["of the", "of the", None], [1, 1, None]))
    assert to_multiset(aggregate_token_counts(counts_df, "doc_id")) == to_multiset(
        [(1, 2, 4), (None, 1, 0)]
    )
