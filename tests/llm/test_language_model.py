"""Test distributed n-gram scoring against a recursive reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language_model, queries
from tallyhouse.llm.automaton import Smoothing
from tallyhouse.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowercase_words,
    prose,
)
from tests.support import get_sample_folder

END = None


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.smoothing = order, Smoothing()
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)

    def grams(self, text):
        tokens = (END, *lowercase_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        prior_mass = (
            self.smoothing.novelty * max(context_count, 1) ** self.smoothing.growth
        )
        return (self.counts[ngram] + prior_mass * self.probability(ngram[1:])) / (
            context_count + prior_mass
        )


@pytest.mark.parametrize(
    "order, fan_in", [(1, 1000), (2, 1000), (2, 3), (3, 1000), (4, 1000)]
)
def test_scores_match_reference_model_across_blocks(spark, monkeypatch, order, fan_in):
    monkeypatch.setattr(language_model, "_FAN_IN", fan_in)
    rng = random.Random(order)
    small_vocab_texts = [
        " ".join(rng.choices("abAcd", k=rng.randint(0, 90))) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *(prose(seed % 7, 150) for seed in range(20)),
    ]
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order
    )
    is_training = F.col("doc_id") % 3 != 0
    scored = collect_sorted_by_id(
        score_documents(documents(spark, texts), is_training, order, block_bytes=2000)
    )
    for row, text in zip(scored, texts, strict=True):
        ngrams = model.grams(text)
        in_vocab_count = sum(model.counts[ngram[-1:]] > 0 for ngram in ngrams)
        assert row[1:5] == (
            row.doc_id % 3 == 0,
            len(ngrams),
            in_vocab_count,
            model.tokens,
        )
        unigram_score = sum(
            math.log10(model.probability(ngram[-1:])) for ngram in ngrams
        )
        score = sum(math.log10(model.probability(ngram)) for ngram in ngrams)
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, score), rel=1e-10
        )


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceModel(["a b a c", "", "b a b"], 3)
    for context in [(), (END,), (END, "a"), ("b", "a"), ("c", "c"), ("new", "b")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        )
        assert total == pytest.approx(1)


def test_score_depends_on_word_order(spark):
    texts = [prose(1, 200), prose(1, 200), " ".join(reversed(prose(1, 200).split()))]
    _, original_row, reversed_row = collect_sorted_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") == 0)
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_counts_duplicate_rows_and_holds_out_rows_with_null_predicate(spark):
    docs = documents(spark, ["a", "a", "a b"], [1, 1, None])
    scored = score_documents(docs, F.col("doc_id") > 0).collect()
    assert Counter(row[:5] for row in scored) == {
        (1, False, 2, 2, 4): 2,
        (None, True, 3, 2, 4): 1,
    }


def test_scores_are_zero_without_training_data(spark):
    scored = score_documents(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert {row[3:7] for row in scored} == {(0, 0, 0.0, 0.0)}


def test_outperforms_unigram_baseline_on_held_out_texts(spark):
    held_out_df = queries.language_model_scores(
        spark, get_sample_folder("sf0.01")
    ).filter("held_out")
    unigram_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert unigram_score < score < 0
