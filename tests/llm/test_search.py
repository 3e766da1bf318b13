"""Sharded search with pruning returns the same ranking as brute-force BM25."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.block_max import SCORE_UNIT, TopKCollector, Shard
from tallyhouse.llm.search import SearchIndex, build_index, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_words,
    prose,
    read_sample_rows,
)
from tests.support import get_sample_folder


def brute_force_bm25(texts, query_texts, k):
    term_freqs = {doc: Counter(lowercase_words(text)) for doc, text in texts.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    avg_doc_length = sum(counts.total() for counts in term_freqs.values()) / len(
        term_freqs
    )
    for query, text in sorted(query_texts.items()):
        terms, scores = set(lowercase_words(text)), {}
        for doc, counts in term_freqs.items():
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
            scores[doc] = math.fsum(
                math.log(
                    1
                    + (len(term_freqs) - doc_freqs[term] + 0.5)
                    / (doc_freqs[term] + 0.5)
                )
                * (counts[term] * 2.2 / (counts[term] + length_norm))
                for term in terms & counts.keys()
            )
        top_docs = sorted(
            filter(scores.get, scores), key=lambda doc: (-scores[doc], doc)
        )[:k]
        yield from (
            (query, rank, doc, scores[doc]) for rank, doc in enumerate(top_docs, 1)
        )


def assert_same_hits(actual, expected):
    actual, expected = sorted(actual.collect()), list(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def make_queries_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "shard_bytes, k", [(3000, 3), (1 << 20, 1), (1 << 20, 10), (20_000, 900)]
)
def test_hits_match_brute_force_with_ties_and_edge_cases(
    spark, as_if_large, shard_bytes, k
):
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, rng.randint(1, 120)) for seed in range(300)),
    ]
    texts += [prose(7, 50)] * 150
    query_texts = [*EDGE_CASE_TEXTS, "ba", "BA ce unheard", "unheard", *texts[20::40]]
    index = build_index(documents(spark, texts), shard_bytes=shard_bytes)
    hits_df = search(index, make_queries_df(spark, query_texts), k, block_terms=2000)
    assert_same_hits(
        hits_df,
        brute_force_bm25(dict(enumerate(texts)), dict(enumerate(query_texts)), k),
    )


def test_block_max_prunes_documents_that_posting_list_max_cannot():
    n_docs = 3200
    common_impacts = np.where(np.arange(n_docs) < 32, 2.0, 0.1)
    postings = np.append(np.arange(n_docs), [900, 901])
    impacts = np.append(common_impacts, [1.0, 1.5])
    shard = Shard(
        np.arange(n_docs), np.array([1, 2]), np.array([n_docs, 2]), postings, impacts
    )
    collector = TopKCollector(2)
    shard.search(np.array([1, 2]), np.ones(2) / SCORE_UNIT, collector)
    assert collector.doc_ids.tolist() == [0, 1] and shard.fully_scored < 50


def test_duplicate_and_null_ids(spark):
    index = build_index(documents(spark, ["a", "a", "a b", "b"], [1, 1, None, 2]))
    hits = search(
        index, make_queries_df(spark, ["a", "b", "a"], [5, 5, None])
    ).collect()
    assert index.n_docs == 3
    assert [row[:3] for row in sorted(hits)] == [(5, 1, 2), (5, 2, 1), (5, 3, 1)]


def test_corpus_without_words_has_no_hits(spark):
    assert search(
        build_index(documents(spark, [None, " "])), make_queries_df(spark, ["a"])
    ).isEmpty()


def test_separately_built_indexes_can_be_searched_together(spark, tmp_path):
    texts = [prose(seed, 40) for seed in range(30)]
    for part in (0, 1):
        build_index(
            documents(spark, texts).filter(f"doc_id % 2 = {part}"), f"{tmp_path}/{part}"
        )
    index = SearchIndex.of(spark.read.parquet(f"{tmp_path}/0", f"{tmp_path}/1"))
    hits_df = search(index, make_queries_df(spark, texts[:1]))
    assert_same_hits(
        hits_df, brute_force_bm25(dict(enumerate(texts)), {0: texts[0]}, 10)
    )


def test_hits_match_brute_force_on_sample_data(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")
    }
    query_texts = {doc: text for doc, text in texts.items() if doc % 100 == 0}
    hits_df = queries.most_similar_documents(spark, get_sample_folder("sf0.01"))
    assert_same_hits(hits_df, brute_force_bm25(texts, query_texts, 10))
