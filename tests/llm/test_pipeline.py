"""Test pipeline stage chaining and query handling of edge-case and empty tables."""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.tasks import store
from tallyhouse.plain_sql import get_query_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    junk,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, get_sample_folder

ONE_ROW_PER_INPUT = [
    queries.archived_pages,
    queries.document_token_counts,
    queries.duplicate_classes,
    queries.language_model_scores,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.sentencepiece_round_trip,
]
QUERIES = [*ONE_ROW_PER_INPUT, queries.packed_pieces, queries.most_similar_documents]


def test_each_stage_filters_expected_documents(spark, tmp_path):
    clean = [prose(seed, 150) for seed in range(30)]
    # Synthetic spam that resembles prose, so it passes the quality rules.
    spam = [
        prose(seed, 150).replace(". ", " cheap pills online. ")
        for seed in range(30, 50)
    ]
    low_quality = [None, "", "too short", "echo " * 50, junk(1, 90), junk(2, 90)]
    duplicates = [clean[3], edited(clean[4], 1, 2)]
    folder = write_corpus(
        tmp_path, clean + spam + low_quality + duplicates, [1] * 30 + [0] * 15
    )

    docs, ids_by_stage = add_conflicting_columns(queries.read_corpus(spark, folder)), []
    schema = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder)).rows
        assert docs.dtypes == schema
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert ids_by_stage == [{*range(50), 56, 57}, {*range(30), 56, 57}, set(range(30))]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    } == ids_by_stage[-1]


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    folder = write_corpus(tmp_path, [prose(seed, 50) for seed in range(5)], [1] * 5)
    long_text = EDGE_CASE_TEXTS[-1]
    duplicate = prose(9, 40)
    docs = documents(
        spark,
        [None, "", long_text, duplicate, duplicate, duplicate],
        [1, 2, 3, 4, 4, None],
    )
    rules_ids, classifier_ids, dedup_ids, packing_ids = (
        to_multiset(stage(spark, docs, folder).select("doc_id"))
        for _, stage in corpus_pipeline.STAGES
    )
    assert rules_ids == to_multiset([(3,), (4,), (4,), (None,)])
    assert classifier_ids == to_multiset(docs.select("doc_id"))
    assert dedup_ids == to_multiset([(1,), (3,), (4,), (None,)])
    assert packing_ids >= classifier_ids and packing_ids.keys() == classifier_ids.keys()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", ONE_ROW_PER_INPUT)
def test_preserves_rows_when_all_texts_are_null(spark, tmp_path, query):
    rows = query(spark, write_corpus(tmp_path, [None] * 3, [0, 1, None])).collect()
    assert sorted(row[0] for row in rows) == [0, 1, 2]


@pytest.mark.parametrize("query", [query for query in QUERIES if get_query_sql(query)])
@pytest.mark.parametrize("odd", [False, True])
def test_queries_match_reference_sql(spark, tmp_path, query, odd):
    folder = (
        write_corpus(tmp_path, EDGE_CASE_TEXTS[::-1] * 2)
        if odd
        else get_sample_folder("sf0.001")
    )
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    expected = connection.sql(get_query_sql(query))
    assert (
        to_multiset(query(spark, folder))
        == to_multiset(expected.fetchall())
        != to_multiset([])
    )
