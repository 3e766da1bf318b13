"""Queries return the same results as their reference SQL."""

from __future__ import annotations

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.plain_sql import get_query_sql
from tests.support import assert_matches_sql, get_sample_folder

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def check(spark, name: str, folder: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder), get_query_sql(QUERIES[name]), folder
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    check(spark, name, get_sample_folder("sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skew_handling(
    spark, as_if_large, odd_folder, name
):
    check(spark, name, odd_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    check(spark, name, empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_cases_and_empty_tables(
    spark, odd_folder, empty_folder, name
):
    edge_case_df = QUERIES[name](spark, odd_folder)
    empty_df = QUERIES[name](spark, empty_folder)
    assert edge_case_df.collect()
    assert not empty_df.collect()
    assert empty_df.dtypes == edge_case_df.dtypes
