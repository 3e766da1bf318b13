"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import pytest

from tallyhouse.analytics import estimates, queries
from tallyhouse.sources.tables import read_table
from tests.support import to_multiset, connect_duckdb, get_sample_folder


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else get_sample_folder("sf0.01")


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_incremental_summaries_count_each_customer_once(spark, warehouse, folder):
    facts = read_table(spark, folder, "fact_orders")
    for batch_filter in ("quantity = 1", "quantity IS DISTINCT FROM 1"):
        with warehouse.change() as txn:
            summaries = estimates.update_monthly_summaries(
                txn, facts.filter(batch_filter)
            )
    exact = connect_duckdb(folder).sql("""
        SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1], year, month, count(*),
               count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, year(order_date) AS year, month(order_date) AS month FROM fact_orders)
        WHERE order_date IS NOT NULL
        GROUP BY ROLLUP (year, month)
        """)
    expected = {row[:4]: row[4:] for row in exact.fetchall()}
    single_batch_result = queries.approx_unique_customers(spark, folder)
    for result in (estimates.estimate_distinct_counts(summaries), single_batch_result):
        rows = result.collect()
        assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
        for row in rows:
            assert_near(row.unique_customers, expected[row[:4]][0])
            assert_near(row.unique_orders, expected[row[:4]][1])


def test_daily_active_customer_estimates_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        WITH visits AS (
          SELECT DISTINCT order_date, customer_id FROM fact_orders WHERE customer_id IS NOT NULL
        ),
        days AS (
          SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                   AS day
          FROM visits
        )
        SELECT day, count(DISTINCT customer_id) FILTER (order_date > day - 30),
               count(DISTINCT customer_id)
        FROM days LEFT JOIN visits ON order_date BETWEEN day - 364 AND day
        GROUP BY day ORDER BY day
        """)
    result = sorted(queries.approx_active_customers(spark, folder).collect())
    for row, (day, exact_30d, exact_365d) in zip(result, exact.fetchall(), strict=True):
        assert row.as_of_date == day
        assert_near(row.active_30d, exact_30d)
        assert_near(row.active_365d, exact_365d)


def test_percentiles_are_order_values_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT date_trunc('month', day)::DATE AS month, list(value ORDER BY value)
        FROM (
          SELECT min(order_date) AS day, sum(amount) AS value FROM fact_orders
          WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL
          GROUP BY order_id
        )
        GROUP BY month ORDER BY month
        """)
    result = sorted(queries.approx_amount_quantiles(spark, folder).collect())
    for row, (month, values) in zip(result, exact.fetchall(), strict=True):
        assert (row.month_start, row.order_count) == (month, len(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.002) * len(values))]
            )


def test_heavy_hitters_are_detected_with_exact_counts(spark, folder):
    tables = {"order_id": "raw_order_details"}
    exact_sql = " UNION ALL ".join(
        f"SELECT '{column}', {column}::VARCHAR, count(*), sum(count(*)) OVER () AS total "
        f"FROM {tables.get(column, 'fact_orders')} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} QUALIFY count(*) * 100 >= total"
        for column in ("order_id", "customer_id", "product_id")
    )
    expected = connect_duckdb(folder).sql(exact_sql).fetchall()
    assert to_multiset(queries.approx_heavy_keys(spark, folder)) == to_multiset(
        expected
    )
