"""Tests for staging, the ranking view, materialized reports and their data quality checks."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from tallyhouse.models import staging
from tallyhouse.models.ranking import publish_revenue_ranking
from tallyhouse.models.staging import rebuild_staging
from tallyhouse.models.stored_reports import (
    MONTHLY_REVENUE,
    REPORTS,
    create_reports,
    refresh_reports,
    refresh_monthly_report,
)
from tallyhouse.plans.daily import publish_models
from tallyhouse.plans.setup import set_up_warehouse
from tallyhouse.quality.checks import QualityError
from tallyhouse.quality.gate import run_gate
from tallyhouse.schemas import COLUMNS
from tallyhouse.sources.tables import sandbox
from tests.support import make_table_df


def facts(spark, *rows: tuple[str, str, str]):
    """Build facts for customer 1 and product 1 from (order_id, order_date, amount) tuples."""
    fact_rows = [
        (order_id, order_date, 1, 1, 1, amount, "1.00")
        for order_id, order_date, amount in rows
    ]
    return make_table_df(spark, "fact_orders", fact_rows)


@pytest.fixture
def shop(spark):
    warehouse = sandbox(spark, in_catalog=True)
    tables = {
        "dim_customers": make_table_df(
            spark, "dim_customers", [(1, "Ada", "North", "Port")]
        ),
        "dim_products": make_table_df(spark, "dim_products", [(1, "Toys", "Kites")]),
        "dim_date": make_table_df(
            spark, "dim_date", [("2024-01-05", 1, 2024), ("2024-02-05", 2, 2024)]
        ),
        "fact_orders": facts(
            spark, ("A", "2024-01-05", "10"), ("B", "2024-02-05", "20")
        ),
    }
    set_up_warehouse(warehouse, tables)
    return warehouse


def get_revenue_by_month(warehouse) -> dict:
    report = warehouse.catalog.table(MONTHLY_REVENUE.table)
    return dict(report.select("month", "total_revenue").collect())


def test_staging_is_empty_with_expected_schema_when_fact_table_is_missing(warehouse):
    with warehouse.change() as txn:
        rebuild_staging(txn)
    staged = warehouse.table("stg_fact_orders")
    assert staged.isEmpty() and dict(staged.dtypes) == COLUMNS["fact_orders"]


def test_ranking_reflects_staging_rebuild_and_gives_ties_unique_ranks(spark, shop):
    with shop.change() as txn:
        rebuild_staging(txn)
    assert publish_revenue_ranking(shop).count() == 2

    tied_orders = facts(spark, ("T", "2024-01-05", "15")).selectExpr(
        "* EXCEPT (order_id)", "explode(sequence(1, 25000)) AS order_id"
    )
    with shop.change() as txn:
        txn.append("fact_orders", tied_orders)
        rebuild_staging(txn)
    ranked = sorted(
        shop.catalog.table("top_revenue").select("revenue_rank", "amount").collect()
    )
    assert ranked == list(enumerate([20, *[15] * 25_000, 10], start=1))


def test_materialized_reports_are_unchanged_until_refreshed(spark, shop):
    with shop.change() as txn:
        create_reports(txn)
    with shop.change() as txn:
        txn.append("fact_orders", facts(spark, ("C", "2024-02-05", "5")))
        create_reports(txn)
    assert get_revenue_by_month(shop) == {1: 10, 2: 20}
    with shop.change() as txn:
        refresh_reports(txn)
    assert get_revenue_by_month(shop) == {1: 10, 2: 25}
    for report in REPORTS:
        table_metadata = spark.catalog.getTable(shop.catalog.qualify(report.table))
        assert table_metadata.description == report.comment


def test_incremental_refresh_recomputes_only_given_months(spark, shop):
    with shop.change() as txn:
        refresh_monthly_report(txn, [])
        txn.append(
            "fact_orders",
            facts(spark, ("C", "2024-01-05", "1"), ("D", "2024-02-05", "2")),
        )
    for _ in range(2):
        with shop.change() as txn:
            refresh_monthly_report(txn, [date(2024, 2, 1)])
        assert get_revenue_by_month(shop) == {1: 10, 2: 22}


def test_failed_staging_check_publishes_nothing(shop):
    duplicate_rows_patch = mock.patch.object(
        staging, "stage_orders", lambda df: df.union(df)
    )
    version = shop.snapshot().version
    with duplicate_rows_patch, pytest.raises(QualityError, match="unique_order_id"):
        publish_models(shop)
    assert shop.snapshot().version == version


@pytest.mark.parametrize(
    ("repeats", "unnamed", "within"), [(1, 50, True), (2, 51, False)]
)
def test_warnings_trigger_above_threshold_without_failing_quality_gate(
    spark, shop, repeats, unnamed, within
):
    lines = [(str(max(n, repeats)), "2024-01-05", "1") for n in range(10)]
    with shop.change() as txn:
        txn.replace("fact_orders", facts(spark, *lines))
        txn.append(
            "dim_customers",
            make_table_df(spark, "dim_customers", [(2, None, "", "")] * unnamed),
        )
    gate_result = run_gate(shop.snapshot()).require()
    assert gate_result.checks["duplicate_orders"].passed is within
    assert gate_result.checks["null_customers"].passed is within
