"""Physical plans keep the properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.cli import discover_queries
from tallyhouse.models import queries as models
from tallyhouse.models.reports import aggregate_revenue_by_month
from tallyhouse.models.staging import stage_orders
from tallyhouse.plans.extract import filter_valid_dates
from tallyhouse.plans.load import load_new_orders
from tallyhouse.plans.star import append_orders, denormalize_facts
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.tables import read_table, read_tables
from tests.small_shop import export
from tests.support import to_multiset, counted_scans, make_table_df, written_plans


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_staging_pushes_down_filters_and_limits_groups_before_shuffle(
    spark, odd_folder, plan
):
    plan_text = plan(stage_orders(read_table(spark, odd_folder, "fact_orders")))
    assert re.search(r"PushedFilters: .*GreaterThan\(amount,0.00\)", plan_text)
    assert "row_number(), 1, Partial" in plan_text
    assert plan_text.count("hashpartitioning") == 1


def test_top_customers_by_state_limits_groups_before_shuffle(spark, odd_folder, plan):
    assert re.search(
        r"rank\(.*\), 10, Partial",
        plan(analytics.top_customers_by_state(spark, odd_folder)),
    )


def test_monthly_revenue_prunes_unused_fact_columns(spark, odd_folder, plan):
    plan_text = plan(
        aggregate_revenue_by_month(
            *read_tables(spark, odd_folder, "dim_date", "fact_orders")
        )
    )
    assert not re.search(
        r"ReadSchema: .*(order_id|product_id|quantity|profit)", plan_text
    )


def test_top_revenue_shuffles_only_bands_to_single_partition(spark, odd_folder, plan):
    exchange_inputs = re.findall(
        r"Input .*: (.*)\nArguments: SinglePartition",
        plan(models.top_revenue(spark, odd_folder)),
    )
    assert (
        len(exchange_inputs) == 1
        and "band" in exchange_inputs[0]
        and "amount" not in exchange_inputs[0]
    )


def test_dimensions_are_broadcast_only_within_the_threshold(
    spark, odd_folder, plan, configure
):
    tables = read_tables(
        spark, odd_folder, "fact_orders", "dim_customers", "dim_products"
    )
    assert "SortMergeJoin" not in plan(denormalize_facts(*tables))
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in plan(denormalize_facts(*tables))


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("incremental_load", {"raw_order_details": 2, "raw_orders": 1}),
        ("stream_star_load", {"raw_order_details": 2}),
        ("upsert_orders", {"raw_order_details": 3, "fact_orders": 3}),
        ("quality_gate", {"fact_orders": 2}),
        ("monthly_revenue", {"fact_orders": 1}),
    ],
)
def test_large_table_scan_counts_are_bounded(
    spark, as_if_large, odd_folder, name, most_scans
):
    with counted_scans(spark) as scans:
        discover_queries()[name](spark, odd_folder).collect()
    for table, scan_limit in most_scans.items():
        assert 1 <= scans[table] <= scan_limit


def test_large_load_shuffles_order_lines_once_without_category_columns(
    spark, configure, warehouse
):
    # The products can be broadcast, but the order ids cannot.
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    order_ids = ("A", None, *map(str, range(3000)))
    headers = [
        (1, order_id, "2024-04-01", "Ann", "Goa", "Panaji", None)
        for order_id in order_ids
    ]
    purchases = [
        (f"old {number}", product)
        for number in range(1000)
        for product in ("Kites", "Dolls")
    ]
    purchases += [("A", "Balls"), (None, "Dolls"), ("A", "Cars")]
    lines = [
        (position, order_id, "5", "1", 1, "Toys", product, None)
        for position, (order_id, product) in enumerate(purchases)
    ]
    existing_products = [(7, "Toys", "Cars"), (3, "Toys", "Cars")]
    with warehouse.change() as change:
        change.append(
            "dim_products", make_table_df(spark, "dim_products", existing_products)
        )
        orders_df = filter_valid_dates(make_table_df(spark, "raw_orders", headers))
        with written_plans() as plans:
            appended = append_orders(
                change, orders_df, make_table_df(spark, "raw_order_details", lines)
            )

    assert to_multiset(appended["dim_products"].rows) == to_multiset(
        [(8, "Toys", "Balls"), (9, "Toys", "Dolls")]
    )
    facts_df = appended["fact_orders"].rows.select("order_id", "product_id")
    assert to_multiset(facts_df) == to_multiset([("A", 8), (None, 9), ("A", 3)])
    line_shuffles = re.findall(r"\) Exchange\nInput .*profit.*", "".join(plans))
    assert len(line_shuffles) == 1 and "category" not in line_shuffles[0]


@pytest.mark.parametrize(
    ("old_orders", "live", "copies"), [(1, False, 0), (1, True, 1), (9000, False, 1)]
)
def test_large_load_materializes_order_lines_only_when_needed(
    spark, configure, warehouse, tmp_path, old_orders, live, copies
):
    # Neither the order ids nor the lines for products missing from dim_products can be broadcast.
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    order_ids = list(map(str, range(6000)))
    orders = [
        (order_id, "01-04-2018", "Ann", "Goa", "Panaji")
        for order_id in ("A", "A", *order_ids)
    ]
    orders += [(None, "02-04-2018", None, None, None)]
    orders += [("old", "01-01-1900", "Bo", "Goa", "Panaji")] * old_orders
    purchases = [
        ("old", "Kites"),
        ("old", "Cars"),
        ("stray", "Dolls"),
        ("A", None),
        (None, "Balls"),
    ]
    purchases += [(order_id, "Cars") for order_id in order_ids]
    lines = [
        (order_id, "5", "1", 1, "Toys", product) for order_id, product in purchases
    ]
    feeds = read_feeds(spark, export(tmp_path / "export", orders, lines))
    with warehouse.change() as change, counted_scans(
        spark
    ) as scans, written_plans() as plans:
        load_new_orders(change, feeds, live=live)

    expected_products = [(1, "Toys", None), (2, "Toys", "Balls"), (3, "Toys", "Cars")]
    assert to_multiset(warehouse.table("dim_products")) == to_multiset(
        expected_products
    )
    assert to_multiset(warehouse.table("dim_date")) == to_multiset(
        (date(2018, 4, day), 4, 2018) for day in (1, 2)
    )
    facts_df = warehouse.table("fact_orders").select(
        "order_id", "customer_id", "product_id"
    )
    edge_case_facts = [("A", 1, 1), ("A", 1, 1), (None, 2, 2)]
    assert to_multiset(facts_df) == to_multiset(
        [*edge_case_facts, *((order_id, 1, 3) for order_id in order_ids)]
    )
    assert (
        sum(
            "profit#" in plan_text and "customer_id" not in plan_text
            for plan_text in plans
        )
        == copies
    )
    assert 1 <= scans["headers"] <= 7
