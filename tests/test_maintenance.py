"""Test warehouse state after maintenance jobs, including interrupted and repeated runs."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.maintenance import corrections, repairs
from tallyhouse.maintenance.queries import remove_doubled_loads
from tallyhouse.models.reports import aggregate_revenue_by_month
from tallyhouse.plans.load import run_load
from tallyhouse.plans.star import CUSTOMERS, PRODUCTS, denormalize_facts
from tallyhouse.quality.gate import run_gate
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.tables import sandbox
from tests.small_shop import DETAILS, ORDERS, export
from tests.support import (
    to_multiset,
    collect_warehouse_rows,
    make_table_df,
    get_sample_folder,
    stopped_at,
)

JOBS = {
    "backfill": corrections.backfill_late_orders,
    "upsert": corrections.merge_orders,
    "history": corrections.rebuild_header_history,
    "merge": lambda txn, _: repairs.merge_members(txn, CUSTOMERS),
    "dates": lambda txn, _: repairs.complete_date_dimension(txn),
    "gate": lambda txn, _: repairs.repair_critical_failures(txn),
    "rollback": lambda txn, _: repairs.roll_back(txn, date(2023, 12, 31)),
}


def read_denormalized_facts(warehouse):
    return denormalize_facts(
        *map(warehouse.table, ("fact_orders", "dim_customers", "dim_products"))
    )


def count_files_per_month(warehouse) -> dict:
    per_month = (
        warehouse.snapshot().with_files("fact_orders").groupBy(F.month("order_date"))
    )
    return dict(per_month.agg(F.count_distinct("_folder", "_file")).collect())


def sales(spark, order_date: str | None, row_count: int):
    return make_table_df(
        spark,
        "fact_orders",
        [(f"O-{n}", order_date, n, 1, 1, "2.00", "1.00") for n in range(row_count)],
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(spark, odd_folder, job):
    warehouse = sandbox(spark, odd_folder)
    states = [collect_warehouse_rows(warehouse)]
    for _ in range(2):
        with warehouse.change() as txn:
            JOBS[job](txn, read_feeds(spark, odd_folder))
        states.append(collect_warehouse_rows(warehouse))
    assert states[0] != states[1] == states[2]


def test_backfill_and_upsert_resolve_correct_dimension_keys(spark, warehouse, tmp_path):
    source = export(tmp_path)
    run_load(spark, source, warehouse.location)
    before = to_multiset(read_denormalized_facts(warehouse))
    tracker = to_multiset(warehouse.table("load_tracker"))
    incoming_orders = [
        ("B-99", "03-04-2018", "Mina", None, "Delhi"),
        ("B-2", "09-04-2018", *ORDERS[0][2:]),
    ]
    export(tmp_path, incoming_orders, [], [], start=100)

    with warehouse.change() as txn:
        backfilled = to_multiset(
            corrections.backfill_late_orders(txn, read_feeds(spark, source))
        )
    assert [row[:3] for row in backfilled] == [("B-99", date(2018, 4, 3), "Mina")]
    assert to_multiset(read_denormalized_facts(warehouse)) == before + backfilled

    with stopped_at(corrections, "append_orders"), warehouse.change() as txn:
        corrections.merge_orders(txn, read_feeds(spark, source))
    assert to_multiset(read_denormalized_facts(warehouse)) == before + backfilled

    with warehouse.change() as txn:
        corrections.merge_orders(txn, read_feeds(spark, source))
    corrected = ("B-2", date(2018, 4, 9), *ORDERS[0][2:], *DETAILS[2][4:], 1, 50, -100)
    unchanged = Counter(
        {row: n for row, n in (before + backfilled).items() if row[0] != "B-2"}
    )
    assert to_multiset(read_denormalized_facts(warehouse)) == unchanged + to_multiset(
        [corrected]
    )
    assert warehouse.table("dim_date").count() == 7
    assert to_multiset(warehouse.table("load_tracker")) == tracker


def test_merging_dimension_members_preserves_denormalized_facts(spark, odd_folder):
    warehouse = sandbox(spark, odd_folder)
    before = to_multiset(read_denormalized_facts(warehouse))
    with warehouse.change() as txn:
        for dimension in (CUSTOMERS, PRODUCTS):
            assert (
                not repairs.merge_members(txn, dimension)
                .filter("status = 'merged'")
                .isEmpty()
            )
            assert set(to_multiset(txn.table(dimension.table)).values()) == {1}
    assert to_multiset(read_denormalized_facts(warehouse)) == before


def test_quality_gate_repair_quarantines_facts_without_data_loss(spark, odd_folder):
    warehouse = sandbox(spark, odd_folder)
    before = to_multiset(warehouse.table("fact_orders"))
    assert len(run_gate(warehouse.snapshot()).failures) == 3
    with warehouse.change() as txn:
        repairs.repair_critical_failures(txn)
    assert run_gate(warehouse.snapshot()).passed
    quarantined = warehouse.table(repairs.QUARANTINED_FACTS).drop("reason")
    assert (
        to_multiset(warehouse.table("fact_orders")) + to_multiset(quarantined) == before
    )


def test_report_reconciles_with_facts_after_date_dimension_backfill(spark, odd_folder):
    with sandbox(spark, odd_folder).change() as txn:
        repairs.complete_date_dimension(txn)
    facts = txn.table("fact_orders").filter("order_date IS NOT NULL")
    report = aggregate_revenue_by_month(txn.table("dim_date"), facts)
    assert (
        report.agg(F.sum("total_revenue")).first() == facts.agg(F.sum("amount")).first()
    )


def test_only_days_with_duplicate_loads_are_deduplicated(spark, warehouse):
    daily_batch = sales(spark, "2024-01-01", 9).union(sales(spark, "2024-01-01", 1))
    small_batch = sales(spark, "2024-01-02", 2)
    unique_line = sales(spark, "2024-01-01", 1).withColumn("quantity", F.lit(7))
    initial_facts = (
        daily_batch.union(unique_line)
        .union(small_batch)
        .union(small_batch)
        .union(sales(spark, None, 3))
    )
    with warehouse.change() as txn:
        for batch in (initial_facts, daily_batch, daily_batch):
            txn.append("fact_orders", batch)
        deduplicated_day = (date(2024, 1, 1), 3, 10, 8, 8, 20, 40, "removed")
        skipped_day = (date(2024, 1, 2), 2, 2, 2, 2, 2, 4, "too_few_orders")
        assert to_multiset(repairs.deduplicate_daily_loads(txn)) == to_multiset(
            [deduplicated_day, skipped_day]
        )
        assert to_multiset(repairs.deduplicate_daily_loads(txn)) == to_multiset(
            [skipped_day]
        )
    assert to_multiset(warehouse.table("fact_orders")) == to_multiset(initial_facts)


def test_duplicate_load_thresholds_are_configurable(spark, warehouse):
    with warehouse.change() as txn:
        for row_count in (10, 6):
            txn.append("fact_orders", sales(spark, "2024-01-01", row_count))
        for percent, action, expected_count in (
            (61, "too_few_lines", 16),
            (60, "removed", 10),
        ):
            report = repairs.deduplicate_daily_loads(
                txn, repairs.DoublingEvidence(percent, min_orders=6)
            )
            assert to_multiset(report) == to_multiset(
                [(date(2024, 1, 1), 2, 10, 6, 6, 6, 12, action)]
            )
            assert txn.table("fact_orders").count() == expected_count


def test_duplicate_load_in_smallest_sample_is_reported(spark):
    report_rows = remove_doubled_loads(spark, get_sample_folder("sf0.001")).collect()
    assert date(2023, 11, 18) in [row.order_date for row in report_rows]


def test_loads_after_repair_map_null_category_to_unknown_product(
    spark, warehouse, tmp_path
):
    for run_index, category in enumerate(["Unknown", None, None]):
        header = (
            f"K-{run_index}",
            f"0{run_index + 1}-04-2018",
            "Asha",
            "Goa",
            "Panaji",
        )
        line = (f"K-{run_index}", "1.00", "1.00", 1, category, "K")
        run_load(
            spark, export(tmp_path, [header], [line], [], run_index), warehouse.location
        )
        assert run_gate(warehouse.snapshot()).passed == (run_index != 1)
        with warehouse.change() as txn:
            repairs.repair_critical_failures(txn)
    assert to_multiset(warehouse.table("dim_products")) == to_multiset(
        [(1, "Unknown", "K")]
    )
    assert to_multiset(
        warehouse.table("fact_orders").select("product_id")
    ) == to_multiset([(1,)] * 3)


def test_rolled_back_loads_can_be_rerun(spark, warehouse, tmp_path):
    source = export(tmp_path, ORDERS[:3])
    run_load(spark, source, warehouse.location)
    after_first = collect_warehouse_rows(warehouse)
    export(tmp_path, ORDERS[3:], [], [], start=100)
    run_load(spark, source, warehouse.location)
    after_second = collect_warehouse_rows(warehouse)

    with warehouse.change() as txn:
        removed_counts = repairs.roll_back(txn, date(2018, 4, 30))
    assert removed_counts == {
        "fact_orders": 2,
        "dim_date": 3,
        "load_tracker": 1,
        "dim_customers": 2,
    }
    assert collect_warehouse_rows(warehouse) == {
        **after_first,
        "dim_products": after_second["dim_products"],
    }
    run_load(spark, source, warehouse.location)
    assert collect_warehouse_rows(warehouse) == after_second
