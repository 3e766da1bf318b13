"""End-to-end CLI tests covering scheduled and manual workflows."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from tallyhouse.cli import EXIT_NO_NEW_DATA, EXIT_QUALITY_FAILED, main
from tests.small_shop import ORDERS, export_csv, write_feed_csv


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.location])


def test_warehouse_failing_quality_checks_is_published_only_after_repair(
    spark, run, odd_folder
):
    daily_args = ("daily", "--source", odd_folder, "--schema", "repaired")
    assert run("setup", "--copy-from", odd_folder) == 0
    assert run("check", "--source", odd_folder) == 0
    assert run(*daily_args) == EXIT_QUALITY_FAILED
    assert run("check", "--source", odd_folder) == EXIT_NO_NEW_DATA
    assert run("gate") == EXIT_QUALITY_FAILED
    assert not spark.catalog.tableExists("repaired.top_revenue")

    assert run("repair", "gate", "dates") == 0
    assert spark.table("repaired.fact_orders").filter("amount IS NULL").isEmpty()
    assert run(*daily_args) == 0
    assert not spark.table("repaired.top_revenue").isEmpty()


def test_corrections_apply_csv_files_in_arrival_order(run, warehouse, tmp_path):
    source = export_csv(tmp_path / "in")
    run("deliveries", "--source", source)
    write_feed_csv(
        tmp_path / "in",
        "orders",
        "a correction.csv",
        [("B-2", "09-04-2018", *ORDERS[1][2:])],
    )
    os.utime(f"{source}/orders/all.csv", (86_400, 86_400))
    for job in ("upsert", "history", "backfill", "quarantine"):
        assert run("correct", job, "--source", source, "--format", "csv") == 0
    facts_df, history_df = map(warehouse.table, ("fact_orders", "order_header_history"))
    assert (
        facts_df.count(),
        facts_df.filter("order_id = 'B-2'").first().order_date.day,
    ) == (7, 9)
    first, second = history_df.filter("order_id = 'B-2'").orderBy("version").collect()
    assert (first.valid_from, second.order_date.day) == (datetime(1970, 1, 2), 9)
