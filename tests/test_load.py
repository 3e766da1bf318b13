"""Test the incremental load and daily run on a small dataset with hand-computed results."""

from __future__ import annotations

import csv
import logging
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_first_timestamp, strict_date
from tallyhouse.plans import daily, load
from tallyhouse.plans.daily import QualityGateError, run_daily
from tallyhouse.plans.load import LoadRules, run_load
from tallyhouse.schemas import TIME_TYPES, WAREHOUSE_TABLES
from tallyhouse.sources.feeds import FEED_HEADERS, FEED_TABLES, conform_to_schema
from tallyhouse.sources.tables import read_table, sandbox, table_path
from tests.small_shop import (
    DETAILS,
    ORDERS,
    TARGETS,
    export,
    export_csv,
    write_feed_csv,
)
from tests.support import (
    to_multiset,
    collect_warehouse_rows,
    counted_scans,
    make_df,
    stopped_at,
    list_warehouse_paths,
)

LATER_ORDERS = [
    ("B-8", "02-06-2018", "Noor", "Goa", "Panaji"),
    ("B-9", "03-06-2018", None, "Goa", "Panaji"),
    ("B-10", "01-06-2018", "Late", "Goa", "Panaji"),
]
LATER_DETAILS = [
    ("B-8", "8.00", "1.00", 1, "Clothing", "Saree"),
    ("B-9", "900.00", "2.00", 1, "Toys", "Kites"),
    ("B-10", "10.00", "3.00", 1, "Toys", "Balls"),
]


@pytest.fixture
def source(tmp_path) -> str:
    return export(tmp_path / "export")


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Run the daily pipeline once to completion and return the warehouse and run result."""
    warehouse = sandbox(spark, in_catalog=True)
    source = export(tmp_path_factory.mktemp("export"))
    return warehouse, run_daily(
        spark, source, warehouse.location, warehouse.catalog.name
    )


def star(warehouse) -> dict:
    return {name: to_multiset(warehouse.table(name)) for name in WAREHOUSE_TABLES}


def test_initial_load_builds_star_schema(published):
    warehouse, result = published
    assert result.load.figures() == {
        "source_orders": 8,
        "invalid_dates": 2,
        "old_orders": 0,
        "new_orders": 6,
        "dim_customers": 4,
        "dim_products": 4,
        "dim_date": 5,
        "fact_orders": 7,
        "fact_sales_targets": 3,
    }
    cities = dict(
        warehouse.table("dim_customers").select("customer_id", "city").collect()
    )
    assert cities == {1: "Surat", 2: "Kochi", 3: "Amritsar", 4: "Panaji"}
    products = dict(
        warehouse.table("dim_products").select("product_id", "sub_category").collect()
    )
    assert products == {1: "Chairs", 2: "Phones", 3: "Saree", 4: "Stole"}
    periods = warehouse.table("fact_sales_targets").select("month", "year")
    assert to_multiset(periods) == to_multiset([(4, 2018), (18, 2018), (1, 2018)])
    assert to_multiset(warehouse.table("load_tracker")) == to_multiset(
        [(1, datetime(2018, 6, 1))]
    )


def test_daily_run_publishes_models_and_reports(published):
    warehouse, result = published
    read_catalog_table = warehouse.catalog.table
    assert result.gate.passed and not result.gate.checks["duplicate_orders"].passed
    assert to_multiset(read_catalog_table("monthly_revenue_view")) == to_multiset(
        [(2018, 6, 0, 0, 1), (2018, 5, Decimal("75.50"), 2, 2), (2018, 4, 690, 2, 5)]
    )
    assert dict(
        read_catalog_table("top_customers_view")
        .select("city", "total_profit")
        .collect()
    ) == {
        "Panaji": Decimal("5.25"),
        "Amritsar": 0,
        "Kochi": -100,
        "Surat": Decimal("-300.01"),
    }
    staged = dict(
        read_catalog_table("stg_fact_orders").select("order_id", "amount").collect()
    )
    assert staged == {"B-1": 300, "B-2": 50, "B-3": 100, "B-5": Decimal("75.50")}
    ranks = dict(
        read_catalog_table("top_revenue").select("revenue_rank", "amount").collect()
    )
    assert ranks == {1: 300, 2: 100, 3: Decimal("75.50"), 4: 50}


def test_incremental_loads_preserve_ids_and_append_only_new_rows(
    spark, warehouse, source, tmp_path
):
    run_load(spark, source, warehouse.location)
    export(tmp_path / "export", LATER_ORDERS, LATER_DETAILS, [], start=100)
    second_load = run_load(spark, source, warehouse.location)
    keys = second_load.appended["fact_orders"].rows.select(
        "order_id", "customer_id", "product_id"
    )
    assert to_multiset(keys) == to_multiset([("B-8", 5, 3), ("B-9", 4, 5)])
    assert (
        second_load.watermark,
        second_load.appended["fact_sales_targets"].count,
    ) == (date(2018, 6, 3), 0)

    export(tmp_path / "export", [], [], [("05-2018", "Toys", "5.00")], start=200)
    version = warehouse.snapshot().version
    assert run_load(spark, source, warehouse.location).figures()["old_orders"] == 9
    assert warehouse.snapshot().version == version


def test_target_period_can_be_parsed_from_label(spark, warehouse, source):
    run_load(spark, source, warehouse.location, rules=LoadRules(target_period="label"))
    periods = warehouse.table("fact_sales_targets").select("month", "year")
    assert to_multiset(periods) == to_multiset([(4, 2018), (4, 2018), (1, 2019)])


@pytest.mark.parametrize(
    ("dates", "unreadable_becomes"), [("lenient", None), ("impute", date(2018, 4, 2))]
)
def test_nonstandard_dates_are_parsed_or_imputed(
    spark, warehouse, tmp_path, dates, unreadable_becomes
):
    free_form_date_order = (
        "B-99",
        "Sunday, 8th of April 2018",
        "Noor",
        "Goa",
        "Panaji",
    )
    source = export(tmp_path, [*ORDERS, free_form_date_order])
    loaded = run_load(
        spark, source, warehouse.location, rules=LoadRules(dates)
    ).headers.rows
    order_dates = dict(loaded.select("order_id", "order_date").collect())
    assert (order_dates["B-7"], order_dates["B-99"]) == (
        date(2018, 4, 13),
        date(2018, 4, 8),
    )
    assert order_dates.get(None) == unreadable_becomes


def test_csv_source_matches_parquet_source(spark, warehouse, published, tmp_path):
    paths = {feed: str(tmp_path / f"List of {feed}.csv") for feed in FEED_HEADERS}
    for (feed, path), rows in zip(paths.items(), (ORDERS, DETAILS, TARGETS)):
        with open(path, "w", newline="") as file:
            csv.writer(file).writerows([list(FEED_HEADERS[feed]), *rows])
    run_load(spark, paths, warehouse.location, source_format="csv")
    assert star(warehouse) == star(published[0])


def test_catalog_source_matches_parquet_source(spark, warehouse, published, source):
    spark.sql("CREATE SCHEMA exports")
    for name in FEED_TABLES.values():
        spark.catalog.createTable(f"exports.{name}", table_path(source, name))
    run_load(spark, "exports", warehouse.location, source_format="catalog")
    assert star(warehouse) == star(published[0])


def test_conform_to_schema_accepts_padded_csv_column_names(spark):
    rows = [("Apr-18", "Toys", 12.5, "draft")]
    columns = {
        " Month of Order Date": "string",
        "Category ": "string",
        "target": "double",
    }
    raw_targets = make_df(spark, rows, **columns, Note="string")
    assert to_multiset(conform_to_schema(raw_targets, "targets")) == to_multiset(
        [(None, "Apr-18", "Toys", Decimal("12.50"))]
    )
    with pytest.raises(ValueError, match="target"):
        conform_to_schema(raw_targets.drop("target"), "targets")


def test_retries_after_failure_at_each_step_match_single_run(spark, published, source):
    warehouse = sandbox(spark, in_catalog=True)

    def run_pipeline() -> None:
        run_daily(spark, source, warehouse.location, warehouse.catalog.name)

    with stopped_at(load, "record_watermark"):
        run_pipeline()
    assert collect_warehouse_rows(warehouse) == {}
    for step in ("run_gate", "refresh_reports"):
        with stopped_at(daily, step):
            run_pipeline()
        assert warehouse.snapshot().tables.keys() == set(WAREHOUSE_TABLES)
    with stopped_at(daily, "publish_revenue_ranking"):
        run_pipeline()
    run_pipeline()
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(published[0])
    assert warehouse.catalog.table("top_revenue").count() == 4


def test_failed_quality_gate_keeps_loaded_data_and_previous_reports(
    spark, published, source, tmp_path, caplog
):
    warehouse = sandbox(spark, in_catalog=True)
    run_daily(spark, source, warehouse.location, warehouse.catalog.name)
    null_profit_details = [("B-8", "8.00", None, 1, "Clothing", "Saree")]
    export(tmp_path / "export", LATER_ORDERS[:1], null_profit_details, [], start=100)

    with pytest.raises(QualityGateError, match="null_measures"), caplog.at_level(
        logging.WARNING
    ):
        run_daily(spark, source, warehouse.location, warehouse.catalog.name)

    assert "null_measures on fact_orders failed" in caplog.text
    assert "duplicate_orders on fact_orders failed" in caplog.text
    assert warehouse.catalog.table("fact_orders").count() == 8
    assert warehouse.catalog.table("load_tracker").count() == 2
    for name in (
        "stg_fact_orders",
        "top_revenue",
        "monthly_revenue_view",
        "top_customers_view",
    ):
        assert to_multiset(warehouse.catalog.table(name)) == to_multiset(
            published[0].catalog.table(name)
        )


def test_empty_csv_batch_writes_nothing_and_rejects_are_not_duplicated(
    spark, warehouse, tmp_path
):
    source = write_feed_csv(
        Path(export_csv(tmp_path / "in")), "orders", "wide.csv", [("x",) * 6]
    )
    run_load(spark, source, warehouse.location, source_format="csv")
    before = warehouse.snapshot().version, list_warehouse_paths(warehouse)
    run_load(spark, source, warehouse.location, source_format="csv")
    assert (warehouse.snapshot().version, list_warehouse_paths(warehouse)) == before

    write_feed_csv(tmp_path / "in", "orders", "wider.csv", [("y",) * 7])
    run_load(spark, source, warehouse.location, source_format="csv")
    rejected = warehouse.table("rejected_orders").select("rejected_record")
    assert to_multiset(rejected) == to_multiset([("x,x,x,x,x,x",), ("y,y,y,y,y,y,y",)])


def test_load_leaves_only_order_headers_in_checkpoint_dir(spark, warehouse, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    run_load(spark, export_csv(tmp_path), warehouse.location, source_format="csv")
    assert [
        path.name.split("-")[0] for path in set(checkpoint_dir.iterdir()) - before
    ] == ["headers"]


def write_typed_export(spark, folder: Path, order_date_expr: str) -> str:
    """Export the test dataset, applying ``order_date_expr`` to the parsed order dates."""
    orders = read_table(spark, export(folder / "text"), "raw_orders")
    parsed = orders.withColumn("order_date", strict_date("order_date"))
    typed = parsed.withColumn("order_date", F.expr(order_date_expr))
    typed.write.parquet(table_path(str(folder), "raw_orders"))
    for name in ("raw_order_details", "raw_sales_targets"):
        shutil.copytree(
            table_path(str(folder / "text"), name), table_path(str(folder), name)
        )
    return str(folder)


@pytest.mark.parametrize("kind", TIME_TYPES)
@pytest.mark.parametrize("dates", ["strict", "lenient"])
def test_typed_date_source_matches_string_date_source(
    spark, warehouse, published, tmp_path, kind, dates
):
    source = write_typed_export(spark, tmp_path, f"CAST(order_date AS {kind})")
    run_load(spark, source, warehouse.location, rules=LoadRules(dates))
    assert star(warehouse) == star(published[0])


def test_watermark_preserves_timestamp_precision(spark, warehouse, tmp_path):
    results = []
    for run_index, micros in enumerate((5, 5, 6)):
        order_date_expr = (
            f"CAST(order_date AS timestamp_ntz) + INTERVAL {micros} MICROSECONDS"
        )
        source = write_typed_export(spark, tmp_path / str(run_index), order_date_expr)
        results.append(run_load(spark, source, warehouse.location))
    assert [result.headers.count for result in results] == [6, 0, 1]
    assert results[2].watermark == datetime(2018, 6, 1, microsecond=6)
    assert warehouse.table("dim_date").count() == 5
    timestamp_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.25' AS value")
    assert (
        timestamp_df.select(day_first_timestamp("value")).first()[0]
        == timestamp_df.first()[0]
    )


def test_future_orders_are_quarantined_once_without_blocking_later_loads(
    spark, warehouse, tmp_path
):
    future_order = ("B-99", "01-06-2081", "Zed", "Goa", "Panaji")
    source = export(tmp_path, [*ORDERS, future_order, future_order])
    rules = LoadRules(hold_future=True)
    first_load = run_load(spark, source, warehouse.location, rules=rules)
    assert (
        first_load.figures()["held_orders"],
        first_load.figures()["old_orders"],
    ) == (2, 0)
    export(tmp_path, LATER_ORDERS, LATER_DETAILS, [], start=100)
    assert run_load(spark, source, warehouse.location, rules=rules).watermark == date(
        2018, 6, 3
    )
    expected = [(position, *future_order, datetime(2018, 7, 1)) for position in (8, 9)]
    assert to_multiset(warehouse.table(load.HELD_ORDERS_TABLE)) == to_multiset(expected)
    assert warehouse.table("dim_customers").filter("customer_name = 'Zed'").isEmpty()


@pytest.mark.parametrize(("others", "loaded", "days"), [(ORDERS, 6, 5), ([], 0, 0)])
def test_future_date_check_scans_source_once(
    spark, warehouse, tmp_path, others, loaded, days
):
    null_id_order = (None, "1/6/2081", None, None, None)
    source = export(tmp_path, [null_id_order, null_id_order, *others])
    with counted_scans(spark) as scans:
        result = run_load(
            spark, source, warehouse.location, rules=LoadRules(hold_future=True)
        )
    expected = [(position, *null_id_order, datetime(2018, 7, 1)) for position in (0, 1)]
    assert to_multiset(warehouse.table(load.HELD_ORDERS_TABLE)) == to_multiset(expected)
    assert result.headers.count == result.headers.rows.count() == loaded
    assert warehouse.table("dim_date").count() == days
    assert scans["raw_orders"] == 1


def test_future_order_is_quarantined_even_if_older_than_watermark(
    spark, warehouse, tmp_path
):
    source = export(tmp_path, [("B-99", "01-06-2081", "Zed", "Goa", "Panaji")])
    with warehouse.change() as txn:
        load.record_watermark(txn, datetime(2090, 1, 1))
    result = run_load(
        spark, source, warehouse.location, rules=LoadRules(hold_future=True)
    )
    assert (result.headers.count, warehouse.table(load.HELD_ORDERS_TABLE).count()) == (
        0,
        1,
    )
