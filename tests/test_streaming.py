"""Streaming queries produce the expected results regardless of batching, ordering or crashes."""

from __future__ import annotations

from pathlib import Path
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.plans.load import run_load
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES
from tallyhouse.sources import files
from tallyhouse.sources.tables import sandbox, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import orders, queries
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.streaming.state import KeyedState
from tests.odd_shop import generate_edge_case_tables
from tests.small_shop import DETAILS, ORDERS, export
from tests.support import (
    assert_matches_sql,
    to_multiset,
    append_table_file,
    make_table_df,
    stopped_at,
    list_warehouse_paths,
    write_data_folder,
)

STREAM_SOURCE_TABLES = {
    "stream_order_ingest": ["raw_orders"],
    "stream_star_load": ["raw_orders"],
    "stream_order_line_join": ["raw_orders", "raw_order_details"],
    "stream_staged_orders": ["fact_orders"],
    "stream_monthly_revenue": ["fact_orders"],
    "stream_top_customers": ["fact_orders"],
    "stream_quality_monitor": ["raw_order_details"],
}


def run_stream_with_crashes(
    spark, folder: Path, query_name: str, source_tables: list[str]
):
    """Stream randomly ordered rows in three batches, yielding results after the first and last.

    The second batch crashes before its commit. The third crashes right after its commit, so
    that Spark replays a batch that has already been applied.
    """
    tables = generate_edge_case_tables()
    write_data_folder(
        folder,
        **{table: rows for table, rows in tables.items() if table not in source_tables},
    )
    warehouses: list[Warehouse] = []

    def get_or_create_sandbox(*args) -> Warehouse:
        if not warehouses:
            warehouses.append(sandbox(*args))
        return warehouses[0]

    def run_stream(batch_index: int | None = None):
        for table in source_tables if batch_index is not None else []:
            rows = Random(8).sample(tables[table], len(tables[table]))
            append_table_file(folder, table, rows[batch_index::3])
        with mock.patch.object(queries, "sandbox", get_or_create_sandbox):
            return discover_queries()[query_name](spark, str(folder))

    original_create_text = files.create_text

    def crash_after_third_batch(*args) -> None:
        original_create_text(*args)
        if '.batch": 2' in args[-1]:
            raise RuntimeError("planned crash")

    yield run_stream(0)
    with stopped_at(files, "create_text"):
        run_stream(1)
    with mock.patch.object(files, "create_text", crash_after_third_batch):
        with pytest.raises(Exception, match="planned crash"):
            run_stream(2)
    yield run_stream()


def test_customer_ids_and_activity_are_preserved_across_restarts(spark, tmp_path):
    initial_df, final_df = run_stream_with_crashes(
        spark, tmp_path, "stream_customer_dimension", ["raw_orders"]
    )
    activity_sql = """
        SELECT customer_name, state, city, min(customer_id) AS stored_id,
               count(src_pos) AS headers,
               min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
        FROM (SELECT * FROM dim_customers UNION ALL BY NAME SELECT * FROM raw_orders)
        GROUP BY ALL
    """
    assert_matches_sql(final_df.drop("customer_id"), activity_sql, str(tmp_path))
    assert to_multiset(
        initial_df.select("customer_id", *CUSTOMER_ATTRIBUTES)
    ) < to_multiset(final_df.select("customer_id", *CUSTOMER_ATTRIBUTES))

    max_existing_id = max(
        row[0] for row in generate_edge_case_tables()["dim_customers"]
    )
    assert final_df.filter("customer_id <> stored_id").isEmpty()
    new_ids = sorted(
        row.customer_id for row in final_df.filter("stored_id IS NULL").collect()
    )
    assert new_ids == list(
        range(max_existing_id + 1, max_existing_id + 1 + len(new_ids))
    )


def test_restarted_stream_keeps_initial_watermark(spark, warehouse, tmp_path):
    def append_header(position: int) -> None:
        header = (
            position,
            "A",
            "1-1-2024",
            "Ada",
            "North",
            "Port",
            "2024-01-01 00:00:00",
        )
        append_table_file(tmp_path, "raw_orders", [header])

    append_header(1)
    headers_df = stream_table(spark, str(tmp_path), "raw_orders", files_per_batch=1)
    orders.route_orders(WarehouseSink(warehouse), headers_df).awaitTermination()
    with warehouse.change() as change:
        change.append(
            "load_tracker",
            make_table_df(spark, "load_tracker", [(1, "2030-01-01 00:00:00")]),
        )

    sink = WarehouseSink(warehouse, "100 milliseconds", gather_every=3)
    query = orders.route_orders(sink, headers_df)
    try:
        append_header(2)
        append_header(3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("new_orders").columns == [*headers_df.columns, "parsed_date"]
    assert to_multiset(warehouse.table("new_orders").select("src_pos")) == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert len(warehouse.snapshot().batches("new_orders")) == 1


@pytest.mark.parametrize(
    "name",
    ["stream_customer_dimension", "stream_staged_orders", "stream_top_customers"],
)
def test_single_row_micro_batch_writes_state_incrementally(spark, tmp_path, name):
    customers = [(n, f"Customer {n}", "North", "Port") for n in range(2000)]
    facts = [(f"O-{n}", "2024-01-01", n, 1, 1, "2.00", "1.00") for n in range(2000)]
    folder = write_data_folder(tmp_path, dim_customers=customers, fact_orders=facts)
    warehouse = sandbox(spark, folder)
    with mock.patch.object(queries, "sandbox", return_value=warehouse):
        before = to_multiset(discover_queries()[name](spark, folder))
        existing_paths = list_warehouse_paths(warehouse)
        append_table_file(
            tmp_path, "fact_orders", [("O-77", "2024-01-01", 77, 1, 1, "9.00", "5.00")]
        )
        append_table_file(
            tmp_path,
            "raw_orders",
            [(1, "O-77", None, *customers[77][1:], "2024-01-01")],
        )
        after = to_multiset(discover_queries()[name](spark, folder))
    new_files = [
        path
        for path in list_warehouse_paths(warehouse) - existing_paths
        if path.suffix == ".parquet"
    ]
    assert (after - before).total() == 1
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) < 200


def test_state_is_compacted_when_size_doubles(spark):
    state = KeyedState("marks", ["id"])
    warehouse = sandbox(spark, in_catalog=True)
    row_counts = []
    for version, num_keys in enumerate((6, 2, 2, 2, 1)):
        with warehouse.change() as change:
            updates_df = spark.range(num_keys).selectExpr(
                "nullif(id, 0) AS id", f"{version} AS mark"
            )
            state.put(change, updates_df)
        row_counts.append(warehouse.table(state.table).count())
    state.publish(warehouse, "The latest marks.")
    expected = to_multiset([(None, 4), (1, 3), (2, 0), (3, 0), (4, 0), (5, 0)])
    assert row_counts == [6, 8, 10, 6, 7]
    assert (
        to_multiset(state.read(change))
        == to_multiset(warehouse.catalog.table("marks"))
        == expected
    )


@pytest.mark.parametrize("jobs", ["stream load stream load", "load stream load stream"])
def test_alternating_stream_and_batch_loads_do_not_duplicate_facts(
    spark, warehouse, tmp_path, jobs
):
    late_order = ("B-99", "03-04-2018", "Mina", None, "Delhi")
    batches = [
        (ORDERS[:3], DETAILS),
        ([], []),
        ([*ORDERS[3:], late_order], []),
        ([], []),
    ]
    for run_index, (job, (headers, lines)) in enumerate(zip(jobs.split(), batches)):
        source = export(tmp_path / "export", headers, lines, [], start=100 * run_index)
        if job == "load":
            run_load(spark, source, warehouse.location)
        else:
            with mock.patch.object(queries, "sandbox", return_value=warehouse):
                queries.stream_star_load(spark, source)
    facts_df = warehouse.table("fact_orders").select("order_id")
    assert to_multiset(facts_df) == to_multiset(
        line[:1] for line in DETAILS if line[0] != "B-7"
    )
