"""Tests for warehouse commits, the catalog and scratch space."""

from __future__ import annotations

import shutil
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.setup import set_up_warehouse
from tallyhouse.runtime import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
    run_concurrently,
)
from tallyhouse.schemas import COLUMNS, WAREHOUSE_TABLES
from tallyhouse.sources import files
from tallyhouse.sources.catalog import CatalogSchema
from tallyhouse.sources.tables import read_table, sandbox
from tallyhouse.sources.warehouse import WriteConflictError, Warehouse
from tests.support import to_multiset, collect_warehouse_rows, make_table_df, stopped_at


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    with warehouse.change() as change:
        change.append("a", spark.range(2))
    with stopped_at(files, "create_text"), warehouse.change() as change:
        change.replace("a", spark.range(5))
        change.append("b", spark.range(5))
        assert ids(change.table("a")) == [0, 1, 2, 3, 4]
        assert ids(warehouse.table("a")) == [0, 1]
    assert collect_warehouse_rows(warehouse) == {"a": to_multiset([(0,), (1,)])}
    assert len(warehouse.unused_folders()) == 2


def test_snapshot_remains_readable_after_overwrite(spark, warehouse):
    with warehouse.change() as change:
        change.append("a", spark.range(2))
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as change:
        change.replace("a", change.table("a").selectExpr("id + 10 AS id"))
    assert (ids(old_snapshot.table("a")), ids(warehouse.table("a"))) == (
        [0, 1],
        [10, 11],
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as outer_change:
        outer_change.append("a", spark.range(1))
        with warehouse.change() as inner_change:
            inner_change.append("b", spark.range(1))
    with pytest.raises(WriteConflictError), warehouse.change() as outer_change:
        outer_change.append("a", spark.range(5, 6))
        outer_change.append("b", spark.range(5, 6))
        with warehouse.change() as inner_change:
            inner_change.append("b", spark.range(1, 2))
    assert (ids(warehouse.table("a")), ids(warehouse.table("b"))) == ([0], [0, 1])


def test_delete_rewrites_only_affected_batches(spark, warehouse):
    with warehouse.change() as change:
        for start in (0, 3, 6):
            change.append("a", spark.range(start, start + 3))
        first, second, third = change.batches("a")
        assert change.delete_where("a", F.col("id") == 4) == 1
        assert change.batches("a")[:2] == [first, third]
    assert ids(warehouse.table("a")) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert warehouse.unused_folders() == [warehouse.path(second)]


def test_latest_commit_lookup_is_logarithmic(spark, warehouse):
    for version in range(1, 71):
        with warehouse.change() as change:
            change.notes["number"] = version
        with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
            assert Warehouse(spark, warehouse.location).snapshot().notes == {
                "number": version
            }
        assert exists_spy.call_count <= 2 * version.bit_length() + 1


def test_missing_table_uses_declared_schema_or_raises(warehouse):
    assert dict(warehouse.table("fact_orders").dtypes) == COLUMNS["fact_orders"]
    with pytest.raises(LookupError):
        warehouse.table("fact_order")


def test_copied_warehouse_is_self_contained_and_readable_as_data_folder(
    spark, warehouse, tmp_path
):
    dates_df = make_table_df(spark, "dim_date", [("2024-01-02", 1, 2024)])
    set_up_warehouse(warehouse, {"dim_date": dates_df})
    copy_path = shutil.copytree(
        warehouse.location.removeprefix("file:"), str(tmp_path / "copy")
    )
    assert all(
        "/copy/" in path
        for path in Warehouse(spark, copy_path).table("dim_date").inputFiles()
    )
    with sandbox(spark, copy_path).change() as change:
        assert change.delete_where("dim_date", F.lit(True)) == 1
    assert to_multiset(read_table(spark, copy_path, "dim_date")) == to_multiset(
        dates_df
    )


def test_linked_table_supports_partitioning(spark, tmp_path):
    dates_df = make_table_df(
        spark, "dim_date", [("2024-01-02", 1, 2024), ("2024-02-02", 2, 2024)]
    )
    dates_df.write.partitionBy("month").parquet(str(tmp_path / "dim_date.parquet"))
    with sandbox(spark, str(tmp_path)).change() as change:
        change.append("dim_date", dates_df)
        assert change.delete_where("dim_date", F.col("month") == 1) == 2
    assert to_multiset(change.table("dim_date")) == to_multiset(
        dates_df.filter("month = 2").collect() * 2
    )


def test_setup_is_idempotent(spark):
    warehouse = sandbox(spark, in_catalog=True)
    existing_tables = {
        "load_tracker": make_table_df(spark, "load_tracker", [(1, None), (2, None)])
    }
    set_up_warehouse(warehouse, existing_tables)
    set_up_warehouse(
        Warehouse(spark, warehouse.location, warehouse.catalog.name), existing_tables
    )
    assert warehouse.snapshot().version == 1
    assert ids(warehouse.catalog.table("load_tracker")) == [1, 2]
    for name in WAREHOUSE_TABLES:
        assert dict(warehouse.catalog.table(name).dtypes) == COLUMNS[name]


def test_catalog_publishes_all_tables_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's 100% shop"), "switching")

    def overwrite_tables(value: int) -> None:
        with warehouse.change() as change:
            for name in "ab":
                change.replace(name, spark.range(value, value + 1))

    def read_published_ids() -> list[int]:
        return ids(
            spark.sql("SELECT * FROM switching.a UNION ALL SELECT * FROM switching.b")
        )

    overwrite_tables(1)
    with stopped_at(CatalogSchema, "switch_to"):
        overwrite_tables(2)
    assert read_published_ids() == [1, 1]
    warehouse.publish()
    assert read_published_ids() == [2, 2]
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), "switching")


def test_scratch_space_uses_checkpoint_dir_and_supports_scoped_cleanup(spark):
    long_lived_folder = create_scratch_folder(spark, "lasting")
    with short_lived_scratch(spark):
        (materialized,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        path = materialized.rows.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert files.exists(spark, long_lived_folder) and not files.exists(spark, path)


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
