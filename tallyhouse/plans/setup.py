"""Initialize a warehouse and migrate tables from an existing one."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallyhouse.runtime import run_concurrently
from tallyhouse.schemas import WAREHOUSE_TABLES
from tallyhouse.sources.warehouse import Warehouse


def set_up_warehouse(
    warehouse: Warehouse, existing_tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Create any of the six warehouse tables that are missing, seeding them from ``existing_tables``.

    Tables already in the warehouse are left unchanged, so setup is idempotent.
    """
    with warehouse.change() as txn:
        missing_tables = [name for name in WAREHOUSE_TABLES if name not in txn.tables]
        for name in missing_tables:
            txn.create(name)
        copy_tasks = [
            partial(txn.append, name, df)
            for name, df in (existing_tables or {}).items()
            if name in missing_tables
        ]
        run_concurrently(warehouse.spark, *copy_tasks)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its data type, row count and null count."""

    def describe_table(table_name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [
            f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns
        ]
        stack_args = ", ".join(
            f"'{name}', '{dtype}', _rows, `{name}`" for name, dtype in df.dtypes
        )
        return df.selectExpr("count(*) AS _rows", *null_count_exprs).selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(null_count_exprs)}, {stack_args}) AS (column_name, data_type, row_count, null_count)",
        )

    return reduce(
        DataFrame.unionByName, (describe_table(name, df) for name, df in tables.items())
    )
