"""Read tables from a data folder using their declared schemas.

A data folder contains a ``<name>.parquet`` file or folder for each table. A warehouse is also
accepted as a data folder, so every report can run against one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import create_scratch_folder, create_local_df
from tallyhouse.schemas import COLUMNS, TIME_TYPES, WAREHOUSE_TABLES, to_ddl
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a plain data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def find_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, list[str]]:
    """Return the paths of each requested table that exists in the data folder."""
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(data_dir)
    snapshot = Warehouse(spark, data_dir).snapshot()
    paths_by_table = {}
    for name in names:
        if name in snapshot.tables:
            paths_by_table[name] = [
                snapshot.warehouse.path(batch) for batch in snapshot.batches(name)
            ]
        elif files.exists(spark, table_path(data_dir, name)):
            paths_by_table[name] = [table_path(data_dir, name)]
    return paths_by_table


def resolve_table_columns(
    spark: SparkSession, name: str, paths: Sequence[str]
) -> dict[str, str]:
    """Return a table's declared schema, preserving an export's date or timestamp ``order_date``."""
    date_type = None
    if name == "raw_orders":
        # Schema inference fails until the first file has arrived.
        with suppress(AnalysisException):
            date_type = dict(spark.read.parquet(*paths).dtypes).get("order_date")
    return COLUMNS[name] | (
        {"order_date": date_type} if date_type in TIME_TYPES else {}
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas. Warehouse tables come from a single snapshot."""
    snapshot = Warehouse(spark, data_dir).snapshot()

    def read(name: str) -> DataFrame:
        if name in snapshot.tables:
            return snapshot.table(name)
        path = table_path(data_dir, name)
        df = spark.read.schema(
            to_ddl(resolve_table_columns(spark, name, [path]))
        ).parquet(path)
        return df.selectExpr(*COLUMNS[name])

    return [read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder."""
    return read_tables(spark, data_dir, name)[0]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_local_df(spark, [], COLUMNS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a plain data folder as a stream, including files that arrive later."""
    reader = spark.readStream.schema(
        to_ddl(resolve_table_columns(spark, name, [table_path(data_dir, name)]))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    # The streaming file source rejects a single file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def sandbox(
    spark: SparkSession, data_dir: str | None = None, *, in_catalog: bool = False
) -> Warehouse:
    """Create a warehouse in scratch storage for running a job without modifying existing data.

    It is seeded with the warehouse tables in ``data_dir``, which are linked rather than copied.
    """
    schema = f"sandbox_{uuid.uuid4().hex}" if in_catalog else None
    location = create_scratch_folder(spark, "warehouse")
    if data_dir is not None:
        with Warehouse(spark, location).change() as txn:
            for name, paths in find_tables(spark, data_dir, WAREHOUSE_TABLES).items():
                txn.link(name, paths)
    return Warehouse(spark, location, schema)
