"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.runtime import setting, create_local_df
from tallyhouse.schemas import COLUMNS, MONEY, MONEY_TOTAL, to_ddl
from tallyhouse.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(10, 2),
}
_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
    MONEY: "DECIMAL(10,2)",
    MONEY_TOTAL: "DECIMAL(20,2)",
    "decimal(38,2)": "DECIMAL(38,2)",
}


def get_sample_folder(scale: str) -> str:
    """Return the generated data folder for a scale factor, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with a declared schema. Dates, timestamps and money may be strings."""
    return pa.table(
        {
            column: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[dtype])
            for index, (column, dtype) in enumerate(COLUMNS[name].items())
        }
    )


def make_table_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(COLUMNS[name]))


def make_df(spark: SparkSession, rows: Sequence[tuple], **columns: str) -> DataFrame:
    """Build a DataFrame with the given column names and types."""
    return create_local_df(spark, rows, columns)


def append_table_file(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append a Parquet part file to a table in a data folder."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all declared tables to a data folder. Omitted tables are written empty."""
    for name in COLUMNS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    """Assert that columns, types and rows match ``query`` run in DuckDB on a data folder."""
    expected = connect_duckdb(folder).sql(query)
    assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes] == list(
        zip(expected.columns, map(str, expected.types))
    )
    float_indices = {
        index for index, (_, dtype) in enumerate(actual_df.dtypes) if dtype == "double"
    }

    def drop_floats(row: Sequence) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in float_indices
        )

    actual_rows = actual_df.collect()
    expected_rows = expected.fetchall()
    actual_counts = to_multiset(map(drop_floats, actual_rows))
    expected_counts = to_multiset(map(drop_floats, expected_rows))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    expected_by_key = {drop_floats(row): row for row in expected_rows}
    for row in actual_rows:
        for index in float_indices:
            value, expected_value = row[index], expected_by_key[drop_floats(row)][index]
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-12, abs_tol=1e-12
            ), row


def collect_warehouse_rows(warehouse: Warehouse) -> dict[str, Counter]:
    """Collect the rows of every table in the current warehouse snapshot."""
    snapshot = warehouse.snapshot()
    return {name: to_multiset(snapshot.table(name)) for name in snapshot.tables}


@contextmanager
def stopped_at(target: object, name: str) -> Iterator[None]:
    """Patch function ``name`` on ``target`` to raise, and assert the block fails with that error."""
    failure_patch = mock.patch.object(
        target, name, side_effect=RuntimeError("planned crash")
    )
    with failure_patch, pytest.raises(Exception, match="planned crash"):
        yield


def list_warehouse_paths(warehouse: Warehouse) -> set[Path]:
    """Return every file and folder in a warehouse, including unreferenced ones."""
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*"))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of each Parquet write in the block. The list is populated on exit."""
    plans = []
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield plans
    for df in written_dfs:
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain("formatted")
        plans.append(buffer.getvalue())


@contextmanager
def counted_scans(spark: SparkSession) -> Iterator[Counter]:
    """Count the block's scans of each table in a data folder. The counter is populated on exit.

    Scans of scratch data are counted under the label of the scratch folder.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict[int, Any]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(200)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    scans = Counter()
    prior_executions = get_recent_executions()
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield scans
    for execution_id in get_recent_executions().keys() - prior_executions.keys():
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if node.name().startswith("Scan parquet"):
                scans.update(
                    re.findall(r"/(\w+)(?:\.parquet|-[\w-]+/rows)\]", node.desc())
                )


def count_rows_read(spark: SparkSession, job: Callable[[], Any]) -> int:
    """Run ``job`` and count the rows that its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = {
        stage for info in jobs for stage in info.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
