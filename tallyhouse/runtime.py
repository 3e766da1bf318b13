"""Shared Spark utilities: session setup, scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import to_ddl
from tallyhouse.sources.files import TemporaryFolder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A run consists of many short stages. These three settings reduce the per-stage overhead
    # of query planning and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap file listing parallelism; Spark would otherwise launch one task per batch folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_scratch_scope: ContextVar[str | None] = ContextVar("short_lived_scratch", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder accessible to all executors and return its path.

    It is deleted when the enclosing :func:`short_lived_scratch`, if any, or the application exits.
    """
    return _create_temp_folder(spark, prefix).location


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    scope = _scratch_scope.get()
    return TemporaryFolder(
        spark, scope or _get_scratch_root(spark), prefix, nested=bool(scope)
    )


def create_app_scoped_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return TemporaryFolder(spark, _get_scratch_root(spark), prefix).location


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch folders to this context and delete them on exit."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "scope")
    token = _scratch_scope.set(folder.location)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame backed by the written files, with its row count and observed metrics."""

    rows: DataFrame
    count: int
    figures: Mapping[str, Any]


@dataclass(frozen=True)
class ScratchResult(WriteResult):
    """A write result in scratch storage. ``discard`` deletes it early, invalidating ``rows``."""

    discard: Callable[[], None]


def write_rows(rows: DataFrame, folder: str, **metrics: Column) -> WriteResult:
    """Write Parquet to a new folder, computing the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.expr("count(*) AS _rows"), *aggregates).write.parquet(
        folder
    )
    observed_metrics = observation.get
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return WriteResult(written_df, observed_metrics.pop("_rows"), observed_metrics)


def materialize(rows: DataFrame, **metrics: Column) -> ScratchResult:
    """Materialize ``rows`` to shared scratch storage.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    folder = _create_temp_folder(rows.sparkSession, "step")
    result = write_rows(rows, f"{folder.location}/rows", **metrics)
    return ScratchResult(result.rows, result.count, result.figures, folder.discard)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: dict[str, str]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without triggering a Spark job."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
