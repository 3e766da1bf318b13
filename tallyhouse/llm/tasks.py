"""Helpers for running vectorised code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.llm.arrays import run_offsets
from tallyhouse.runtime import (
    ScratchResult,
    create_app_scoped_folder,
    materialize,
    setting,
)
from tallyhouse.schemas import to_ddl
from tallyhouse.sources import files

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in small batches.
DEFAULT_BATCH_BYTES = 1 << 20

# Fixed per-row overhead, so that batches of empty rows are also bounded.
_ROW_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_package_shipped_to: weakref.WeakSet = weakref.WeakSet()

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the text cleaned by :func:`sanitise_text` and ``extra_columns``."""
    return docs.select(F.col("doc_id").cast("long"), sanitise_text(), *extra_columns)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application."""
    if spark.sparkContext in _package_shipped_to:
        return
    package_dir = Path(tallyhouse.__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_app_scoped_folder(spark, "library")
        files.create(spark, folder, "tallyhouse-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(files.uri(spark, f"{folder}/tallyhouse-tasks.zip"))
    _package_shipped_to.add(spark.sparkContext)


def configure_session_for_tasks(spark: SparkSession) -> None:
    """Configure a session to run tasks that use this package.

    Spark keeps several off-heap copies of each Arrow batch it sends to Python, so the batch size
    limit is lowered unless the session already sets it.
    """
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "6m")


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after configuring the session for this package."""
    configure_session_for_tasks(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], dict[str, np.ndarray | pa.Array]],
    columns: dict[str, str],
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Add ``columns`` by applying ``compute`` to each batch of ``source``, without a shuffle."""
    configure_session_for_tasks(rows.sparkSession)

    @F.arrow_udf(to_ddl(columns))
    def compute_udf(values: pa.Array) -> pa.Array:
        batch = pa.record_batch({"source": values})
        results = (
            compute(chunk["source"])
            for chunk in rebatch_by_size([batch], "source", batch_bytes)
        )
        output_batches = [
            pa.record_batch(result).select(list(columns)) for result in results
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    result = compute_udf(source)
    return rows.withColumns({name: result[name] for name in columns})


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Batches:
    """Regroup rows into batches of at most ``batch_bytes`` of ``column`` data, plus one row."""

    def assign_batch_ids() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        bytes_seen = 0
        for batch in batches:
            sizes = _sizes(batch[column]) + _ROW_BYTES
            yield batch, (bytes_seen + np.cumsum(sizes) - sizes) // batch_bytes
            bytes_seen += sizes.sum()

    return _regroup(assign_batch_ids())


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Yield one batch per run of consecutive rows with the same ``key``, which must be non-null."""
    return _regroup(
        (batch, batch[key].to_numpy(zero_copy_only=False)) for batch in batches
    )


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return 4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _regroup(keyed_batches: Iterable[tuple[pa.RecordBatch, np.ndarray]]) -> Batches:
    buffer, current_key = [], None
    for batch, keys in keyed_batches:
        bounds = run_offsets(keys)
        for start, end in zip(bounds, bounds[1:]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def store(rows: DataFrame, **metrics: Column) -> ScratchResult:
    """Materialize ``rows`` in shared scratch space, then clean up the upstream shuffle files."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), setting(
        spark, _PARQUET_CODEC_KEY, "zstd"
    ):
        return materialize(rows, **metrics)


def sample_by_id_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, independently of partitioning.

    Rows are prefiltered so that only about ``2 * max_rows`` are sorted. Rows with a null id are
    hashed on all their columns, and duplicate rows are dropped.
    """
    row_hash = F.when(F.isnull("doc_id"), F.xxhash64(*rows.columns)).otherwise(
        F.xxhash64("doc_id")
    )
    sample_key = F.pmod(row_hash, F.lit(1 << 62))
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    candidates = rows.filter(sample_key <= int(fraction * (1 << 62))).distinct()
    return candidates.orderBy(sample_key, *rows.columns).limit(max_rows)


def filter_by_computed_columns(
    docs: DataFrame,
    add_columns: Callable[[DataFrame], DataFrame],
    condition: Column | str,
) -> DataFrame:
    """Filter on ``condition`` over the columns from ``add_columns``, returning rows unchanged."""
    return (
        add_columns(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
