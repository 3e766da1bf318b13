"""Deduplication by key and row replication by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark plans this as a ``WindowGroupLimit``, which reduces every input partition to one row
    per key before the shuffle, so a hot key shuffles only one row from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def min_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the lexicographic minimum of ``columns`` for each key, with nulls last."""
    order_by = [F.asc_nulls_last(column) for column in columns]
    return first_per_key(df.select(key, *columns), [key], order_by)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Emit each row ``num_copies`` times, at least once. Large counts are chunked across tasks."""
    remaining_counts = F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    chunks = df.withColumn("_left", F.explode(remaining_counts))
    explode_sql = f"explode(sequence(1, least(_left, {_COPIES_PER_CHUNK}))) AS _copy"
    return chunks.hint("rebalance").selectExpr("*", explode_sql).drop("_left", "_copy")
