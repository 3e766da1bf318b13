"""Detect skewed keys and salt them to balance work across tasks."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import get_shuffle_partitions, run_concurrently

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 10_000

_BUCKETS_PER_PARTITION = 64
# Splits are hash-partitioned, so they must be much smaller than a partition to balance the load.
_SPLITS_PER_PARTITION = 8


def compute_salt_factors(
    rows: DataFrame, keys: Sequence[str], min_split_rows: int = 1
) -> Column | None:
    """Return the salt factor (number of splits) for each key, or None if there are no hot keys.

    A key is hot when it would fill more than half of an average shuffle partition. The result
    is an expression over ``keys`` that evaluates to 1 for other keys and applies to any DataFrame
    with those columns. Rows are counted by hash bucket instead of by key, which takes one narrow
    scan and a minimal shuffle, and bounds the result size by configuration alone.
    """
    num_partitions = get_shuffle_partitions(rows)
    sizes = _count_rows_per_bucket(rows, keys, num_partitions)
    return _build_salt_factor_column(
        _plan_bucket_splits(sizes, sizes.total() / num_partitions, min_split_rows),
        keys,
        num_partitions,
    )


def compute_join_salt_factors(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column | None]:
    """Return salt factors for both sides of a many-to-many join; see :func:`compute_salt_factors`.

    A join key such as the null order id can produce most of the output rows without being hot on
    either side. Such a key is salted on the side where it has more rows.
    """
    num_partitions = get_shuffle_partitions(left)
    count_tasks = (
        partial(_count_rows_per_bucket, df, keys, num_partitions)
        for df in (left, right)
    )
    sizes_by_side = run_concurrently(left.sparkSession, *count_tasks)
    factors_by_side = [
        _plan_bucket_splits(sizes, sizes.total() / num_partitions)
        for sizes in sizes_by_side
    ]

    # Assume that rows in excess of twice the average bucket size belong to a single key.
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    left_excess, right_excess = (
        sizes - Counter(dict.fromkeys(sizes, 2 * sizes.total() // num_buckets))
        for sizes in sizes_by_side
    )
    output_sizes = Counter(
        {
            bucket: left_excess[bucket] * right_excess[bucket]
            for bucket in left_excess & right_excess
        }
    )
    total_rows = output_sizes.total() + sum(sizes.total() for sizes in sizes_by_side)
    for bucket, num_splits in _plan_bucket_splits(
        output_sizes, total_rows / num_partitions
    ).items():
        larger_side_factors = (
            factors_by_side[0]
            if left_excess[bucket] >= right_excess[bucket]
            else factors_by_side[1]
        )
        larger_side_factors[bucket] = max(
            larger_side_factors.get(bucket, 1), num_splits
        )
    return [
        _build_salt_factor_column(factors, keys, num_partitions)
        for factors in factors_by_side
    ]


def _bucket(keys: Sequence[str], num_partitions: int) -> Column:
    return F.pmod(
        F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    ).cast("int")


def _count_rows_per_bucket(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> Counter:
    return Counter(dict(rows.groupBy(_bucket(keys, num_partitions)).count().collect()))


def _plan_bucket_splits(
    sizes: Counter, rows_per_partition: float, min_split_rows: int = 1
) -> dict[int, int]:
    rows_per_split = max(rows_per_partition / _SPLITS_PER_PARTITION, min_split_rows)
    return {
        bucket: math.ceil(size / rows_per_split)
        for bucket, size in sizes.items()
        if size > max(rows_per_partition / 2, MIN_HOT_ROWS)
    }


def _build_salt_factor_column(
    pieces: dict[int, int], keys: Sequence[str], num_partitions: int
) -> Column | None:
    if not pieces:
        return None
    factors_by_bucket = F.map_from_arrays(
        F.lit(list(pieces)), F.lit(list(pieces.values()))
    )
    return F.coalesce(
        F.try_element_at(factors_by_bucket, _bucket(keys, num_partitions)), F.lit(1)
    )


def assign_salt(rows: DataFrame, pieces: Column) -> Column:
    """Return a salt in the range ``[0, pieces)`` for each row.

    The salt depends only on the row's values and its input partition. This also spreads duplicate
    rows, and stays deterministic across task retries.
    """
    return F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), pieces).cast("int")


def repartition_for_write(
    rows: DataFrame, keys: Sequence[str], weighed_on: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` before a write, salting hot keys across several tasks.

    Splits have a minimum size to avoid small files. Pass ``weighed_on`` to measure key skew on a
    DataFrame that is cheaper to read than ``rows``.
    """
    salt_factors = compute_salt_factors(
        rows if weighed_on is None else weighed_on, keys, MIN_HOT_ROWS
    )
    salt = F.lit(0) if salt_factors is None else assign_salt(rows, salt_factors)
    return (
        rows.withColumn("_piece", salt)
        .hint("rebalance", *keys, "_piece")
        .drop("_piece")
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within :func:`get_broadcast_threshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= get_broadcast_threshold(rows)
