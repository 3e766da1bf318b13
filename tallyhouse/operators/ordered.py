"""Row numbers, running totals and lag/lead over window partitions too large for one task.

A plain window sorts a whole group in one task. These operators range-partition a large group into
slices that are sorted independently. One summary row per slice propagates running totals and
lag/lead values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.joins import join_on
from tallyhouse.runtime import materialize

SLICE_COLUMN = "_slice"

# Spark keeps a row's position in its partition in the low bits of monotonically_increasing_id.
_POSITION_BITS = 33
# Each log-scale bucket is under 1% wide, and all 38-digit numbers fit in 23,000 buckets.
_BANDS_PER_E_FOLD = 128


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Number all rows consecutively from 1 in the given order.

    Range boundaries are sampled, so the sorted rows are materialized to keep the numbers stable
    across task retries. If ``row_count`` is given and too small to justify repartitioning, a
    plain window produces the same numbers.
    """
    if row_count is not None and row_count < skew.MIN_HOT_ROWS:
        row_number = (
            F.row_number()
            .over(Window.partitionBy("_all").orderBy(*order_by))
            .cast("long")
        )
        coalesced = df.coalesce(1).withColumn("_all", F.spark_partition_id())
        return coalesced.withColumn(output_col, row_number).drop("_all")
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = F.expr(f"int(shiftright({output_col}, {_POSITION_BITS}))")
    with_ids = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    materialized = materialize(with_ids, last=F.max(partition_id))
    max_partition_id = materialized.figures["last"] or 0
    sizes = (
        dict(materialized.rows.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max_partition_id)), initial=1
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return materialized.rows.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _POSITION_BITS)
    )


def slice_skewed_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    weighed_on: DataFrame | None = None,
) -> DataFrame:
    """Add the ``SLICE_COLUMN`` required by :func:`apply_sliced_window`.

    Only skewed groups are range-partitioned by ``order_by``; the others get a null slice and cost
    no more than a plain window. Pass ``weighed_on`` to measure skew on a DataFrame that is
    cheaper to read than ``df``.
    """
    unsliced = df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
    salt_factor = skew.compute_salt_factors(
        df if weighed_on is None else weighed_on, group_by
    )
    if salt_factor is None:
        return unsliced
    partitioned = df.filter(salt_factor > 1).repartitionByRange(*group_by, *order_by)
    sliced = materialize(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
    ).rows
    return unsliced.filter(salt_factor == 1).unionByName(sliced)


def apply_sliced_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window function columns over each sliced group, in ascending ``order_by`` order.

    ``running``, ``previous`` and ``following`` map output names to the inputs of inclusive running
    sums, ``lag`` and ``lead`` respectively. ``order_by`` must be unique within a group.
    ``SLICE_COLUMN`` must be non-decreasing in that order, or null for the entire group.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    df = df.withColumns({**running, **previous, **following, "_edge": F.lit(0)})

    sort_key = F.struct(*order_by)
    summaries = (
        df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*group_by, SLICE_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in running),
            *(F.max_by(name, sort_key).alias(name) for name in previous),
            *(F.min_by(name, sort_key).alias(name) for name in following),
        )
    )

    # Pad each slice with a start row summarizing all earlier slices and, if needed, an end row
    # with the next slice's first values. Standard window functions can then run per slice.
    summary_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    preceding_frame = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    start_rows = summaries.withColumns(
        {
            **{name: F.sum(name).over(preceding_frame) for name in running},
            **{name: F.lag(name).over(summary_window) for name in previous},
            "_edge": F.lit(-1),
        }
    )
    padded = df.unionByName(start_rows, allowMissingColumns=True)
    if following:
        end_rows = summaries.withColumns(
            {
                **{name: F.lead(name).over(summary_window) for name in following},
                "_edge": F.lit(1),
            }
        )
        padded = padded.unionByName(end_rows, allowMissingColumns=True)

    slice_window = Window.partitionBy(*group_by, SLICE_COLUMN).orderBy(
        "_edge", *order_by
    )
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = padded.withColumns(
        {
            **{name: F.sum(name).over(running_frame) for name in running},
            **{name: F.lag(name).over(slice_window) for name in previous},
            **{name: F.lead(name).over(slice_window) for name in following},
        }
    )
    return windowed.filter("_edge = 0").drop("_edge")


def compute_cumulative_weights(
    df: DataFrame,
    value_col: str,
    weight: Column,
    *,
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute the exact cumulative distribution of a non-null numeric column.

    Returns one row per group and distinct value of ``value_col``, with the aggregate ``weight``
    of its rows and ``ahead``, the total weight of all strictly preceding values. Ranks, medians
    and shares can be derived from it. Ties are aggregated before the shuffle, and the distinct
    values are sliced into log-scale buckets, which requires no sampling or materialization.
    """
    sort_value = F.col("_order").cast("double")
    bucket = F.zeroifnull(
        F.floor(F.signum(sort_value) * F.log1p(F.abs(sort_value)) * _BANDS_PER_E_FOLD)
    )
    value_weights = (
        df.groupBy(*group_by, value_col)
        .agg(weight.alias("weight"))
        .withColumn("_order", -F.col(value_col) if descending else F.col(value_col))
        .withColumn(SLICE_COLUMN, bucket)
    )
    totals = apply_sliced_window(
        value_weights, group_by, ["_order"], running={"_through": F.col("weight")}
    )
    return totals.select(
        *group_by, value_col, "weight", F.expr("_through - weight AS ahead")
    )


def compute_lower_medians(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact lower ``median``, at position ceil(n / 2) of n sorted values."""
    distribution = compute_cumulative_weights(
        df, value_col, F.count("*"), group_by=group_by
    )
    sizes = distribution.groupBy(*group_by).agg(F.sum("weight").alias("size"))
    lower_half = join_on(distribution, sizes, group_by, nulls_match=True).filter(
        "2 * ahead < size"
    )
    return lower_half.groupBy(*group_by).agg(F.max(value_col).alias("median"))
