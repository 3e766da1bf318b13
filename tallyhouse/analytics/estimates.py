"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Change

SUMMARY_TABLE = "monthly_summaries"

# HyperLogLog sketches of 2^14 registers take 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a rank error of at most 1/10,000 of the row count.
_PERCENTILE_ACCURACY = 10_000


def update_monthly_summaries(transaction: Change, new_facts: DataFrame) -> DataFrame:
    """Merge newly loaded facts into the stored monthly summaries and return the result."""
    summaries = (
        new_facts.filter("order_date IS NOT NULL")
        .groupBy(
            F.year("order_date").alias("year"), F.month("order_date").alias("month")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
            # The prefix keeps the sketch from ignoring an empty id.
            F.hll_sketch_agg(F.expr("'#' || order_id"), _SKETCH_BITS).alias("orders"),
        )
    )
    if transaction.batches(SUMMARY_TABLE):
        combined_by_month = summaries.unionByName(
            transaction.table(SUMMARY_TABLE)
        ).groupBy("year", "month")
        summaries = combined_by_month.agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("customers").alias("customers"),
            F.hll_union_agg("orders").alias("orders"),
        )
    return transaction.replace(SUMMARY_TABLE, summaries).rows


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Roll up line counts and approximate distinct customers and orders by month, year and overall."""
    periods = summaries.rollup("year", "month").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain"
        ),
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS unique_customers"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS unique_orders"),
    )
    return periods.select("grain", *periods.drop("grain").columns)


def active_customers(
    facts: DataFrame, window_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Estimate distinct customers for every day over each rolling window in ``window_days``.

    Facts are aggregated to one sketch per day, and the date range is split into window-sized
    blocks. Each window is a suffix of one block plus a prefix of the next, so two cumulative
    sketch unions per block cover all days, regardless of window length.
    """
    activity = facts.dropna(subset=["order_date", "customer_id"]).selectExpr(
        "unix_date(order_date) AS day", "customer_id"
    )
    first_day, last_day = activity.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), -1)"
    ).collect()[0]
    date_spine = facts.sparkSession.range(first_day, last_day + 1).selectExpr(
        "int(id) AS day"
    )
    sketches = (
        activity.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
        .withColumn("span", F.explode(F.lit(list(window_days))))
        .withColumn("block", F.expr(f"(day - ({first_day})) div span"))
    )
    block_window = Window.partitionBy("span", "block")
    partial_sketches = sketches.withColumns(
        {
            "from_start": F.hll_union_agg("sketch").over(block_window.orderBy("day")),
            "to_end": F.hll_union_agg("sketch").over(
                block_window.orderBy(F.desc("day"))
            ),
        }
    ).selectExpr(
        "span", "stack(2, day, from_start, day + span - 1, to_end) AS (day, sketch)"
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE span = {days})) AS active_{days}d"
        for days in window_days
    )
    return (
        partial_sketches.filter(F.col("day") <= last_day)
        .groupBy(F.date_from_unix_date("day").alias("as_of_date"))
        .agg(*map(F.expr, estimate_exprs))
    )


def estimate_order_value_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of order totals, assigning each order to its earliest month."""
    orders = (
        facts.dropna(subset=["order_id", "order_date", "amount"])
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), F.sum("amount").alias("value"))
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_stats = orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", quantiles, _PERCENTILE_ACCURACY).alias("values"),
    )
    return monthly_stats.selectExpr(
        "month_start",
        "order_count",
        *(
            f"`values`[{index}] AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    tables_by_column: Mapping[str, DataFrame], min_percent: int = 1
) -> DataFrame:
    """Find values that make up at least ``min_percent`` percent of each column's non-null rows.

    The first pass finds all candidate values using a fixed number of counters. The second counts
    only those candidates, so neither pass shuffles more than a few hundred rows per task.
    """

    def find_column_heavy_hitters(column: str, table: DataFrame) -> DataFrame:
        values = table.select(column).dropna()
        candidates = values.stat.freqItems(
            [column], support=min_percent / 200
        ).collect()[0][0]
        candidate_key = F.when(
            F.col(column).isin(candidates), F.col(column).cast("string")
        )
        counts = values.groupBy(candidate_key.alias("key_value")).count()
        return counts.selectExpr(
            f"'{column}' AS key_column",
            "key_value",
            "count AS estimated_rows",
            "sum(count) OVER () AS total_rows",
        ).filter(
            f"key_value IS NOT NULL AND estimated_rows * 100 >= total_rows * {min_percent}"
        )

    spark = next(iter(tables_by_column.values())).sparkSession
    jobs = (
        partial(find_column_heavy_hitters, column, table)
        for column, table in tables_by_column.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))
