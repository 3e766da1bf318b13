"""Monthly revenue restatements caused by late-arriving lines, headers and order date changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import as_money, count_sum, money_sum
from tallyhouse.plans.extract import filter_valid_dates


def compute_point_in_time_revenue(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Compute each month's line count and revenue as of every date on which either changed.

    Each as-of date includes records that arrived by the end of that day, attributing lines to the
    month of their order's latest header. Totals are incremental: each order event retracts the
    order's previous contribution and adds the new one. Rows are pre-aggregated by order and day,
    so window partitions are bounded by the number of days, regardless of an order's line count.
    """
    as_of_date = F.col("arrived_at").cast("date").alias("as_of_date")
    header = F.struct("arrived_at", "src_pos", month_start("order_date").alias("month"))
    headers = filter_valid_dates(orders).select(
        "order_id", as_of_date, header.alias("header")
    )
    line_totals = details.groupBy("order_id", as_of_date).agg(
        F.expr("count(*) AS lines"), F.expr("sum(amount) AS amount")
    )
    events = (
        headers.unionByName(line_totals, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", "as_of_date")
        .agg(
            F.max("header")["month"].alias("month"),
            *_sum_count_and_money("lines", "amount"),
        )
    )

    order_window = Window.partitionBy("order_id").orderBy("as_of_date")
    order_state = F.struct(
        F.last("month", ignorenulls=True).over(order_window).alias("month"),
        F.sum("lines").over(order_window).alias("lines"),
        F.sum("amount").over(order_window).alias("amount"),
    )
    order_deltas = (
        events.withColumn("now", order_state)
        .withColumn("was", F.lag("now").over(order_window))
        .selectExpr(
            "as_of_date",
            "stack(2, now.month, now.lines, now.amount, was.month, -was.lines, -was.amount)"
            " AS (month_start, lines, amount)",
        )
    )
    net_deltas = (
        order_deltas.filter("month_start IS NOT NULL")
        .groupBy("month_start", "as_of_date")
        .agg(*_sum_count_and_money("lines", "amount"))
        .filter("lines <> 0 OR amount <> 0")
    )
    cumulative_window = Window.partitionBy("month_start").orderBy("as_of_date")
    return net_deltas.select(
        "month_start",
        "as_of_date",
        F.sum("lines").over(cumulative_window).alias("line_count"),
        as_money(F.sum("amount").over(cumulative_window)).alias("revenue"),
        F.col("amount").alias("revenue_change"),
        (F.col("as_of_date") > F.last_day("month_start")).alias("restated"),
    )


def _sum_count_and_money(count_col: str, money_col: str) -> tuple[Column, Column]:
    return count_sum(count_col).alias(count_col), money_sum(money_col).alias(money_col)
