"""The monthly revenue report and the customer profit reports.

Both preserve the fan-out of a plain join: each duplicate dimension row counts its facts again.
Facts are pre-aggregated and then multiplied by the dimension row count, which avoids shuffling
raw facts by a potentially skewed date or customer key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_money, count_sum, money_sum
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES

TOP_N = 10


def aggregate_revenue_by_month(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct customers and order lines for each month of the date dimension.

    A single pass aggregates the facts both by day and by month and customer. The result matches
    :func:`build_monthly_report`, which uses incrementally maintained aggregates instead.
    """
    # Safe to broadcast: one row per calendar day.
    days = _count_rows_per_date(dim_date)
    lines = facts.selectExpr("order_date", "customer_id", "amount", "1 AS line")
    joined = lines.join(F.broadcast(days), "order_date").unionByName(
        days, allowMissingColumns=True
    )
    day_keys = ["year", "month", "order_date", "copies"]
    customer_keys = ["year", "month", "customer_id"]
    aggregated = joined.groupingSets(
        [day_keys, customer_keys], *day_keys, "customer_id"
    ).agg(F.expr("sum(amount) AS revenue"), F.expr("count(line) AS lines"))
    return aggregated.groupBy("year", "month").agg(
        money_sum(F.expr("revenue * copies")).alias("total_revenue"),
        F.count("customer_id").alias("unique_customers"),
        count_sum(F.expr("greatest(lines, 1) * copies")).alias("total_orders"),
    )


def aggregate_daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` and ``lines`` by order date."""
    return facts.groupBy("order_date").agg(
        F.expr("sum(amount) AS revenue"), F.expr("count(*) AS lines")
    )


def get_monthly_customers(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the distinct customers per month, from facts whose date is in the date dimension."""
    # Safe to broadcast: one row per calendar day.
    days = F.broadcast(_count_rows_per_date(dim_date))
    customer_facts = facts.filter("customer_id IS NOT NULL").join(days, "order_date")
    return customer_facts.select("year", "month", "customer_id").distinct()


def build_monthly_report(
    dim_date: DataFrame, daily_sales: DataFrame, customer_counts: DataFrame
) -> DataFrame:
    """Build the report from :func:`aggregate_daily_sales` and a monthly customer ``count``.

    ``total_orders`` counts lines, not orders, and a ``dim_date`` row without facts counts as one.
    """
    days = _count_rows_per_date(dim_date).join(daily_sales, "order_date", "left")
    daily_metrics = days.selectExpr(
        "year",
        "month",
        "revenue * copies AS revenue",
        "coalesce(lines, 1) * copies AS lines",
    )
    return (
        daily_metrics.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            count_sum("count").alias("unique_customers"),
            count_sum("lines").alias("total_orders"),
        )
    )


def sort_by_month_desc(report: DataFrame) -> DataFrame:
    """Sort a monthly report with the latest month first."""
    return report.orderBy(F.desc("year"), F.desc("month"))


def aggregate_customer_totals(facts: DataFrame) -> DataFrame:
    """Aggregate ``profit`` and ``lines`` by customer id. Also supports streaming DataFrames."""
    return facts.groupBy("customer_id").agg(
        F.expr("sum(profit) AS profit"), F.expr("count(*) AS lines")
    )


def profit_by_customer(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Join customers to :func:`aggregate_customer_totals`. All-null profits sum to null."""
    row_counts = customers.groupBy("customer_id", *CUSTOMER_ATTRIBUTES).agg(
        F.expr("count(*) AS copies")
    )
    return lookup_join(
        row_counts, totals, ["customer_id"], "inner", weighed_on=customers
    ).select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        as_money(F.expr("profit * copies")).alias("total_profit"),
        F.expr("lines * copies AS order_count"),
    )


def get_top_customers(
    customers: DataFrame, totals: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the ``limit`` most profitable customers."""
    return take_top_by_profit(profit_by_customer(customers, totals), limit)


def take_top_by_profit(profits: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top ``limit`` rows of :func:`profit_by_customer` by :func:`profit_sort_order`."""
    return profits.orderBy(*profit_sort_order()).limit(limit).drop("customer_id")


def profit_sort_order() -> list[Column | str]:
    """Return sort keys for descending profit, with nulls first so missing profits stay visible."""
    return [F.desc_nulls_first("total_profit"), *CUSTOMER_ATTRIBUTES, "customer_id"]


def _count_rows_per_date(dim_date: DataFrame) -> DataFrame:
    days = dim_date.withColumnRenamed("date", "order_date").groupBy(
        "order_date", "year", "month"
    )
    return days.agg(F.expr("count(*) AS copies"))
