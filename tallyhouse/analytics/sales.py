"""Revenue reports by time, product, location and order.

For additive measures, facts are pre-aggregated before dimension joins and window functions, so
downstream steps scale with the number of dates and products rather than the fact row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_month_label, month_start
from tallyhouse.functions.numbers import as_money, money_sum, safe_divide
from tallyhouse.models.staging import clean_facts
from tallyhouse.operators.dedupe import first_per_key, min_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import compute_cumulative_weights
from tallyhouse.plans.star import PRODUCTS
from tallyhouse.runtime import materialize
from tallyhouse.schemas import PRODUCT_ATTRIBUTES


def aggregate_category_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``lines`` by category and month. Unknown products have a null category."""
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    return (
        _aggregate_monthly_product_sales(facts)
        .join(categories, "product_id", "left")
        .groupBy("category", "month_start")
        .agg(money_sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )


def attainment(facts: DataFrame, products: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the latest revision of its target."""
    valid_targets = targets.withColumn(
        "month_start", parse_month_label("month_label")
    ).dropna(subset=["month_start", "category", "target"])
    latest_targets = first_per_key(
        valid_targets, ["month_start", "category"], [F.desc("src_pos")]
    )
    return (
        aggregate_category_sales(facts, products)
        .filter("category IS NOT NULL")
        .unionByName(latest_targets, allowMissingColumns=True)
        .groupBy("month_start", "category")
        .agg(F.max("target").alias("target"), money_sum("revenue").alias("revenue"))
        .withColumn("attainment", safe_divide("revenue", "target"))
    )


def compute_category_growth(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with MoM and YoY growth."""
    category_window = Window.partitionBy("category").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(prior_revenue > 0, safe_divide("revenue", prior_revenue) - 1)

    monthly_revenue = aggregate_category_sales(facts, products).drop("lines")
    return monthly_revenue.withColumns(
        {
            "ytd_revenue": as_money(F.sum("revenue").over(ytd_window)),
            "mom_growth": compute_growth(1),
            "yoy_growth": compute_growth(12),
        }
    )


def rank_products_by_month(
    facts: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each month's top products by revenue, with their previous month's rank."""
    monthly_revenue = (
        _aggregate_monthly_product_sales(facts.filter("amount IS NOT NULL"))
        .join(min_per_key(products, "product_id", PRODUCT_ATTRIBUTES), "product_id")
        .groupBy("month_start", *PRODUCT_ATTRIBUTES)
        .agg(money_sum("revenue").alias("revenue"))
    )
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("revenue")))
    product_window = Window.partitionBy(*PRODUCT_ATTRIBUTES).orderBy("month_start")
    sold_last_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    return (
        monthly_revenue.withColumn("revenue_rank", rank)
        .withColumn(
            "previous_rank",
            F.when(sold_last_month, F.lag("revenue_rank").over(product_window)),
        )
        .filter(F.col("revenue_rank") <= top_n)
    )


def compute_product_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, orders, revenue, profit and margin by year and product, with all subtotals.

    ``level`` is the number of grouping columns, which distinguishes subtotals from null keys.
    """
    group_cols = ("year", *PRODUCT_ATTRIBUTES)
    facts_with_year = facts.withColumn("year", F.year("order_date"))
    product_totals = facts_with_year.groupBy("year", "product_id").agg(
        F.count("*").alias("lines"), *_partial_sums()
    )
    order_counts = _count_orders_for_rollup(
        PRODUCTS.with_text(facts_with_year, products), group_cols
    )

    level = len(group_cols) - F.bit_count(F.grouping_id())
    orders_by_level = F.array(
        *(
            F.expr(f"sum(if(first_level <= {n}, count, 0))")
            for n in range(len(group_cols) + 1)
        )
    )
    totals = (
        PRODUCTS.with_text(product_totals, products)
        .unionByName(order_counts, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.sum("lines").alias("line_count"),
            F.get(orders_by_level, level).alias("order_count"),
            *_sum_revenue_and_profit(),
        )
    )
    metric_cols = ("line_count", "order_count", "revenue", "profit")
    return totals.select(
        "level",
        *group_cols,
        *metric_cols,
        safe_divide("profit", "revenue").alias("margin"),
    )


def _count_orders_for_rollup(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute order counts that sum to distinct counts at every rollup level, in one shuffle.

    Each order's grouping keys (at most years times products) are sorted. A key is counted only
    from ``first_level``, the first rollup level at which it differs from the previous key.
    """
    order_groups = (
        facts.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set(F.struct(*group_cols))).alias("touched"))
        .selectExpr("touched", "posexplode(touched) AS (index, this)")
    )
    when_clauses = " ".join(
        f"WHEN this.{column} IS DISTINCT FROM touched[index - 1].{column} THEN {level}"
        for level, column in enumerate(group_cols, start=1)
    )
    first_level = f"CASE WHEN index = 0 THEN 0 {when_clauses} END AS first_level"
    return (
        order_groups.selectExpr("this.*", first_level)
        .groupBy(*group_cols, "first_level")
        .count()
    )


def aggregate_revenue_by_city(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and profit by city, with its share of state revenue."""
    location_cols = ("state", "city")
    locations = min_per_key(customers, "customer_id", location_cols)
    customer_totals = (
        facts.groupBy("customer_id")
        .agg(*_partial_sums())
        .join(locations, "customer_id", "left")
    )
    orders = lookup_join(
        facts.select("customer_id", "order_id"), locations, ["customer_id"]
    )
    city_totals = (
        customer_totals.unionByName(
            orders.drop("customer_id").distinct(), allowMissingColumns=True
        )
        .groupBy(*location_cols)
        .agg(
            F.count("customer_id").alias("customers"),
            F.count("order_id").alias("order_count"),
            *_sum_revenue_and_profit(),
        )
    )
    state_revenue = F.sum("revenue").over(Window.partitionBy("state"))
    return city_totals.withColumn("state_share", safe_divide("revenue", state_revenue))


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue and order counts, with rolling and running revenue totals."""
    daily_sales = (
        facts.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            money_sum("amount").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    # The unpartitioned windows below process at most one row per calendar day.
    date_window = Window.orderBy("order_date")
    fill_end_date = F.coalesce(F.lead("order_date").over(date_window) - 1, "order_date")
    gap_filled_sales = (
        daily_sales.withColumn("until", fill_end_date)
        .selectExpr("*", "explode(sequence(order_date, until)) AS day")
        .selectExpr(
            "day AS order_date",
            "if(day = order_date, revenue, 0) AS revenue",
            "if(day = order_date, orders, 0) AS order_count",
        )
    )

    def sum_trailing_revenue(frame_start: int) -> Column:
        return as_money(
            F.sum("revenue").over(
                date_window.rowsBetween(frame_start, Window.currentRow)
            )
        )

    return gap_filled_sales.withColumns(
        {
            "revenue_7d": sum_trailing_revenue(-6),
            "revenue_28d": sum_trailing_revenue(-27),
            "running_revenue": sum_trailing_revenue(Window.unboundedPreceding),
        }
    )


def rank_orders(facts: DataFrame) -> DataFrame:
    """Rank orders by the total revenue of their valid lines. Ties share a rank."""
    orders = materialize(
        clean_facts(facts)
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            *_sum_revenue_and_profit(),
        )
    ).rows
    ranks = compute_cumulative_weights(orders, "revenue", F.count("*"), descending=True)
    ranked_orders = lookup_join(orders, ranks.select("revenue", "ahead"), ["revenue"])
    return ranked_orders.selectExpr(*orders.columns, "ahead + 1 AS revenue_rank")


def _aggregate_monthly_product_sales(facts: DataFrame) -> DataFrame:
    dated_facts = facts.filter("order_date IS NOT NULL")
    product_months = dated_facts.groupBy(
        "product_id", month_start("order_date").alias("month_start")
    )
    return product_months.agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("lines")
    )


def _partial_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in ("amount", "profit")]


def _sum_revenue_and_profit() -> list[Column]:
    return [money_sum("amount").alias("revenue"), money_sum("profit").alias("profit")]
