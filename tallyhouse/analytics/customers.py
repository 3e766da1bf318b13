"""Customer analytics. Shared accounts can heavily skew the fact table by customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import as_money, money_sum, safe_divide
from tallyhouse.models.reports import aggregate_customer_totals
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import min_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    apply_sliced_window,
    slice_skewed_groups,
    compute_cumulative_weights,
)
from tallyhouse.operators.similarity import find_single_edit_links
from tallyhouse.runtime import WriteResult, materialize
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, MONEY_TOTAL

RFM_SCORE_LEVELS = 5


def filter_valid_purchases(facts: DataFrame) -> DataFrame:
    """Return fact rows with a customer id, an order date and a positive amount."""
    return facts.filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0"
    )


def rank_customers_by_state(
    facts: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top customers by profit, merging ids with the same name and city."""
    customer_totals = (
        aggregate_customer_totals(facts.filter("profit IS NOT NULL"))
        .join(min_per_key(customers, "customer_id", CUSTOMER_ATTRIBUTES), "customer_id")
        .groupBy("state", "city", "customer_name")
        .agg(
            money_sum("profit").alias("total_profit"),
            F.sum("lines").alias("line_count"),
        )
    )
    # Spark applies the rank limit within each partition before shuffling by state.
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("total_profit")))
    return customer_totals.withColumn("profit_rank", rank).filter(
        F.col("profit_rank") <= top_n
    )


def retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    customer_months = filter_valid_purchases(facts).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    # Each window partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        customer_months.agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )


def build_rfm_profiles(facts: DataFrame) -> WriteResult:
    """Return ``recency_days``, ``order_count`` and ``revenue`` from materialized customer totals."""
    totals = materialize(
        filter_valid_purchases(facts)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("latest"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("amount").alias("revenue"),
        ),
        today=F.max("latest"),
    )
    recency = F.datediff(F.lit(totals.figures["today"]), "latest").alias("recency_days")
    profiles = totals.rows.select("customer_id", recency, "order_count", "revenue")
    return WriteResult(profiles, totals.count, totals.figures)


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the exact fraction of customers who rank lower.

    Only the threshold for each score is needed, which avoids sorting or joining customer rows.
    """
    profiles = build_rfm_profiles(facts)
    metrics = {
        score: F.expr(f"CAST({metric_expr} AS {MONEY_TOTAL})")
        for score, metric_expr in (
            ("r_score", "-recency_days"),
            ("f_score", "order_count"),
            ("m_score", "revenue"),
        )
    }
    metric_values = profiles.rows.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    thresholds = (
        compute_cumulative_weights(
            metric_values, "merit", F.count("*"), group_by=["score"]
        )
        .groupBy(
            "score",
            F.expr(
                f"1 + {RFM_SCORE_LEVELS} * ahead div {max(profiles.count, 1)} AS points"
            ),
        )
        .agg(F.min("merit").alias("begins"))
        .collect()
    )

    def build_score_expr(score: str) -> Column:
        score_expr = F.lit(1)
        for threshold in sorted(
            row for row in thresholds if row.score == score and row.points > 1
        ):
            score_expr = F.when(
                metrics[score] >= threshold.begins, threshold.points
            ).otherwise(score_expr)
        return score_expr

    return profiles.rows.withColumns(
        {score: build_score_expr(score) for score in metrics}
    )


def assign_abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each customer an ABC class by the cumulative share of higher-revenue customers."""
    purchases_by_customer = facts.filter(
        "customer_id IS NOT NULL AND amount > 0"
    ).groupBy("customer_id")
    customers = materialize(
        purchases_by_customer.agg(money_sum("amount").alias("revenue")),
        total=money_sum("revenue"),
    )
    total_revenue = F.lit(customers.figures["total"])
    preceding_revenue = F.col("ahead")
    classes = compute_cumulative_weights(
        customers.rows, "revenue", F.sum("revenue"), descending=True
    ).select(
        "revenue",
        safe_divide(preceding_revenue + F.col("weight"), total_revenue).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
    return lookup_join(customers.rows, classes, ["revenue"]).select(
        "customer_id", *classes.columns
    )


def build_purchase_timelines(facts: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative revenue."""
    lines = filter_valid_purchases(facts).filter("order_id IS NOT NULL")
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"), money_sum("amount").alias("revenue")
    )
    partition_cols = ["customer_id"]
    sort_cols = ["order_date", "order_id"]
    timelines = apply_sliced_window(
        slice_skewed_groups(orders, partition_cols, sort_cols, weighed_on=lines),
        partition_cols,
        sort_cols,
        running={"order_number": F.lit(1), "so_far": F.col("revenue")},
        previous={"day_before": F.col("order_date")},
    )
    return timelines.select(
        *orders.columns,
        "order_number",
        F.datediff("order_date", "day_before").alias("days_since_previous"),
        as_money(F.col("so_far")).alias("lifetime_revenue"),
    )


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customer ids within a city by transitively linking names at most one edit apart.

    Names are normalized for case and extra spaces. The cluster id is its lowest customer id.
    """
    location_cols = ["state", "city"]
    normalized_name = F.regexp_replace(F.trim(F.lower("customer_name")), " {2,}", " ")
    valid_customers = (
        customers.select("customer_id", *location_cols, normalized_name.alias("name"))
        .dropna()
        .filter("name <> ''")
    )
    distinct_names = valid_customers.groupBy(*location_cols, "name").agg(
        F.min("customer_id").alias("first_id")
    )
    exact_matches = lookup_join(
        valid_customers, distinct_names, [*location_cols, "name"], "inner"
    ).select("customer_id", "first_id")
    fuzzy_matches = find_single_edit_links(
        distinct_names, "first_id", "name", location_cols
    )
    components = connected_components(exact_matches.union(fuzzy_matches)).toDF(
        "customer_id", "cluster_id"
    )

    members = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    non_root_counts = components.groupBy("cluster_id").count()
    return lookup_join(members, non_root_counts, ["cluster_id"]).selectExpr(
        "customer_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
