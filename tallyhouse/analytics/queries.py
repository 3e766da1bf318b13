"""Entry points for running the analytical reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import baskets, customers, estimates, sales
from tallyhouse.analytics.restatements import compute_point_in_time_revenue
from tallyhouse.sources.tables import read_table, read_tables, sandbox


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with its sales target."""
    table_names = ("fact_orders", "dim_products", "raw_sales_targets")
    return sales.attainment(*read_tables(spark, data_dir, *table_names))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's point-in-time revenue for every date on which it changed."""
    return compute_point_in_time_revenue(
        *read_tables(spark, data_dir, "raw_orders", "raw_order_details")
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, profit, margin and orders by year, category and sub-category."""
    return sales.compute_product_rollup(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, customer count and share of state revenue for each city."""
    return sales.aggregate_revenue_by_city(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five products by revenue, with their previous month's rank."""
    return sales.rank_products_by_month(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def order_total_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by total value."""
    return sales.rank_orders(read_table(spark, data_dir, "fact_orders"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with year-to-date totals and growth rates."""
    return sales.compute_category_growth(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with 7-day, 28-day and running totals."""
    return sales.compute_daily_trend(read_table(spark, data_dir, "fact_orders"))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers in each state."""
    return customers.rank_customers_by_state(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time customers."""
    return customers.retention(read_table(spark, data_dir, "fact_orders"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "fact_orders"))


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share and ABC class for each customer."""
    return customers.assign_abc_classes(read_table(spark, data_dir, "fact_orders"))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase timeline, including days between orders."""
    return customers.build_purchase_timelines(
        read_table(spark, data_dir, "fact_orders")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that likely belong to the same person."""
    return customers.cluster_customer_identities(
        read_table(spark, data_dir, "dim_customers")
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are ordered together, with confidence and lift."""
    return baskets.compute_product_pair_metrics(
        read_table(spark, data_dir, "raw_order_details")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "fact_orders"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct customer and order counts."""
    with sandbox(spark).change() as transaction:
        summaries = estimates.update_monthly_summaries(
            transaction, read_table(spark, data_dir, "fact_orders")
        )
    return estimates.estimate_distinct_counts(summaries)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 365-day active customer counts for each day."""
    return estimates.active_customers(read_table(spark, data_dir, "fact_orders"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.estimate_order_value_percentiles(
        read_table(spark, data_dir, "fact_orders")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, customers and products that account for at least 1% of order lines."""
    details, facts = read_tables(spark, data_dir, "raw_order_details", "fact_orders")
    return estimates.find_heavy_hitters(
        {"order_id": details, "customer_id": facts, "product_id": facts}
    )
