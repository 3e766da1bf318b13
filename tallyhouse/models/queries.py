"""The published models, built from a data directory and stored in a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.ranking import publish_revenue_ranking
from tallyhouse.models.reports import (
    aggregate_customer_totals,
    sort_by_month_desc,
    profit_by_customer,
)
from tallyhouse.models.staging import rebuild_staging
from tallyhouse.models.stored_reports import (
    MONTHLY_REVENUE,
    TOP_CUSTOMERS,
    in_months,
    get_order_months,
    refresh_monthly_report,
)
from tallyhouse.plans.load import load_new_orders
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.tables import read_tables, sandbox


def stg_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table with one valid, unmodified fact row per order."""
    with sandbox(spark, data_dir).change() as txn:
        return rebuild_staging(txn)


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view that ranks all staged orders by descending amount."""
    warehouse = sandbox(spark, data_dir, in_catalog=True)
    with warehouse.change() as txn:
        rebuild_staging(txn)
    return publish_revenue_ranking(warehouse)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return monthly revenue, distinct customers and order lines, latest first."""
    with sandbox(spark, data_dir).change() as txn:
        return sort_by_month_desc(MONTHLY_REVENUE.refresh(txn))


def monthly_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly report, load new orders, and refresh only the affected months."""
    warehouse = sandbox(spark, data_dir)
    with warehouse.change() as txn:
        MONTHLY_REVENUE.refresh(txn)
    with warehouse.change() as txn:
        months = get_order_months(
            load_new_orders(txn, read_feeds(spark, data_dir)).headers.rows
        )
        refresh_monthly_report(txn, months)
    return warehouse.table(MONTHLY_REVENUE.table).withColumn(
        "updated", in_months(months)
    )


def customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total profit and order line count for every customer that has facts."""
    customers, facts = read_tables(spark, data_dir, "dim_customers", "fact_orders")
    return profit_by_customer(customers, aggregate_customer_totals(facts))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the ten most profitable customers."""
    with sandbox(spark, data_dir).change() as txn:
        return TOP_CUSTOMERS.refresh(txn)
