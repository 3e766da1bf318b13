"""Queries that run the predictive models on a data directory.

The default cutoffs are in the past so that results can be backtested against actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.profit import impute_missing_profits
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.repeat_purchase import predict_repeat_purchases
from tallyhouse.learning.segments import segment_customers
from tallyhouse.sources.tables import read_table, read_tables, sandbox


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 9, 1)
) -> DataFrame:
    """Return a six-month revenue forecast per category, alongside actuals."""
    return forecast_revenue(
        *read_tables(spark, data_dir, "fact_orders", "dim_products"), cutoff
    )


def impute_profit(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Write order lines with imputed profits to a sandbox; return predicted and actual profits."""
    with sandbox(spark).change() as txn:
        imputed_df = impute_missing_profits(
            txn, read_table(spark, data_dir, "raw_order_details"), cutoff
        )
    return imputed_df.filter("predicted_profit IS NOT NULL").selectExpr(
        "src_pos", "if(profit_imputed, NULL, profit) AS profit", "predicted_profit"
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability, alongside the actual outcome."""
    return predict_repeat_purchases(read_table(spark, data_dir, "fact_orders"), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segment_customers(read_table(spark, data_dir, "fact_orders"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Recommend five products per customer, excluding previous purchases."""
    return recommend(read_table(spark, data_dir, "fact_orders"), cutoff)
