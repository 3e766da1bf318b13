"""Run the streaming jobs over all files in a data directory, writing to a sandbox warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import STAGING_TABLE
from tallyhouse.models.stored_reports import MONTHLY_REVENUE, TOP_CUSTOMERS
from tallyhouse.plans.star import denormalize_facts
from tallyhouse.sources.tables import read_table, sandbox, stream_table
from tallyhouse.streaming import matching, orders, reports
from tallyhouse.streaming.sink import WarehouseSink


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed headers to the new, old and invalid tables and return each one's route."""
    sink = WarehouseSink(sandbox(spark, data_dir))
    orders.route_orders(
        sink, stream_table(spark, data_dir, "raw_orders")
    ).awaitTermination()
    snapshot = sink.warehouse.snapshot()
    routed_dfs = (
        snapshot.table(table).selectExpr(
            "src_pos", "order_id", "parsed_date AS order_date", f"'{route}' AS route"
        )
        for route, table in orders.ROUTE_TABLES.items()
    )
    return reduce(DataFrame.unionByName, routed_dfs)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream headers into an empty star schema and return the denormalized facts."""
    sink = WarehouseSink(sandbox(spark))
    headers = stream_table(spark, data_dir, "raw_orders")
    details = read_table(spark, data_dir, "raw_order_details")
    orders.load_star(sink, headers, details).awaitTermination()
    snapshot = sink.warehouse.snapshot()
    return denormalize_facts(
        *map(snapshot.table, ("fact_orders", "dim_customers", "dim_products"))
    )


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header and line streams and return the matched pairs and unmatched rows."""
    sink = WarehouseSink(sandbox(spark))
    headers = stream_table(spark, data_dir, "raw_orders")
    lines = stream_table(spark, data_dir, "raw_order_details")
    matching.match_lines(sink, headers, lines).awaitTermination()
    return matching.get_match_results(sink.warehouse.snapshot())


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a customer table with stable ids and activity metrics from the header stream."""
    sink = WarehouseSink(sandbox(spark, data_dir))
    orders.track_customers(
        sink, stream_table(spark, data_dir, "raw_orders")
    ).awaitTermination()
    return orders.CUSTOMER_ACTIVITY.read(sink.warehouse.snapshot())


def stream_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the one-row-per-order staging table from the fact stream."""
    sink = WarehouseSink(sandbox(spark))
    reports.maintain_staging(
        sink, stream_table(spark, data_dir, "fact_orders")
    ).awaitTermination()
    return sink.warehouse.table(STAGING_TABLE)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly revenue report from the fact stream."""
    sink = WarehouseSink(sandbox(spark))
    facts = stream_table(spark, data_dir, "fact_orders")
    dim_date = read_table(spark, data_dir, "dim_date")
    reports.maintain_monthly_revenue(sink, facts, dim_date).awaitTermination()
    return sink.warehouse.table(MONTHLY_REVENUE.table)


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten customers by profit from the fact stream."""
    sink = WarehouseSink(sandbox(spark))
    facts = stream_table(spark, data_dir, "fact_orders")
    customers = read_table(spark, data_dir, "dim_customers")
    reports.maintain_top_customers(sink, facts, customers).awaitTermination()
    return sink.warehouse.table(TOP_CUSTOMERS.table)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per day in the order line stream."""
    sink = WarehouseSink(sandbox(spark))
    lines = stream_table(spark, data_dir, "raw_order_details")
    products = read_table(spark, data_dir, "dim_products")
    reports.monitor_lines(sink, lines, products).awaitTermination()
    return sink.warehouse.table(reports.QUALITY_TABLE)
