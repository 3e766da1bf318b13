"""Entry points that run the load jobs on a data directory. All writes go to a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_first_timestamp, lenient_date, strict_date
from tallyhouse.models.stored_reports import MONTHLY_REVENUE
from tallyhouse.plans.daily import QualityGateError, run_daily
from tallyhouse.plans.extract import (
    check_for_new_orders,
    extract,
    filter_new_headers,
    preview_load,
)
from tallyhouse.plans.load import run_load
from tallyhouse.plans.order_dates import impute_dates, infer_undeclared_dates
from tallyhouse.plans.setup import describe_tables, set_up_warehouse
from tallyhouse.plans.star import (
    CUSTOMERS,
    PRODUCTS,
    append_dates,
    append_targets,
    get_order_lines,
)
from tallyhouse.plans.watermark import read_watermark
from tallyhouse.runtime import create_local_df
from tallyhouse.schemas import WAREHOUSE_TABLES
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.tables import read_table, read_tables, sandbox


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse from existing tables (twice, to exercise idempotency) and profile its catalog."""
    warehouse = sandbox(spark, in_catalog=True)
    existing_tables = {
        name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES
    }
    set_up_warehouse(warehouse, existing_tables)
    set_up_warehouse(warehouse, existing_tables)
    return describe_tables(
        {name: warehouse.catalog.table(name) for name in WAREHOUSE_TABLES}
    )


def new_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether there are orders after the watermark, and how many."""
    orders, tracker = read_tables(spark, data_dir, "raw_orders", "load_tracker")
    return check_for_new_orders(orders, read_watermark(tracker))


def extract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that the next load would ingest, identified by feed and position."""
    watermark = read_watermark(read_table(spark, data_dir, "load_tracker"))
    batch = extract(read_feeds(spark, data_dir), watermark)
    headers = batch.orders.selectExpr(
        "'orders' AS feed", "src_pos", "order_id", "order_date"
    )
    lines = batch.details.selectExpr("'details' AS feed", "src_pos", "order_id")
    targets = batch.targets.selectExpr("'targets' AS feed", "src_pos")
    return headers.unionByName(lines, allowMissingColumns=True).unionByName(
        targets, allowMissingColumns=True
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the next load would read, drop, extract and append."""
    table_names = (
        "raw_orders",
        "raw_order_details",
        "dim_customers",
        "dim_products",
        "load_tracker",
    )
    *tables, tracker = read_tables(spark, data_dir, *table_names)
    return preview_load(*tables, read_watermark(tracker))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load and return the appended fact rows."""
    warehouse = sandbox(spark, data_dir)
    return run_load(spark, data_dir, warehouse.location).appended["fact_orders"].rows


def daily_refresh_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and report the critical checks and whether anything was published."""
    warehouse = sandbox(spark, data_dir, in_catalog=True)
    try:
        result = run_daily(spark, data_dir, warehouse.location, warehouse.catalog.name)
    except QualityGateError as exc:
        result = exc.run
    published = MONTHLY_REVENUE.table in warehouse.snapshot().tables
    checks = result.gate.checks
    counts = {
        "new_orders": result.load.headers.count,
        "fact_rows": checks["null_measures"].total,
        "null_measures": checks["null_measures"].violations,
        "null_products": checks["null_products"].violations,
        "orphan_facts": checks["product_fk"].violations,
    }
    columns = {**dict.fromkeys(counts, "bigint"), "published": "boolean"}
    return create_local_df(spark, [(*counts.values(), published)], columns)


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next batch's new customers and return them with their surrogate keys."""
    with sandbox(spark, data_dir).change() as txn:
        return CUSTOMERS.extend(
            txn, _read_next_batch_headers(spark, data_dir)
        ).added.rows


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new products from the next batch's lines and return them with their surrogate keys."""
    details = read_table(spark, data_dir, "raw_order_details")
    with sandbox(spark, data_dir).change() as txn:
        lines = get_order_lines(txn, _read_next_batch_headers(spark, data_dir), details)
        return PRODUCTS.extend(txn, lines).added.rows


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next batch's new order dates and return them."""
    with sandbox(spark, data_dir).change() as txn:
        return append_dates(txn, _read_next_batch_headers(spark, data_dir)).rows


def load_sales_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales targets for the next batch and return them."""
    targets = read_table(spark, data_dir, "raw_sales_targets")
    with sandbox(spark, data_dir).change() as txn:
        return append_targets(
            txn, _read_next_batch_headers(spark, data_dir), targets
        ).rows


def normalize_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's date under both strict and lenient (all declared formats) parsing."""
    return read_table(spark, data_dir, "raw_orders").select(
        "src_pos",
        strict_date("order_date").alias("strict_date"),
        lenient_date("order_date").alias("lenient_date"),
    )


def infer_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings that match no declared format, each with its inferred date, if any."""
    inferred = infer_undeclared_dates(read_table(spark, data_dir, "raw_orders"))
    return inferred.selectExpr(
        "src_pos", "order_date AS date_text", "inferred_date", "ambiguous"
    )


def impute_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's date, imputing unparseable values with the most frequent date."""
    orders = read_table(spark, data_dir, "raw_orders")
    imputed = impute_dates(orders.withColumn("order_date", lenient_date("order_date")))
    return imputed.select("src_pos", "order_date", "imputed")


def coerce_dates_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each header's date as a day-first timestamp and flag those after the watermark."""
    orders, tracker = read_tables(spark, data_dir, "raw_orders", "load_tracker")
    is_new = (
        f"(order_ts > TIMESTAMP_NTZ '{read_watermark(tracker).isoformat()}') IS TRUE"
    )
    parsed_orders = orders.select(
        "src_pos", day_first_timestamp("order_date").alias("order_ts")
    )
    return parsed_orders.withColumn("is_new", F.expr(is_new))


def _read_next_batch_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, tracker = read_tables(spark, data_dir, "raw_orders", "load_tracker")
    return filter_new_headers(orders, read_watermark(tracker))
