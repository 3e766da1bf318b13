"""Run quality checks and audits on a data directory. All writes go to a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.staging import rebuild_staging
from tallyhouse.plans.watermark import get_max_tracked_watermark
from tallyhouse.quality import source_audits, warehouse_audits
from tallyhouse.quality.gate import check_staging, constraint_violations, run_gate
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.feeds import FEED_TABLES
from tallyhouse.sources.tables import read_table, read_tables, sandbox


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality gate checks and report whether publishing can proceed."""
    result = run_gate(sandbox(spark, data_dir).snapshot())
    return result.to_frame(spark).withColumn("gate_passed", F.lit(result.passed))


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven staging tests on the rebuilt staging table, which must pass, and its source."""
    with sandbox(spark, data_dir).change() as txn:
        source_result, staging_result = run_concurrently(
            spark,
            lambda: check_staging(txn.table("fact_orders"), "fact_orders"),
            lambda: check_staging(rebuild_staging(txn)).require(),
        )
    results = source_result.to_frame(spark).unionByName(staging_result.to_frame(spark))
    return results.select("table_name", "check_name", "violations", "total", "passed")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of primary key, foreign key and string length constraints."""
    return constraint_violations(sandbox(spark, data_dir).snapshot()).drop("table_name")


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with no matching product."""
    facts, products = read_tables(spark, data_dir, "fact_orders", "dim_products")
    return warehouse_audits.find_facts_without_product(facts, products)


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw order lines into accepted and quarantined tables and return each line's outcome."""
    details, orders = read_tables(spark, data_dir, "raw_order_details", "raw_orders")
    with sandbox(spark).change() as txn:
        source_audits.quarantine_lines(txn, details, orders)
    accepted = txn.table(source_audits.ACCEPTED_LINES_TABLE)
    quarantined = txn.table(source_audits.QUARANTINED_LINES_TABLE)
    return accepted.unionByName(quarantined).select("src_pos", "order_id", "outcome")


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids with multiple headers and how much they would inflate facts and revenue."""
    orders, details = read_tables(spark, data_dir, "raw_orders", "raw_order_details")
    return source_audits.find_duplicate_headers(orders, details)


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving headers that daily incremental loads silently skip."""
    return source_audits.find_orders_skipped_by_watermark(
        read_table(spark, data_dir, "raw_orders")
    )


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving lines that daily loads skip because their header was already loaded."""
    details, orders = read_tables(spark, data_dir, "raw_order_details", "raw_orders")
    return source_audits.find_lines_skipped_by_watermark(details, orders)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landing file for malformed records, missing columns and duplicate delivery."""
    return source_audits.audit_deliveries(read_table(spark, data_dir, "landing_files"))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the three source tables."""
    tables = {name: read_table(spark, data_dir, name) for name in FEED_TABLES.values()}
    return source_audits.profile_text_columns(tables)


def reconcile_source_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between source and warehouse in the period that both cover."""
    table_names = ("raw_orders", "raw_order_details", "fact_orders", "load_tracker")
    *tables, tracker = read_tables(spark, data_dir, *table_names)
    watermark = get_max_tracked_watermark(tracker)
    end_date = watermark.date() if watermark else None
    return warehouse_audits.reconcile(
        *tables, warehouse_audits.FIRST_EXPORTED_DAY, end_date
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts and revenue that staging keeps or drops, by month and reason."""
    return warehouse_audits.summarize_staging_outcomes(
        read_table(spark, data_dir, "fact_orders")
    )


def load_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume of each tracked load to detect duplicated or nearly empty loads."""
    facts, tracker = read_tables(spark, data_dir, "fact_orders", "load_tracker")
    return warehouse_audits.compute_load_volumes(facts, tracker)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose unit price is far from their product's median."""
    return warehouse_audits.find_price_outliers(
        read_table(spark, data_dir, "fact_orders")
    )
