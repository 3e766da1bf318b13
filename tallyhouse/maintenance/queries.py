"""Maintenance jobs, run against a sandbox warehouse initialized from a data directory."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.maintenance import repairs
from tallyhouse.maintenance.corrections import (
    HISTORY_TABLE,
    backfill_late_orders,
    build_header_history,
    merge_orders,
)
from tallyhouse.maintenance.repairs import DoublingEvidence
from tallyhouse.plans.star import CUSTOMERS, PRODUCTS, Dimension
from tallyhouse.runtime import create_scratch_folder
from tallyhouse.schemas import MEASURES
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.tables import read_table, sandbox


def late_order_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving orders skipped by the watermark and return their order lines."""
    with sandbox(spark, data_dir).change() as txn:
        return backfill_late_orders(txn, read_feeds(spark, data_dir))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the fact table by order and return each fact with its merge action."""
    with sandbox(spark, data_dir).change() as txn:
        merged = merge_orders(txn, read_feeds(spark, data_dir))
    return merged.select("order_id", "order_date", *MEASURES, "action")


def order_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every order header."""
    versions = build_header_history(read_table(spark, data_dir, "raw_orders"))
    with sandbox(spark).change() as txn:
        return txn.replace(HISTORY_TABLE, versions).rows


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate customers and return the fact count per id before and after."""
    return _merge_duplicates(spark, data_dir, CUSTOMERS)


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products and return the fact count per id before and after."""
    return _merge_duplicates(spark, data_dir, PRODUCTS)


def _merge_duplicates(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    with sandbox(spark, data_dir).change() as txn:
        facts_before = txn.table("fact_orders")
        report = repairs.merge_members(txn, dimension)
    for name, facts in (
        ("facts_before", facts_before),
        ("facts_after", txn.table("fact_orders")),
    ):
        counts = facts.groupBy(dimension.key).agg(F.count("*").alias(name))
        report = report.join(counts, dimension.key, "left").fillna(0, name)
    return report


def remove_doubled_loads(
    spark: SparkSession,
    data_dir: str,
    thresholds: DoublingEvidence = DoublingEvidence(),
) -> DataFrame:
    """Report suspected duplicate daily loads and deduplicate those that meet ``thresholds``."""
    with sandbox(spark, data_dir).change() as txn:
        return repairs.deduplicate_daily_loads(txn, thresholds)


def repair_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix missing and duplicate dates in the date dimension and report the revenue correction."""
    with sandbox(spark, data_dir).change() as txn:
        return repairs.complete_date_dimension(txn)


def quarantine_failing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the facts that fail the quality gate and return them with the failure reason."""
    with sandbox(spark, data_dir).change() as txn:
        return repairs.repair_critical_failures(txn)


def rollback_loads(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 12, 31)
) -> DataFrame:
    """Roll back to the end of ``cutoff_date`` and count removed and remaining rows per table."""
    with sandbox(spark, data_dir).change() as txn:
        removed_counts = repairs.roll_back(txn, cutoff_date)
    table_counts = (
        txn.table(name).selectExpr(
            f"'{name}' AS table_name",
            f"{row_count}L AS removed_rows",
            "count(*) AS remaining_rows",
        )
        for name, row_count in removed_counts.items()
    )
    return reduce(DataFrame.unionByName, table_counts)
