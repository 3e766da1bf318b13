"""Repairs for duplicate dimension members, duplicate loads, missing dates and invalid facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero, money_sum
from tallyhouse.models.reports import aggregate_daily_sales
from tallyhouse.operators.dedupe import repeat_rows
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.plans.star import (
    PRODUCTS,
    RELABELLED_PRODUCTS_TABLE,
    UNKNOWN_LABEL,
    Dimension,
    build_date_rows,
)
from tallyhouse.quality.gate import NULL_MEASURE, NULL_PRODUCT
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.schemas import FACT_COLUMNS, PRODUCT_ATTRIBUTES
from tallyhouse.sources.warehouse import Change

QUARANTINED_FACTS = "quarantined_facts"

# Copies of an order line per load, rounded up so that at least one is always kept.
_ROWS_PER_LOAD_SQL = "(count + times - 1) div times"


def build_canonical_id_map(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Map each dimension id to the lowest id of the same member, with a merge ``status``.

    An id shared by several members is ambiguous: its facts cannot be attributed to one member,
    so it is never the source or target of a merge.
    """
    key = dimension.key
    member = F.struct(*dimension.text)
    ids = dim_df.groupBy(key).agg(
        F.min(member).alias("member"), (F.min(member) == F.max(member)).alias("clear")
    )
    min_ids = ids.groupBy("member", "clear").agg(F.min(key).alias("lowest"))
    return lookup_join(ids, min_ids, ["member", "clear"]).selectExpr(
        key,
        f"if(clear, lowest, {key}) AS surviving_id",
        f"if(clear, if(lowest = {key}, 'kept', 'merged'), 'ambiguous') AS status",
    )


def merge_members(
    txn: Change, dimension: Dimension, among: Column | None = None
) -> DataFrame:
    """Remap facts to canonical ids, and drop merged ids and duplicate rows from the dimension.

    ``among`` optionally filters the members to merge. Returns the applied mapping from
    :func:`build_canonical_id_map`.
    """
    key = dimension.key
    dim_df = txn.table(dimension.table)
    candidates = (
        dim_df if among is None else semi_join(dim_df, dim_df.filter(among), [key])
    )
    id_map = materialize(build_canonical_id_map(dimension, candidates)).rows
    merged_ids = id_map.filter("status = 'merged'").drop("status")

    def remap_keys(facts: DataFrame) -> DataFrame:
        return lookup_join(facts, merged_ids, [key]).withColumn(
            key, F.coalesce("surviving_id", key)
        )

    def find_affected_facts(facts: DataFrame) -> DataFrame:
        return lookup_join(facts.select(key, "_folder"), merged_ids, [key], "left_semi")

    deduplicated = lookup_join(dim_df, merged_ids, [key], "left_anti").distinct()
    run_concurrently(
        txn.spark,
        lambda: txn.replace(dimension.table, deduplicated),
        lambda: txn.rewrite("fact_orders", find_affected_facts, remap_keys),
    )
    return id_map


@dataclass(frozen=True)
class DoublingEvidence:
    """Thresholds that distinguish a duplicate daily load from lines that repeat for other reasons.

    At least ``min_percent`` of the day's distinct lines, from at least ``min_orders`` orders, must
    all occur the same number of times.
    """

    min_percent: int = 80
    min_orders: int = 5


def doubled_days(
    facts: DataFrame, thresholds: DoublingEvidence = DoublingEvidence()
) -> DataFrame:
    """Return the days with a suspected duplicate load, and their surplus lines and revenue.

    A day is suspect if ``times``, the most common number of copies per line, exceeds one. Of its
    ``distinct_lines``, the ``repeated_lines`` from ``repeated_orders`` occur exactly that often.
    ``action`` is ``removed`` if ``thresholds`` are met, and otherwise gives the reason for manual
    review: ``too_few_lines`` or ``too_few_orders``.
    """
    line_counts = facts.filter("order_date IS NOT NULL").groupBy(*FACT_COLUMNS).count()
    histogram = line_counts.groupBy("order_date", "count").agg(
        F.expr("count(*) AS lines"),
        F.expr("count(DISTINCT order_id) AS orders"),
        F.expr("sum(amount) AS amount"),
    )
    # Each window partition has only one row per distinct copy count on that day.
    day_window = "OVER (PARTITION BY order_date)"
    candidates = histogram.selectExpr(
        "*",
        f"max(struct(lines, count, orders)) {day_window} AS usual",
        f"sum(lines) {day_window} AS all_lines",
    ).filter("usual.count > 1")
    action_sql = f"""CASE
        WHEN repeated_lines * 100 < distinct_lines * {thresholds.min_percent} THEN 'too_few_lines'
        WHEN repeated_orders < {thresholds.min_orders} THEN 'too_few_orders'
        ELSE 'removed'
    END"""
    return (
        candidates.withColumn("times", F.col("usual.count"))
        .groupBy("order_date", "times")
        .agg(
            F.max("all_lines").alias("distinct_lines"),
            F.max("usual.lines").alias("repeated_lines"),
            F.max("usual.orders").alias("repeated_orders"),
            F.expr(f"sum((count - {_ROWS_PER_LOAD_SQL}) * lines) AS surplus_lines"),
            money_sum(F.expr(f"(count - {_ROWS_PER_LOAD_SQL}) * amount")).alias(
                "surplus_revenue"
            ),
        )
        .withColumn("action", F.expr(action_sql))
    )


def deduplicate_daily_loads(
    txn: Change, thresholds: DoublingEvidence = DoublingEvidence()
) -> DataFrame:
    """Reduce the confirmed :func:`doubled_days` to a single load and return all suspect days."""
    suspect_days = materialize(doubled_days(txn.table("fact_orders"), thresholds)).rows
    # Safe to broadcast: at most one row per calendar day.
    load_counts = F.broadcast(
        suspect_days.filter("action = 'removed'").select("order_date", "times")
    )

    def deduplicate(facts: DataFrame) -> DataFrame:
        grouped = facts.join(load_counts, "order_date").groupBy(*FACT_COLUMNS, "times")
        line_counts = grouped.agg(
            F.expr("count(*) AS count"), F.min("_folder").alias("_folder")
        )
        single_load = repeat_rows(line_counts, F.expr(_ROWS_PER_LOAD_SQL)).select(
            *facts.columns
        )
        return facts.join(load_counts, "order_date", "left_anti").unionByName(
            single_load
        )

    txn.rewrite(
        "fact_orders", lambda facts: facts.join(load_counts, "order_date"), deduplicate
    )
    return suspect_days


def complete_date_dimension(txn: Change) -> DataFrame:
    """Deduplicate the date dimension and add any missing order dates.

    The monthly report drops facts whose date is missing and overcounts those whose date is
    duplicated. Returns the repaired dates with the correction to the reported revenue.
    """
    date_counts = (
        txn.table("dim_date").groupBy("date").agg(F.count("*").alias("listed"))
    )
    sales = aggregate_daily_sales(txn.table("fact_orders")).withColumnRenamed(
        "order_date", "date"
    )
    joined = date_counts.join(sales.filter("date IS NOT NULL"), "date", "full")
    dates = materialize(joined.fillna(0, ["listed", "lines"])).rows
    txn.replace("dim_date", build_date_rows(dates))
    return dates.filter("listed <> 1").select(
        "date",
        F.expr("if(listed = 0, 'added', 'deduplicated') AS action"),
        F.col("lines").alias("line_count"),
        money_or_zero(F.expr("(1 - listed) * revenue")).alias("revenue_correction"),
    )


def repair_critical_failures(txn: Change) -> DataFrame:
    """Resolve critical quality gate failures without data loss so that publishing can resume.

    Facts with a null measure or no matching product move to a quarantine table with a ``reason``.
    Unnamed products are labelled as unknown and keep their facts, and later loads match them on
    that label. Returns the quarantined facts.
    """
    products = (
        txn.table("dim_products").selectExpr("product_id", "true AS known").distinct()
    )
    reason = F.when(F.expr(NULL_MEASURE), "null_measure").when(
        F.isnull("known"), "no_product"
    )

    def add_failure_reason(facts: DataFrame) -> DataFrame:
        joined = lookup_join(facts, products, ["product_id"])
        return joined.select(*facts.columns, reason.alias("reason"))

    def find_invalid_facts(facts: DataFrame) -> DataFrame:
        return add_failure_reason(facts).filter("reason IS NOT NULL")

    invalid_facts = find_invalid_facts(txn.table("fact_orders"))
    quarantined, _ = run_concurrently(
        txn.spark,
        lambda: txn.append(QUARANTINED_FACTS, invalid_facts),
        lambda: txn.rewrite(
            "fact_orders",
            find_invalid_facts,
            lambda facts: add_failure_reason(facts).filter("reason IS NULL"),
        ),
    )
    _label_unnamed_products(txn)
    return quarantined.rows


def _label_unnamed_products(txn: Change) -> None:
    products = txn.table("dim_products")
    unnamed = products.filter(NULL_PRODUCT).select(*PRODUCT_ATTRIBUTES).distinct()
    if unnamed.isEmpty():
        return
    txn.append(RELABELLED_PRODUCTS_TABLE, unnamed)
    txn.replace(
        "dim_products", products.fillna(UNKNOWN_LABEL, list(PRODUCT_ATTRIBUTES))
    )
    merge_members(
        txn,
        PRODUCTS,
        among=F.array_contains(F.array(*PRODUCT_ATTRIBUTES), UNKNOWN_LABEL),
    )


def roll_back(txn: Change, cutoff_date: date) -> dict[str, int]:
    """Delete the data for dates after ``cutoff_date`` so that it can be reloaded.

    A customer is deleted only if all its facts are, and rows with a null date are kept. Only the
    batches containing a deleted row are rewritten. Returns the deleted row count per table.
    """

    def delete_after_cutoff(table: str, date_col: str) -> int:
        return txn.delete_where(table, F.col(date_col).cast("date") > cutoff_date)

    def delete_orphaned_customers() -> int:
        orphaned = materialize(customer_flags.filter("gone")).rows
        return txn.delete_matching("dim_customers", orphaned, ["customer_id"])

    is_after_cutoff = (F.col("order_date") > cutoff_date).eqNullSafe(True)
    facts_by_customer = txn.table("fact_orders").groupBy("customer_id")
    customer_flags = facts_by_customer.agg(F.bool_and(is_after_cutoff).alias("gone"))
    steps = {
        "fact_orders": partial(delete_after_cutoff, "fact_orders", "order_date"),
        "dim_date": partial(delete_after_cutoff, "dim_date", "date"),
        "load_tracker": partial(delete_after_cutoff, "load_tracker", "last_load_date"),
        "dim_customers": delete_orphaned_customers,
    }
    return dict(zip(steps, run_concurrently(txn.spark, *steps.values())))
