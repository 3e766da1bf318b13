"""Fact table audits for diagnosing quality gate failures and unexpected report results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import (
    cents_per_unit,
    count_sum,
    money_sum,
    safe_divide,
)
from tallyhouse.models.staging import PLAUSIBLE_PROFIT, POSITIVE_AMOUNT, clean_facts
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import anti_join, lookup_join
from tallyhouse.operators.ordered import compute_lower_medians
from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.quality.source_audits import aggregate_order_totals
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MONEY

# The first date covered by both the source exports and the fact table.
FIRST_EXPORTED_DAY = date(2024, 1, 1)


def find_facts_without_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return facts with a null or unknown product id, which fail the gate's ``product_fk`` check."""
    return anti_join(facts, products, ["product_id"])


def reconcile(
    orders: DataFrame,
    details: DataFrame,
    facts: DataFrame,
    start_date: date,
    end_date: date | None,
) -> DataFrame:
    """Return orders in a date range whose line count or amount differs between source and warehouse.

    Source totals follow the load logic: each header is joined to all lines of its order.
    """
    in_period = F.col("order_date").between(start_date, F.lit(end_date).cast("date"))
    header_counts = (
        read_order_dates(orders).filter(in_period).groupBy("order_id").count()
    )
    source = header_counts.join(aggregate_order_totals(details), "order_id").selectExpr(
        "order_id", "count * lines AS source_lines", "count * amount AS source_amount"
    )
    stored = aggregate_order_totals(facts.filter(in_period)).toDF(
        "order_id", "stored_lines", "stored_amount"
    )
    status = """CASE
        WHEN stored_lines IS NULL THEN 'missing_in_warehouse'
        WHEN source_lines IS NULL THEN 'missing_in_source'
        ELSE 'different'
    END AS status"""
    comparison = source.join(stored, "order_id", "full").selectExpr(
        "order_id",
        status,
        *(
            f"coalesce({side}_lines, 0) AS {side}_lines"
            for side in ("source", "stored")
        ),
        *(
            f"CAST(coalesce({side}_amount, 0) AS decimal(20,2)) AS {side}_amount"
            for side in ("source", "stored")
        ),
    )
    return comparison.filter(
        "source_lines <> stored_lines OR source_amount <> stored_amount"
    )


def summarize_staging_outcomes(facts: DataFrame) -> DataFrame:
    """Summarize the fact count and revenue that staging keeps or drops, by month and reason."""
    outcome = f"""CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_date IS NULL THEN 'null_date'
        WHEN ({POSITIVE_AMOUNT}) IS NOT TRUE THEN 'bad_amount'
        WHEN ({PLAUSIBLE_PROFIT}) IS NOT TRUE THEN 'bad_profit'
        ELSE 'extra_line'
    END AS outcome"""
    # Classify every valid fact as 'extra_line', then move one per order to 'kept' with offsetting
    # rows. This avoids ranking all lines of each order.
    classified = facts.selectExpr("order_date", outcome, "1 AS lines", "amount")
    deduplicated = first_per_key(
        clean_facts(facts), ["order_id"], ["order_date", F.desc("amount")]
    )
    adjustments = deduplicated.selectExpr(
        "order_date", "stack(2, 'kept', 1, amount, 'extra_line', -1, -amount)"
    ).toDF(*classified.columns)
    return (
        classified.unionByName(adjustments)
        .groupBy(month_start("order_date").alias("month_start"), "outcome")
        .agg(F.sum("lines").alias("line_count"), money_sum("amount").alias("revenue"))
        .filter("line_count > 0")
    )


def compute_load_volumes(
    facts: DataFrame, tracker: DataFrame, trailing_loads: int = 7
) -> DataFrame:
    """Compute each tracked load's fact volume and its ratio to the trailing average of prior loads."""
    load_date = F.col("last_load_date").cast("date")
    load_dates = tracker.select(load_date.alias("day"), load_date.alias("load_date"))
    sales = facts.selectExpr("order_date AS day", "1 AS lines", "amount")
    # The unpartitioned windows below process at most one row per calendar day.
    daily_totals = (
        sales.unionByName(load_dates, allowMissingColumns=True)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.max("load_date").alias("load_date"),
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
        )
    )
    load_totals = (
        daily_totals.withColumn(
            "load_date", F.min("load_date").over(Window.orderBy(F.desc("day")))
        )
        .filter("load_date IS NOT NULL")
        .groupBy("load_date")
        .agg(
            count_sum("lines").alias("line_count"), money_sum("amount").alias("revenue")
        )
    )
    trailing_avg = F.avg("line_count").over(
        Window.orderBy("load_date").rowsBetween(-trailing_loads, -1)
    )
    return load_totals.withColumn(
        "volume_ratio", safe_divide("line_count", trailing_avg)
    )


def find_price_outliers(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Return facts whose unit price is over ``factor`` times above or below the product's exact median."""
    output_columns = ("order_id", "order_date", "product_id", "quantity", "amount")
    unit_prices = facts.filter(
        "product_id IS NOT NULL AND amount > 0 AND quantity > 0"
    ).select(
        *output_columns,
        cents_per_unit(F.col("amount"), F.col("quantity")).alias("cents"),
    )
    medians = materialize(
        compute_lower_medians(unit_prices, "cents", ["product_id"])
    ).rows
    return (
        lookup_join(unit_prices, medians, ["product_id"], "inner")
        .filter(f"cents > {factor} * median OR median > {factor} * cents")
        .selectExpr(
            *output_columns,
            f"CAST(cents * 0.01 AS {MONEY}) AS unit_price",
            f"CAST(median * 0.01 AS {MONEY}) AS median_price",
        )
    )
