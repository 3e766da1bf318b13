"""The staging table, with one valid fact row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.sources.warehouse import Change

STAGING_TABLE = "stg_fact_orders"

POSITIVE_AMOUNT = "amount > 0"
# A loss of more than twice the amount is treated as a data entry error.
PLAUSIBLE_PROFIT = "profit >= -2 * amount"


def clean_facts(facts: DataFrame) -> DataFrame:
    """Filter to facts with an order id, a date, a positive amount and a plausible profit."""
    non_null_facts = facts.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
    return non_null_facts.filter(f"{POSITIVE_AMOUNT} AND {PLAUSIBLE_PROFIT}")


def stage_orders(facts: DataFrame) -> DataFrame:
    """Deduplicate to the earliest valid fact row per order, without aggregating its lines.

    All remaining columns act as tie-breakers, so the result is deterministic.
    """
    order_by = [
        "order_date",
        F.desc("amount"),
        F.desc("profit"),
        F.desc_nulls_last("quantity"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("customer_id"),
    ]
    return first_per_key(clean_facts(facts), ["order_id"], order_by)


def rebuild_staging(txn: Change) -> DataFrame:
    """Overwrite and return the staging table. It is empty if the fact table does not exist."""
    return txn.replace(STAGING_TABLE, stage_orders(txn.table("fact_orders"))).rows
