"""Star schema for orders: append-only dimensions and one fact row per order line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_month_label
from tallyhouse.functions.numbers import first_integer
from tallyhouse.operators.dedupe import min_per_key
from tallyhouse.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    skew_join,
    prune_by_keys,
    bloom_prefilter,
)
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.plans.order_dates import compute_mode
from tallyhouse.runtime import (
    WriteResult,
    materialize,
    short_lived_scratch,
    run_concurrently,
)
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, MEASURES, PRODUCT_ATTRIBUTES
from tallyhouse.sources.warehouse import Change

TARGET_PERIODS = ("batch", "label")

# Holds the original source attributes of products whose nulls were replaced with UNKNOWN_LABEL.
RELABELLED_PRODUCTS_TABLE = "relabelled_products"
UNKNOWN_LABEL = "Unknown"

_LINE_COLUMNS = ("src_pos", "order_id", *PRODUCT_ATTRIBUTES, *MEASURES)


class DimensionUpdate(NamedTuple):
    """The rows ``added`` to a dimension, and the surrogate ``keys`` of all members looked up."""

    added: WriteResult
    keys: DataFrame


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps natural key columns (``text``) to a surrogate ``key``.

    If earlier loads stored a member under several surrogate keys, the lowest is used.
    """

    table: str
    key: str
    text: Sequence[str]

    def extend(self, txn: Change, incoming: DataFrame) -> DimensionUpdate:
        """Append new members of ``incoming``, assigning the next keys in order of first ``src_pos``."""
        existing = txn.table(self.table)
        key = F.col(self.key)
        members = (
            incoming.selectExpr(*self.text, "src_pos", "true AS seen")
            .unionByName(
                prune_by_keys(existing, incoming, self.text), allowMissingColumns=True
            )
            .groupBy(*self.text)
            .agg(
                *(
                    F.min(column).alias(column)
                    for column in (self.key, "src_pos", "seen")
                )
            )
            .filter("seen")
        )
        lookup, max_key = run_concurrently(
            txn.spark,
            lambda: materialize(members, unstored=F.count_if(key.isNull())),
            lambda: self.highest_key(existing),
        )
        matched = lookup.rows.filter(key.isNotNull()).select(*existing.columns)
        if not (new_count := lookup.figures["unstored"]):
            return DimensionUpdate(WriteResult(existing.limit(0), 0, {}), matched)
        new_members = lookup.rows.filter(key.isNull())
        numbered = add_row_numbers(
            new_members, ["src_pos", *self.text], self.key, new_count
        )
        added = txn.append(self.table, numbered.withColumn(self.key, key + max_key))
        return DimensionUpdate(added, matched.union(added.rows))

    def highest_key(self, dim_df: DataFrame) -> int:
        """Return the maximum surrogate key, or 0 if there is none."""
        return dim_df.selectExpr(f"coalesce(max({self.key}), 0)").collect()[0][0]

    def lowest_keys(self, dim_df: DataFrame) -> DataFrame:
        """Deduplicate the dimension by natural key, keeping the lowest surrogate key."""
        return dim_df.groupBy(*self.text).agg(F.min(self.key).alias(self.key))

    def with_key(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Replace the natural key columns with the surrogate key."""
        return lookup_join(df, keys, self.text, nulls_match=True).drop(*self.text)

    def with_text(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Join the dimension attributes, using the minimum attribute tuple per key to avoid fan-out."""
        return lookup_join(df, min_per_key(dim_df, self.key, self.text), [self.key])


CUSTOMERS = Dimension("dim_customers", "customer_id", CUSTOMER_ATTRIBUTES)
PRODUCTS = Dimension("dim_products", "product_id", PRODUCT_ATTRIBUTES)


def get_order_lines(txn: Change, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return the order lines for ``headers``, filling null attributes of relabelled products."""
    lines = semi_join(
        details.select(*_LINE_COLUMNS), headers, ["order_id"], nulls_match=True
    )
    return _apply_product_labels(txn, lines)


def _apply_product_labels(txn: Change, lines: DataFrame) -> DataFrame:
    if not txn.batches(RELABELLED_PRODUCTS_TABLE):
        return lines
    labels = (
        txn.table(RELABELLED_PRODUCTS_TABLE)
        .distinct()
        .withColumn("label", F.lit(UNKNOWN_LABEL))
    )
    labelled = lookup_join(lines, labels, PRODUCT_ATTRIBUTES, nulls_match=True)
    return labelled.withColumns(
        {name: F.coalesce(name, "label") for name in PRODUCT_ATTRIBUTES}
    ).drop("label")


def append_dates(txn: Change, headers: DataFrame) -> WriteResult:
    """Append new order dates from ``headers`` to ``dim_date``. Date gaps are not filled."""
    dates = headers.selectExpr("order_date AS date").distinct()
    new_dates = dates.join(
        txn.table("dim_date").select("date").distinct(), "date", "left_anti"
    )
    return txn.append("dim_date", build_date_rows(new_dates))


def build_date_rows(days: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``date``."""
    return days.selectExpr("date", "month(date) AS month", "year(date) AS year")


def append_targets(
    txn: Change, headers: DataFrame, targets: DataFrame, period: str = "batch"
) -> WriteResult:
    """Append new sales targets. Nothing is appended if ``headers`` is empty.

    With ``period="batch"`` the month is the first integer in the label, so ``Apr-24`` gives 24,
    and the year is the most frequent one in ``headers``. This matches how existing targets have
    always been dated. With ``period="label"`` both month and year are parsed from the label.
    """
    if period not in TARGET_PERIODS:
        raise ValueError(
            f"The target period must be one of {', '.join(TARGET_PERIODS)}."
        )
    most_common_year = compute_mode(headers, F.year("order_date"))
    if period == "batch":
        month = first_integer("month_label")
        year = F.lit(most_common_year).cast("int")
    else:
        label_date = parse_month_label("month_label")
        month = F.month(label_date)
        year = F.year(label_date)
    dated_targets = targets.filter(F.lit(most_common_year is not None)).select(
        month.alias("month"), year.alias("year"), "category", "target"
    )
    existing = txn.table("fact_sales_targets")
    new_targets = anti_join(
        dated_targets, existing, dated_targets.columns, nulls_match=True
    )
    return txn.append("fact_sales_targets", new_targets)


def append_orders(
    txn: Change,
    headers: DataFrame,
    details: DataFrame,
    *,
    days: DataFrame | None = None,
    in_place: bool = False,
) -> dict[str, WriteResult]:
    """Append dated headers and their lines to the dimensions and to ``fact_orders``.

    Headers and lines are joined many-to-many on order id (null-safe), without any cleaning.
    ``headers`` is read several times, so it should be materialized. ``details`` may hold the full
    history: the batch's lines are materialized once and reused by later steps. Returns the new
    rows by table.

    If the headers' ``order_date`` values are already known, pass them as ``days``. With
    ``in_place``, a large batch's lines are not materialized. This is cheaper when they make up
    most of ``details``, which must then return the same rows on every read.
    """
    orders = headers.select("order_id", "order_date", *CUSTOMER_ATTRIBUTES)
    with short_lived_scratch(txn.spark):
        customers, (lines, source_lines, products), dates = run_concurrently(
            txn.spark,
            lambda: CUSTOMERS.extend(txn, headers),
            lambda: _select_lines_and_append_products(txn, orders, details, in_place),
            lambda: append_dates(txn, headers if days is None else days),
        )
        # Replace attributes with surrogate keys before the large join to reduce shuffle size.
        facts = skew_join(
            PRODUCTS.with_key(lines, products.keys),
            CUSTOMERS.with_key(orders, customers.keys),
            ["order_id"],
            nulls_match=True,
            weighed_on=(source_lines, orders),
        )
        return {
            "dim_customers": customers.added,
            "dim_products": products.added,
            "dim_date": dates,
            "fact_orders": txn.append("fact_orders", facts),
        }


def _select_lines_and_append_products(
    txn: Change, orders: DataFrame, details: DataFrame, in_place: bool
) -> tuple[DataFrame, DataFrame, DimensionUpdate]:
    """Select the lines for ``orders`` and append their new products.

    Returns the lines, the stored rows they are read from, and the product dimension update. If
    the order ids are too many to broadcast, the lines include Bloom filter false positives.
    Removing those here would shuffle every line, and the fact join drops them anyway.
    """
    if fits_broadcast(orders.select("order_id")):
        lines = get_order_lines(txn, orders, details)
        # A small batch's lines are sparse across source files, and no later join repartitions them.
        selected = materialize(
            lines.hint("rebalance") if fits_broadcast(orders) else lines
        ).rows
        return (
            selected.drop("src_pos"),
            selected.drop("src_pos"),
            PRODUCTS.extend(txn, selected),
        )

    raw_lines = details.select(*_LINE_COLUMNS)
    selected = _apply_product_labels(
        txn, bloom_prefilter(raw_lines, orders, ["order_id"])
    )
    if in_place:
        source = _apply_product_labels(txn, raw_lines)
    else:
        source = selected = materialize(selected).rows
    # Lines from other orders must not add products, so semi-join lines with new products exactly.
    existing = txn.table(PRODUCTS.table)
    candidates = materialize(
        anti_join(
            source.drop(*MEASURES), existing, PRODUCT_ATTRIBUTES, nulls_match=True
        )
    )
    new_product_lines = semi_join(
        candidates.rows, orders, ["order_id"], nulls_match=True, most_match=True
    )
    added = PRODUCTS.extend(txn, new_product_lines).added
    keys = PRODUCTS.lowest_keys(txn.table(PRODUCTS.table))
    return (
        selected.drop("src_pos"),
        source.drop("src_pos"),
        DimensionUpdate(added, keys),
    )


def denormalize_facts(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Replace customer and product keys with their attributes, keeping exactly one row per fact."""
    denormalized = CUSTOMERS.with_text(PRODUCTS.with_text(facts, products), customers)
    return denormalized.select(
        "order_id", "order_date", *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *MEASURES
    )
