"""Extract the source rows for an incremental load. Nothing here writes to the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import count_sum
from tallyhouse.operators.joins import join_on, semi_join, lookup_join
from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.plans.watermark import is_after_watermark
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tallyhouse.sources.feeds import Feeds

BATCH_METRIC_NAMES = (
    "source_orders",
    "invalid_dates",
    "old_orders",
    "new_orders",
    "new_lines",
    "new_facts",
    "new_customers",
    "new_products",
)


def filter_valid_dates(orders: DataFrame) -> DataFrame:
    """Parse order dates and return the headers with a valid date."""
    return read_order_dates(orders).filter("order_date IS NOT NULL")


def filter_new_headers(orders: DataFrame, watermark: datetime) -> DataFrame:
    """Parse order dates and return the headers with a valid date after the watermark."""
    return read_order_dates(orders).filter(is_after_watermark(watermark))


def extract(feeds: Feeds, watermark: datetime) -> Feeds:
    """Return the new headers, their lines and all targets. The join on order id is null-safe."""
    headers = filter_new_headers(feeds.orders, watermark)
    lines = semi_join(feeds.details, headers, ["order_id"], nulls_match=True)
    return Feeds(headers, lines, feeds.targets)


def check_for_new_orders(orders: DataFrame, watermark: datetime) -> DataFrame:
    """Return one row with the new order count, a new-data flag and the current and next watermarks."""
    return filter_new_headers(orders, watermark).selectExpr(
        f"TIMESTAMP_NTZ '{watermark.isoformat()}' AS watermark",
        "count(*) AS new_orders",
        "count(*) > 0 AS has_new_data",
        "max(order_date) AS next_watermark",
    )


def preview_load(
    orders: DataFrame,
    details: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Return one row of counts for what the next load would read, drop and append.

    The fact count is computed as headers times lines per order id, without building the fact rows.
    """
    parsed_orders = read_order_dates(orders).withColumn(
        "is_new", is_after_watermark(watermark)
    )
    counts_by_customer = parsed_orders.groupBy(*CUSTOMER_ATTRIBUTES, "is_new").count()
    order_metrics = _flag_existing_members(
        counts_by_customer, customers, CUSTOMER_ATTRIBUTES
    ).selectExpr(
        "count AS source_orders",
        "if(is_new IS NULL, count, 0) AS invalid_dates",
        "if(NOT is_new, count, 0) AS old_orders",
        "if(is_new, count, 0) AS new_orders",
        "if(is_new AND stored IS NULL, 1, 0) AS new_customers",
    )

    counts_by_order = (
        parsed_orders.filter("is_new")
        .groupBy("order_id")
        .agg(F.expr("count(*) AS headers"))
    )
    lines = details.select("order_id", *PRODUCT_ATTRIBUTES)
    counts_by_product = (
        lookup_join(lines, counts_by_order, ["order_id"], "inner", nulls_match=True)
        .groupBy(*PRODUCT_ATTRIBUTES)
        .agg(F.expr("count(*) AS new_lines"), F.expr("sum(headers) AS new_facts"))
    )
    line_metrics = _flag_existing_members(
        counts_by_product, products, PRODUCT_ATTRIBUTES
    ).selectExpr("new_lines", "new_facts", "if(stored IS NULL, 1, 0) AS new_products")

    metrics = order_metrics.unionByName(line_metrics, allowMissingColumns=True)
    return metrics.agg(*(count_sum(name).alias(name) for name in BATCH_METRIC_NAMES))


def _flag_existing_members(
    members: DataFrame, dimension: DataFrame, natural_key: tuple[str, ...]
) -> DataFrame:
    existing_members = dimension.selectExpr(*natural_key, "true AS stored").distinct()
    return join_on(members, existing_members, natural_key, "left", nulls_match=True)
