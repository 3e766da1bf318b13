"""Streaming jobs for order headers. Late-arriving headers are never dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.plans.extract import filter_valid_dates
from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.plans.star import CUSTOMERS, append_orders
from tallyhouse.plans.watermark import (
    select_headers_ignoring_watermark,
    is_after_watermark,
    read_watermark,
)
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES
from tallyhouse.sources.warehouse import Change
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.streaming.state import KeyedState

ROUTE_TABLES = {route: f"{route}_orders" for route in ("new", "old", "invalid")}
CUSTOMER_ACTIVITY = KeyedState("customer_activity", CUSTOMER_ATTRIBUTES)

_ROUTING_WATERMARK_KEY = "route_orders.watermark"
_MAX_CUSTOMER_ID_KEY = "track_customers.highest_id"


def route_orders(sink: WarehouseSink, orders: DataFrame) -> StreamingQuery:
    """Append each header, with its ``parsed_date``, to the new, old or invalid orders table.

    The load watermark that separates new from old is read when the stream first starts and then
    persisted, so a restart cannot change how a header is routed.
    """
    parsed_df = read_order_dates(orders.withColumn("as_sent", F.struct("*")))
    dated_df = parsed_df.selectExpr(
        "as_sent.*", "order_date AS parsed_date", "ordered_at"
    )
    output_df = dated_df.drop("ordered_at")
    with sink.warehouse.change() as txn:
        for table in ROUTE_TABLES.values():
            txn.create(table, output_df)
        if _ROUTING_WATERMARK_KEY not in txn.notes:
            tracker_df = txn.table("load_tracker")
            txn.notes[_ROUTING_WATERMARK_KEY] = read_watermark(tracker_df).isoformat()
    is_new = is_after_watermark(
        datetime.fromisoformat(txn.notes[_ROUTING_WATERMARK_KEY])
    )
    destination = (
        F.when(is_new, ROUTE_TABLES["new"])
        .when(~is_new, ROUTE_TABLES["old"])
        .otherwise(ROUTE_TABLES["invalid"])
    )
    columns_by_table = dict.fromkeys(ROUTE_TABLES.values(), output_df.columns)
    return sink.add(
        "route_orders",
        dated_df,
        lambda txn, df: txn.append_routed(df, destination, columns_by_table),
    )


def load_star(
    sink: WarehouseSink, orders: DataFrame, details: DataFrame
) -> StreamingQuery:
    """Stream headers with valid dates into the star schema, joining lines from a static table.

    New dimension rows, the facts that reference them and the watermark are committed atomically.
    Batch loads may run before, between and after streaming runs without duplicating facts.
    """

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        new_headers = select_headers_ignoring_watermark(txn, batch_df, "load_star")
        if new_headers.count:
            append_orders(txn, new_headers.rows, details)

    return sink.add(
        "load_star", filter_valid_dates(orders).drop("arrived_at"), process_batch
    )


def track_customers(sink: WarehouseSink, orders: DataFrame) -> StreamingQuery:
    """Maintain one row per customer with a stable id, header count and first and last seen times.

    The state is seeded from the customer dimension, and new customers get ids above its maximum.
    Use ``CUSTOMER_ACTIVITY.read`` to read the current rows.
    """
    with sink.warehouse.change() as txn:
        if CUSTOMER_ACTIVITY.table not in txn.tables:
            _init_state_from_dimension(txn)
    CUSTOMER_ACTIVITY.publish(
        sink.warehouse, "Each customer's id, headers and times seen."
    )
    return sink.add(
        "track_customers",
        orders.select("arrived_at", *CUSTOMER_ATTRIBUTES),
        _record_activity,
    )


def _init_state_from_dimension(txn: Change) -> None:
    dim_df = txn.table("dim_customers")
    customers = dim_df.groupBy(*CUSTOMER_ATTRIBUTES).agg(
        F.min("customer_id").alias("customer_id")
    )
    initial_state_df = customers.selectExpr(
        "*",
        "customer_id AS stored_id",
        "0L AS headers",
        "CAST(NULL AS timestamp_ntz) AS first_seen",
        "CAST(NULL AS timestamp_ntz) AS last_seen",
    )
    _, txn.notes[_MAX_CUSTOMER_ID_KEY] = run_concurrently(
        txn.spark,
        lambda: CUSTOMER_ACTIVITY.put(txn, initial_state_df),
        lambda: CUSTOMERS.highest_key(dim_df),
    )


def _record_activity(txn: Change, headers: DataFrame) -> None:
    agg_exprs = (
        "count(*) AS arrivals",
        "min(arrived_at) AS earliest",
        "max(arrived_at) AS latest",
    )
    deltas = CUSTOMER_ACTIVITY.changes(
        headers.groupBy(*CUSTOMER_ATTRIBUTES).agg(*map(F.expr, agg_exprs))
    )
    existing_df = CUSTOMER_ACTIVITY.before(txn, deltas)
    joined_df = join_on(
        deltas.rows, existing_df, CUSTOMER_ATTRIBUTES, "left", nulls_match=True
    )
    merged = materialize(
        joined_df.selectExpr(
            *CUSTOMER_ATTRIBUTES,
            "customer_id",
            "stored_id",
            "coalesce(headers, 0) + arrivals AS headers",
            "least(first_seen, earliest) AS first_seen",
            "greatest(last_seen, latest) AS last_seen",
        ),
        newcomers=F.count_if(F.isnull("customer_id")),
    )
    upserts_df = merged.rows.filter("customer_id IS NOT NULL")
    if new_count := merged.figures["newcomers"]:
        new_df = merged.rows.filter("customer_id IS NULL")
        numbered_df = add_row_numbers(
            new_df, ["first_seen", *CUSTOMER_ATTRIBUTES], "customer_id", new_count
        )
        new_id = F.col("customer_id") + txn.notes[_MAX_CUSTOMER_ID_KEY]
        upserts_df = upserts_df.unionByName(
            numbered_df.withColumn("customer_id", new_id)
        )
        txn.notes[_MAX_CUSTOMER_ID_KEY] += new_count
    CUSTOMER_ACTIVITY.put(txn, upserts_df)
