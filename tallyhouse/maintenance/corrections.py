"""Load the late-arriving and corrected orders that the watermark skips, and track their history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import anti_join, lookup_join, skew_join, prune_by_keys
from tallyhouse.operators.ordered import apply_sliced_window, slice_skewed_groups
from tallyhouse.plans.extract import filter_valid_dates
from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.plans.star import append_orders
from tallyhouse.plans.watermark import is_after_watermark, read_watermark
from tallyhouse.runtime import materialize
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, MEASURES, PRODUCT_ATTRIBUTES
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import Change

HISTORY_TABLE = "order_header_history"


def backfill_late_orders(txn: Change, feeds: Feeds) -> DataFrame:
    """Append missing orders at or before the watermark, without advancing it.

    Returns the appended order lines with their customer and product attributes.
    """
    watermark = read_watermark(txn.table("load_tracker"))
    orders = read_order_dates(feeds.orders).filter("order_id IS NOT NULL")
    skipped_orders = orders.filter(~is_after_watermark(watermark))
    late_orders = materialize(
        anti_join(skipped_orders, txn.table("fact_orders"), ["order_id"])
    )
    if late_orders.count:
        append_orders(txn, late_orders.rows, feeds.details)
    return skew_join(
        late_orders.rows.select("order_id", "order_date", *CUSTOMER_ATTRIBUTES),
        feeds.details.select("order_id", *PRODUCT_ATTRIBUTES, *MEASURES),
        ["order_id"],
    )


def merge_orders(txn: Change, feeds: Feeds) -> DataFrame:
    """Upsert each source order into the fact table once, using its latest valid header.

    Ignores the watermark and rewrites only the batches that contain a replaced order. Returns
    all facts after the merge with the ``action`` taken: kept, replaced or inserted.
    """
    headers = filter_valid_dates(feeds.orders).filter("order_id IS NOT NULL")
    latest_headers = first_per_key(
        headers, ["order_id"], [F.desc("arrived_at"), F.desc("src_pos")]
    )
    source_orders = materialize(
        latest_headers.join(feeds.details.select("order_id").distinct(), "order_id")
    ).rows
    order_folders = materialize(_find_order_folders(txn, source_orders)).rows
    replaced_orders = materialize(
        order_folders.selectExpr("order_id", "'replaced' AS action").distinct()
    ).rows
    txn.rewrite_folders(
        "fact_orders",
        [folder for (folder,) in order_folders.select("_folder").distinct().collect()],
        lambda facts: lookup_join(facts, replaced_orders, ["order_id"], "left_anti"),
    )
    unchanged_facts = txn.table("fact_orders").withColumn("action", F.lit("kept"))
    upserted_facts = append_orders(txn, source_orders, feeds.details)[
        "fact_orders"
    ].rows
    return unchanged_facts.unionByName(
        lookup_join(upserted_facts, replaced_orders, ["order_id"]).fillna(
            "inserted", "action"
        )
    )


def _find_order_folders(txn: Change, orders: DataFrame) -> DataFrame:
    """Return the distinct ``order_id`` and ``_folder`` pairs in the fact table for ``orders``."""
    if not txn.batches("fact_orders"):
        return orders.selectExpr("order_id", "'' AS _folder").limit(0)
    facts = prune_by_keys(txn.with_files("fact_orders"), orders, ["order_id"])
    return (
        facts.select("order_id", "_folder")
        .distinct()
        .join(orders, "order_id", "left_semi")
    )


def build_header_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's date and customer, with validity intervals.

    A header that is unchanged from the previous one does not create a new version.
    """
    partition_keys = ["order_id"]
    sort_keys = ["arrived_at", "src_pos"]
    headers = read_order_dates(orders.filter("order_id IS NOT NULL")).select(
        *partition_keys,
        *sort_keys,
        F.struct("order_date", *CUSTOMER_ATTRIBUTES).alias("content"),
    )
    sliced = slice_skewed_groups(headers, partition_keys, sort_keys)
    with_previous = apply_sliced_window(
        sliced, partition_keys, sort_keys, previous={"before": F.col("content")}
    )
    versions = apply_sliced_window(
        with_previous.filter("content IS DISTINCT FROM before").drop("before"),
        partition_keys,
        sort_keys,
        running={"version": F.lit(1)},
        following={"valid_to": F.col("arrived_at")},
    )
    return versions.selectExpr(
        "order_id",
        "int(version) AS version",
        "content.*",
        "arrived_at AS valid_from",
        "valid_to",
    )


def rebuild_header_history(txn: Change, feeds: Feeds) -> DataFrame:
    """Overwrite the history table with :func:`build_header_history` and return the new rows."""
    return txn.replace(HISTORY_TABLE, build_header_history(feeds.orders)).rows
