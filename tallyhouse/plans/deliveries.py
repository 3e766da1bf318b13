"""File-based incremental load: ingest each CSV file exactly once, including late-arriving files.

Orders and lines are retained after loading, so they can arrive in either order, any number of runs
apart. Each matching pair becomes a fact in the first run where both are available.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join, semi_join, lookup_join
from tallyhouse.plans.extract import filter_new_headers
from tallyhouse.plans.star import append_orders, append_targets
from tallyhouse.plans.watermark import (
    INITIAL_WATERMARK,
    select_headers_ignoring_watermark,
)
from tallyhouse.runtime import (
    WriteResult,
    materialize,
    short_lived_scratch,
    run_concurrently,
    create_local_df,
)
from tallyhouse.schemas import WAREHOUSE_TABLES
from tallyhouse.sources import files
from tallyhouse.sources.csv_records import decode_file_uri, read_text
from tallyhouse.sources.feeds import FEED_TABLES, Feeds, parse_records
from tallyhouse.sources.listed_files import read_listed
from tallyhouse.sources.warehouse import Change, Snapshot, Warehouse

log = logging.getLogger(__name__)

FILES_TABLE = "delivered_files"
ORDERS_TABLE = "delivered_orders"
LINES_TABLE = "delivered_lines"
TARGETS_TABLE = "delivered_targets"

_FILE_COLUMNS = {
    "uri": "string",
    "feed": "string",
    "digest": "string",
    "skipped": "boolean",
}


@dataclass(frozen=True)
class DeliveryRunResult:
    """Counts of new files, those skipped as duplicates, and the orders and facts added by a run."""

    new_files: int = 0
    skipped_files: int = 0
    new_orders: int = 0
    new_facts: int = 0


def load_deliveries(warehouse: Warehouse, landing_dir: str) -> DeliveryRunResult:
    """Load the files under ``landing_dir`` that are not yet registered in ``delivered_files``.

    A file's subdirectory determines its feed: ``orders``, ``details`` or ``targets``. Files are
    deduplicated by feed and content. They are never reprocessed, so they must be complete on
    arrival and immutable afterwards. Each run commits atomically and writes nothing if there are
    no new files.
    """
    with short_lived_scratch(warehouse.spark), warehouse.change() as txn:
        new_files = materialize(_find_new_files(txn, landing_dir))
        if not new_files.count:
            return DeliveryRunResult()
        registered_files, feeds = _ingest_files(txn, landing_dir, new_files.rows)
        result = DeliveryRunResult(
            registered_files.count,
            registered_files.figures["skipped"],
            *_load_delivered_records(txn, feeds),
        )
    log.info("Loaded deliveries: %s", result)
    return result


def get_pending_lines(state: Snapshot) -> DataFrame:
    """Return the delivered lines whose order header has not arrived yet."""
    lines = state.table(LINES_TABLE)
    orders = state.table(ORDERS_TABLE)
    return anti_join(lines, orders, ["order_id"], nulls_match=True)


def _find_new_files(txn: Change, landing_dir: str) -> DataFrame:
    """Return unregistered files. Uses a file listing because a row scan would miss empty files."""
    listing = files.list_input_files(read_text(txn.spark, landing_dir))
    if FILES_TABLE in txn.tables:
        listing = listing.join(txn.table(FILES_TABLE), "uri", "left_anti")
    return listing.withColumn("file_path", decode_file_uri("uri"))


def _ingest_files(
    txn: Change, landing_dir: str, new_files: DataFrame
) -> tuple[WriteResult, Feeds]:
    """Register the new files and parse those that are not duplicates."""
    relative_path = F.substr(
        "file_path", F.lit(len(files.qualify_path(txn.spark, landing_dir)) + 2)
    )
    file_feed = F.substring_index(relative_path, "/", 1)
    with read_listed(new_files) as contents:
        registered_files = _register_files(
            txn, new_files.withColumn("feed", file_feed), contents.digests()
        )
        duplicate_paths = registered_files.rows.filter("skipped").select(
            decode_file_uri("uri").alias("file_path")
        )
        skipped_paths = materialize(duplicate_paths).rows

        def parse_feed(feed: str) -> DataFrame:
            return parse_records(
                txn, contents.records(file_feed == feed, skipped_paths), feed
            )

        parse_tasks = (partial(parse_feed, feed) for feed in FEED_TABLES)
        return registered_files, Feeds(*run_concurrently(txn.spark, *parse_tasks))


def _register_files(
    txn: Change, new_files: DataFrame, digests: DataFrame
) -> WriteResult:
    """Append new files to ``delivered_files``, flagging duplicates as ``skipped``."""
    hashed_files = (
        new_files.join(digests, "file_path", "left")
        .drop("file_path")
        .fillna("empty", "digest")
    )
    hashed_files = materialize(hashed_files).rows
    txn.create(FILES_TABLE, create_local_df(txn.spark, [], _FILE_COLUMNS))
    existing_files = txn.table(FILES_TABLE).selectExpr("'' AS uri", "feed", "digest")
    first_uris = (
        hashed_files.unionByName(existing_files)
        .groupBy("feed", "digest")
        .agg(F.min("uri").alias("first"))
    )
    flagged_files = lookup_join(
        hashed_files, first_uris, ["feed", "digest"]
    ).withColumn("skipped", F.expr("uri <> first"))
    return txn.append(FILES_TABLE, flagged_files, skipped=F.count_if("skipped"))


def _load_delivered_records(txn: Change, feeds: Feeds) -> tuple[int, int]:
    """Store new records, append newly matched facts, and return the new order and fact counts."""
    for name in WAREHOUSE_TABLES:
        txn.create(name)
    valid_orders = filter_new_headers(feeds.orders, INITIAL_WATERMARK)
    txn.create(ORDERS_TABLE, valid_orders)
    existing_orders = txn.table(ORDERS_TABLE)
    new_orders, new_lines, new_targets = run_concurrently(
        txn.spark,
        lambda: txn.append(ORDERS_TABLE, valid_orders),
        lambda: txn.append(LINES_TABLE, feeds.details),
        lambda: txn.append(TARGETS_TABLE, feeds.targets),
    )

    new_headers = select_headers_ignoring_watermark(
        txn, new_orders.rows, "load_deliveries"
    )
    headers_with_late_lines = materialize(
        semi_join(existing_orders, new_lines.rows, ["order_id"], nulls_match=True)
    )
    fact_count = sum(
        append_orders(txn, headers.rows, lines)["fact_orders"].count
        for headers, lines in (
            (headers_with_late_lines, new_lines.rows),
            (new_headers, txn.table(LINES_TABLE)),
        )
        if headers.count
    )
    if new_orders.count or new_targets.count:
        target_period_orders = new_orders.rows if new_orders.count else existing_orders
        append_targets(txn, target_period_orders, txn.table(TARGETS_TABLE))
    return new_orders.count, fact_count
