"""Incremental load: ingest the orders after the watermark, then advance the watermark."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.plans.star import append_orders, append_targets
from tallyhouse.plans.watermark import (
    is_after_watermark,
    read_watermark,
    record_watermark,
)
from tallyhouse.runtime import (
    WriteResult,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
    run_concurrently,
    create_local_df,
    write_rows,
)
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, STAR_TABLES, WAREHOUSE_TABLES
from tallyhouse.sources.feeds import Feeds, open_feeds
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

HELD_ORDERS_TABLE = "held_orders"

# A large batch's lines are read three times. Above this fraction of the source, materializing them
# first would read more rows than it saves.
_IN_PLACE_THRESHOLD = 2 / 3


@dataclass(frozen=True)
class LoadRules:
    """Options for parsing order ``dates`` and assigning sales targets to a period.

    See :func:`read_order_dates` and :func:`append_targets` for valid values. With ``hold_future``,
    headers dated after their arrival date are quarantined in ``held_orders`` instead of loaded into
    the star schema, so that one mistyped year cannot advance the watermark past all upcoming orders.
    """

    dates: str = "strict"
    target_period: str = "batch"
    hold_future: bool = False


DEFAULT_RULES = LoadRules()


@dataclass(frozen=True)
class LoadResult:
    """Summary of the rows a load read, dropped and appended, and the resulting watermark.

    The watermark is a date unless it has a time of day. ``held_orders`` is None if ``hold_future`` is off.
    """

    source_orders: int
    invalid_dates: int
    held_orders: int | None
    headers: WriteResult
    appended: Mapping[str, WriteResult]
    watermark: date

    def figures(self) -> dict[str, int]:
        """Return the header counts, followed by the number of rows appended to each table."""
        dropped_counts = {"invalid_dates": self.invalid_dates}
        if self.held_orders is not None:
            dropped_counts["held_orders"] = self.held_orders
        return {
            "source_orders": self.source_orders,
            **dropped_counts,
            "old_orders": self.source_orders
            - sum(dropped_counts.values())
            - self.headers.count,
            "new_orders": self.headers.count,
            **{
                name: write_result.count for name, write_result in self.appended.items()
            },
        }


def run_load(
    spark: SparkSession,
    source: str | Mapping[str, str],
    location: str,
    *,
    source_format: str = "parquet",
    schema: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> LoadResult:
    """Load the new orders from ``source`` into the warehouse at ``location``.

    The rows and the new watermark are committed atomically. A failed load is invisible to readers
    and safe to retry; a load with no new data writes nothing. All scratch data except the loaded
    headers is cleaned up afterwards.
    """
    return load_into(Warehouse(spark, location, schema), source, source_format, rules)


def load_into(
    warehouse: Warehouse,
    source: str | Mapping[str, str],
    source_format: str,
    rules: LoadRules,
) -> LoadResult:
    """Run the incremental load on an already open warehouse; see :func:`run_load`."""
    headers_dir = create_scratch_folder(warehouse.spark, "headers")
    with short_lived_scratch(warehouse.spark):
        feeds = open_feeds(warehouse, source, source_format)
        with warehouse.change() as txn:
            live = source_format == "catalog"
            return load_new_orders(txn, feeds, rules, headers_dir, live=live)


def load_new_orders(
    txn: Change,
    feeds: Feeds,
    rules: LoadRules = DEFAULT_RULES,
    headers_dir: str | None = None,
    *,
    live: bool = False,
) -> LoadResult:
    """Run one incremental load within ``txn``, creating any missing warehouse tables.

    The loaded headers are written to ``headers_dir``, or to scratch space by default. Feeds that
    are ``live`` may change between reads, so their lines are always materialized first.
    """
    for name in WAREHOUSE_TABLES:
        txn.create(name)
    watermark = read_watermark(txn.table("load_tracker"))

    observation = Observation()
    is_quarantined = F.expr(
        "(order_date > date(arrived_at)) IS TRUE" if rules.hold_future else "false"
    )
    parsed_orders = read_order_dates(
        feeds.orders.withColumn("as_sent", F.struct("*")), rules.dates
    )
    columns = ("src_pos", "order_id", "order_date", "ordered_at", *CUSTOMER_ATTRIBUTES)
    count_exprs = (
        "count(*) AS orders",
        "count(order_date) AS valid",
        "count_if(held) AS held",
    )
    flagged_orders = parsed_orders.select(
        *columns,
        is_quarantined.alias("held"),
        F.when(is_quarantined, F.col("as_sent")).alias("as_sent"),
    )
    observed_orders = flagged_orders.observe(observation, *map(F.expr, count_exprs))
    batch_orders = observed_orders.filter(is_after_watermark(watermark) | F.col("held"))
    output_dir = f"{headers_dir or create_scratch_folder(txn.spark, 'headers')}/rows"
    if rules.hold_future:
        headers = _write_with_quarantine(txn, batch_orders, output_dir)
    else:
        headers = write_rows(
            batch_orders.select(*columns),
            output_dir,
            **_build_date_metrics(F.lit(True)),
        )
    source_count, valid_count, quarantined_count = (
        observation.get[name] for name in ("orders", "valid", "held")
    )

    if headers.count:
        watermark = headers.figures["latest"]
        date_rows = [(day,) for day in headers.figures["days"]]
        star_results, targets_result = run_concurrently(
            txn.spark,
            lambda: append_orders(
                txn,
                headers.rows,
                feeds.details,
                days=create_local_df(txn.spark, date_rows, {"order_date": "date"}),
                in_place=not live
                and headers.count > _IN_PLACE_THRESHOLD * source_count,
            ),
            lambda: append_targets(
                txn, headers.rows, feeds.targets, rules.target_period
            ),
        )
        appended = {**star_results, "fact_sales_targets": targets_result}
        record_watermark(txn, watermark)
    else:
        appended = {
            name: WriteResult(empty_table(txn.spark, name), 0, {})
            for name in STAR_TABLES
        }

    reported_watermark = watermark.date() if watermark.time() == time.min else watermark
    quarantined_count = quarantined_count if rules.hold_future else None
    result = LoadResult(
        source_count,
        source_count - valid_count,
        quarantined_count,
        headers,
        appended,
        reported_watermark,
    )
    log.info("Loaded up to %s: %s", reported_watermark, result.figures())
    return result


def _build_date_metrics(loaded: Column) -> dict[str, Column]:
    """Build aggregates for the ``latest`` timestamp and distinct ``days`` where ``loaded`` is true."""
    return {
        "latest": F.max(F.when(loaded, F.col("ordered_at"))),
        "days": F.collect_set(F.when(loaded, F.col("order_date"))),
    }


def _write_with_quarantine(
    txn: Change, headers: DataFrame, output_dir: str
) -> WriteResult:
    """Write the headers, quarantine the raw records of those flagged ``held``, and return the rest.

    Both groups go to the same files, so the source is read and its dates are parsed only once.
    """
    is_quarantined = F.col("held")
    write_result = write_rows(
        headers,
        output_dir,
        loaded=F.count_if(~is_quarantined),
        **_build_date_metrics(~is_quarantined),
    )
    if write_result.figures["loaded"] < write_result.count:
        _quarantine_headers(
            txn, write_result.rows.filter(is_quarantined).select("as_sent.*")
        )
    # Omit the mostly null as_sent, or Spark attributes much of the file size to it and underestimates the rest.
    stored_headers = txn.spark.read.schema(headers.drop("as_sent").schema).parquet(
        output_dir
    )
    return WriteResult(
        stored_headers.filter(~is_quarantined).drop("held"),
        write_result.figures["loaded"],
        write_result.figures,
    )


def _quarantine_headers(txn: Change, headers: DataFrame) -> None:
    """Append headers to the quarantine table, skipping those quarantined by a previous load."""
    txn.create(HELD_ORDERS_TABLE, headers)
    new_headers = materialize(headers.exceptAll(txn.table(HELD_ORDERS_TABLE)))
    if new_headers.count:
        txn.append(HELD_ORDERS_TABLE, new_headers.rows)
