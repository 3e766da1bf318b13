"""High watermark for incremental loads: the latest order date ingested by any load.

Unrelated to event-time watermarks in Structured Streaming.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.runtime import WriteResult, materialize
from tallyhouse.sources.warehouse import Change

# Default watermark before the first load.
INITIAL_WATERMARK = datetime(1900, 1, 1)

_ORDER_KEY = ("order_id", "order_date")


def get_max_tracked_watermark(tracker: DataFrame) -> datetime | None:
    """Return the maximum tracked watermark, which may not be the most recently recorded one."""
    return tracker.selectExpr("max(last_load_date)").collect()[0][0]


def read_watermark(tracker: DataFrame) -> datetime:
    """Return the starting watermark for the next load."""
    return get_max_tracked_watermark(tracker) or INITIAL_WATERMARK


def is_after_watermark(
    watermark: datetime, timestamp_col: str = "ordered_at"
) -> Column:
    """Return ``timestamp_col > watermark``, treating dates as midnight and propagating nulls."""
    return F.expr(
        f"CAST({timestamp_col} AS timestamp_ntz) > TIMESTAMP_NTZ '{watermark.isoformat()}'"
    )


def record_watermark(txn: Change, latest: date) -> None:
    """Append a load's latest order date to the tracker with the next id."""
    entry = txn.table("load_tracker").selectExpr(
        "coalesce(max(id), 0) + 1 AS id",
        f"TIMESTAMP_NTZ '{latest.isoformat()}' AS last_load_date",
    )
    txn.append("load_tracker", entry)


def select_headers_ignoring_watermark(
    txn: Change, headers: DataFrame, job: str
) -> WriteResult:
    """Select the dated headers to load for a job that does not filter by watermark.

    The job can run before or after watermark-based loads without duplicating facts: it advances
    the watermark to cover its input, and if another job has advanced the watermark, it skips
    orders up to that point that already exist with the same id and date.
    """
    metrics = {"first": F.min("order_date"), "last": F.max("ordered_at")}
    incoming = materialize(headers, **metrics)
    if not incoming.count:
        return incoming
    own_key = f"{job}.own_watermark"
    other_job_key = f"{job}.foreign_watermark"
    watermark = get_max_tracked_watermark(txn.table("load_tracker"))
    latest = incoming.figures["last"]
    if watermark and watermark.isoformat() != txn.notes.get(own_key):
        txn.notes[other_job_key] = watermark.isoformat()
    if not watermark or latest > watermark:
        record_watermark(txn, latest)
        txn.notes[own_key] = latest.isoformat()
    if other_job_key not in txn.notes:
        return incoming
    overlap_end = min(datetime.fromisoformat(txn.notes[other_job_key]), latest).date()
    if incoming.figures["first"] > overlap_end:
        return incoming
    in_overlap = F.col("order_date").between(incoming.figures["first"], overlap_end)
    existing = txn.table("fact_orders").filter(in_overlap)
    return materialize(anti_join(incoming.rows, existing, _ORDER_KEY, nulls_match=True))
