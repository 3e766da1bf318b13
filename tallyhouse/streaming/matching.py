"""Join the order header stream with the order line stream.

Spark's built-in stream-stream join processes each order id in a single task, drops rows behind its
watermark, and emits unmatched rows only after later data arrives. This module stores the join
state in a table instead. Skewed keys are split as in any batch join, a matching row may arrive
arbitrarily late, and the results are complete after every micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.warehouse import Change, Snapshot
from tallyhouse.streaming.sink import WarehouseSink

ARRIVALS_TABLE = "order_arrivals"
MATCHES_TABLE = "order_line_matches"
UNMATCHED_TABLE = "unmatched_arrivals"

_ARRIVAL_KEY = ["is_header", "src_pos"]


def match_lines(
    sink: WarehouseSink, orders: DataFrame, details: DataFrame, hours: int = 24
) -> StreamingQuery:
    """Join headers and lines of the same order that arrive at most ``hours`` apart.

    Matches are appended to ``MATCHES_TABLE``. Unmatched rows are appended to ``UNMATCHED_TABLE``
    and deleted from it if a match arrives later.
    """
    common_cols = ("src_pos", "order_id", "arrived_at")
    arrivals = orders.selectExpr("true AS is_header", *common_cols).unionByName(
        details.selectExpr("false AS is_header", *common_cols, "amount"),
        allowMissingColumns=True,
    )
    with sink.warehouse.change() as txn:
        txn.create(ARRIVALS_TABLE, arrivals)
        txn.create(UNMATCHED_TABLE, arrivals)
        empty_df = txn.read(ARRIVALS_TABLE, [])
        txn.create(MATCHES_TABLE, _pairs(empty_df, empty_df, hours))
    return sink.add(
        "match_lines", arrivals, lambda txn, df: _match_arrivals(txn, df, hours)
    )


def get_match_results(snapshot: Snapshot) -> DataFrame:
    """Return all matched pairs and unmatched rows, distinguished by a ``status`` column."""
    unmatched_df = snapshot.table(UNMATCHED_TABLE).selectExpr(
        "if(is_header, src_pos, NULL) AS header_pos",
        "if(is_header, NULL, src_pos) AS line_pos",
        "order_id",
        "amount",
        "if(is_header, 'header_only', 'line_only') AS status",
    )
    return (
        snapshot.table(MATCHES_TABLE)
        .withColumn("status", F.lit("matched"))
        .unionByName(unmatched_df)
    )


def _match_arrivals(txn: Change, batch_df: DataFrame, hours: int) -> None:
    history_df = txn.table(ARRIVALS_TABLE)
    new = txn.append(
        ARRIVALS_TABLE, batch_df, first=F.min("arrived_at"), last=F.max("arrived_at")
    )
    if not new.count:
        return
    # The time filter is pushed down to the scan, so micro-batch cost does not grow with history.
    tolerance = timedelta(hours=hours)
    in_window = F.expr(
        f"arrived_at BETWEEN TIMESTAMP_NTZ '{new.figures['first'] - tolerance}' "
        f"AND TIMESTAMP_NTZ '{new.figures['last'] + tolerance}'"
    )
    existing_df = history_df.filter(in_window)
    matches_df = _pairs(new.rows, new.rows.unionByName(existing_df), hours).unionByName(
        _pairs(existing_df, new.rows, hours)
    )
    matched_keys = (
        txn.append(MATCHES_TABLE, matches_df)
        .rows.selectExpr(
            "stack(2, true, header_pos, false, line_pos) AS (is_header, src_pos)"
        )
        .distinct()
    )
    txn.rewrite(
        UNMATCHED_TABLE,
        lambda df: df.filter(in_window).join(matched_keys, _ARRIVAL_KEY, "left_semi"),
        lambda df: df.join(matched_keys, _ARRIVAL_KEY, "left_anti"),
    )
    txn.append(UNMATCHED_TABLE, new.rows.join(matched_keys, _ARRIVAL_KEY, "left_anti"))


def _pairs(header_source: DataFrame, line_source: DataFrame, hours: int) -> DataFrame:
    """Join on order id and time bucket, so a recurring order's lines only join to nearby headers.

    Each bucket spans twice ``hours``, so a header's join window always overlaps exactly two.
    """
    hour_expr = "timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', arrived_at)"
    first_period = f"({hour_expr} - {hours}) div {2 * hours}"
    headers = header_source.filter("is_header AND order_id IS NOT NULL").selectExpr(
        "order_id",
        f"explode(array({first_period}, {first_period} + 1)) AS period",
        "src_pos AS header_pos",
        "arrived_at AS header_at",
    )
    lines = line_source.filter("NOT is_header AND order_id IS NOT NULL").selectExpr(
        "order_id",
        f"{hour_expr} div {2 * hours} AS period",
        "src_pos AS line_pos",
        "arrived_at",
        "amount",
    )
    return (
        skew_join(lines, headers, ["order_id", "period"])
        .filter(f"abs(arrived_at - header_at) <= INTERVAL {hours} HOURS")
        .select("header_pos", "line_pos", "order_id", "amount")
    )
