"""Source audits that detect data quality issues before loading."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero
from tallyhouse.models.staging import PLAUSIBLE_PROFIT, POSITIVE_AMOUNT
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.extract import filter_valid_dates
from tallyhouse.plans.order_dates import read_order_dates
from tallyhouse.plans.watermark import INITIAL_WATERMARK
from tallyhouse.quality.gate import NULL_MEASURE, NULL_PRODUCT
from tallyhouse.runtime import materialize, create_local_df
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES
from tallyhouse.sources.csv_records import (
    parse_header_names,
    split_fields,
    split_records,
)
from tallyhouse.sources.feeds import FEED_HEADERS
from tallyhouse.sources.warehouse import Change

ACCEPTED_LINES_TABLE = "accepted_order_lines"
QUARANTINED_LINES_TABLE = "quarantined_order_lines"

DAILY_LOAD_HOUR = 2


def classify_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Set each line's ``outcome`` to the first reason reports would exclude it, or ``accepted``."""
    per_order = read_order_dates(orders).groupBy("order_id")
    header_counts = per_order.agg(F.expr("count(order_date) AS dated"))
    outcome = f"""CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN dated IS NULL THEN 'no_header'
        WHEN dated = 0 THEN 'invalid_date'
        WHEN {NULL_MEASURE} THEN 'null_measure'
        WHEN {NULL_PRODUCT} THEN 'null_product'
        WHEN NOT ({POSITIVE_AMOUNT}) THEN 'bad_amount'
        WHEN NOT ({PLAUSIBLE_PROFIT}) THEN 'bad_profit'
        ELSE 'accepted'
    END AS outcome"""
    return lookup_join(details, header_counts, ["order_id"]).selectExpr(
        *details.columns, outcome
    )


def quarantine_lines(txn: Change, details: DataFrame, orders: DataFrame) -> None:
    """Overwrite the accepted and quarantined tables, routing each line to exactly one of them."""
    classified = classify_lines(details, orders)
    is_accepted = F.col("outcome") == "accepted"
    destination = F.when(is_accepted, ACCEPTED_LINES_TABLE).otherwise(
        QUARANTINED_LINES_TABLE
    )
    tables = dict.fromkeys(
        (ACCEPTED_LINES_TABLE, QUARANTINED_LINES_TABLE), classified.columns
    )
    txn.truncate(*tables)
    txn.append_routed(classified, destination, tables)


def find_duplicate_headers(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return orders with multiple valid headers and the extra facts and revenue they would add."""
    valid_headers = filter_valid_dates(orders).filter("order_id IS NOT NULL")
    duplicates = (
        valid_headers.groupBy("order_id", "order_date", *CUSTOMER_ATTRIBUTES)
        .count()
        .groupBy("order_id")
        .agg(F.expr("sum(count) AS headers"), F.expr("count(*) AS versions"))
        .filter("headers > 1")
    )
    return duplicates.join(aggregate_order_totals(details), "order_id", "left").select(
        *duplicates.columns,
        F.expr("coalesce(lines, 0) AS line_count"),
        F.expr("(headers - 1) * coalesce(lines, 0) AS surplus_facts"),
        money_or_zero(F.expr("(headers - 1) * amount")).alias("surplus_amount"),
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Return the number of ``lines`` and their total ``amount`` for each non-null order id."""
    per_order = lines.filter("order_id IS NOT NULL").groupBy("order_id")
    return per_order.agg(F.expr("count(*) AS lines"), F.expr("sum(amount) AS amount"))


def find_orders_skipped_by_watermark(
    orders: DataFrame, load_hour: int = DAILY_LOAD_HOUR
) -> DataFrame:
    """Return headers that daily loads skip because their date is on or before the watermark."""
    skipped = _simulate_daily_loads(orders, load_hour).filter("order_date <= watermark")
    return skipped.select("src_pos", "order_id", "order_date", "run_date", "watermark")


def find_lines_skipped_by_watermark(
    details: DataFrame, orders: DataFrame, load_hour: int = DAILY_LOAD_HOUR
) -> DataFrame:
    """Return lines that arrive after the last daily load that ingests a header for their order.

    The order looks complete in the warehouse, but these lines are never loaded. The join on
    order id is null-safe, as in the load itself.
    """
    loaded = _simulate_daily_loads(orders, load_hour).filter("order_date > watermark")
    last_header_runs = loaded.groupBy("order_id").agg(
        F.max("run_date").alias("header_run_date")
    )
    lines = details.select("src_pos", "order_id", "amount", _run_date(load_hour))
    matched = lookup_join(
        lines, last_header_runs, ["order_id"], "inner", nulls_match=True
    )
    return matched.filter("run_date > header_run_date").select(
        *lines.columns, "header_run_date"
    )


def _run_date(load_hour: int) -> Column:
    """Return the date of the first load that starts strictly after a row's arrival."""
    return F.expr(f"date(arrived_at + INTERVAL {24 - load_hour} HOURS) AS run_date")


def _simulate_daily_loads(orders: DataFrame, load_hour: int) -> DataFrame:
    """Add each header's ``run_date`` and the ``watermark`` set by previous runs."""
    headers = read_order_dates(orders).select("*", _run_date(load_hour))
    # One row per calendar day keeps both the unpartitioned window and the broadcast small.
    runs = headers.groupBy("run_date").agg(F.max("order_date").alias("latest"))
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(
        F.max("latest").over(prior_runs_window), F.lit(INITIAL_WATERMARK.date())
    )
    return headers.join(
        F.broadcast(runs.select("run_date", watermark.alias("watermark"))), "run_date"
    )


def audit_deliveries(landing_files: DataFrame) -> DataFrame:
    """Count malformed records and missing columns per landing file, and flag duplicate files.

    Each file body is reduced map-side to metrics and a SHA-256 digest to avoid shuffling it.
    """
    expected = F.lit([]).cast("array<string>")
    for feed, headers in FEED_HEADERS.items():
        expected = F.when(F.col("feed") == feed, F.lit(list(headers))).otherwise(
            expected
        )
    file_records = landing_files.select(
        "file_id",
        "feed",
        F.sha2("body", 256).alias("digest"),
        split_records("body").alias("cut"),
    )
    parsed = file_records.withColumns(
        {
            "missing": F.array_except(
                expected, parse_header_names(F.expr("coalesce(get(cut, 0), '')"))
            ),
            "widths": F.transform("cut", lambda record: F.size(split_fields(record))),
        }
    )
    file_metrics = materialize(
        parsed.selectExpr(
            "file_id",
            "feed",
            "bigint(greatest(size(widths) - 1, 0)) AS records",
            "bigint(size(filter(widths, width -> width < widths[0]))) AS short_records",
            "bigint(size(filter(widths, width -> width > widths[0]))) AS long_records",
            "size(missing) AS missing_columns",
            "digest",
        )
    ).rows
    originals = file_metrics.groupBy("feed", "digest").agg(
        F.min("file_id").alias("original")
    )
    return lookup_join(file_metrics, originals, ["feed", "digest"]).selectExpr(
        *file_metrics.drop("digest").columns,
        "nullif(original, file_id) AS duplicate_of",
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, padding, length, cardinality and skew of string columns in one scan per table."""
    placeholder_rows, unpivoted = [], []
    for table, df in tables.items():
        columns = [column for column, dtype in df.dtypes if dtype == "string"]
        placeholder_rows += [(table, column, 0) for column in columns]
        tagged = df.withColumn("table_name", F.lit(table))
        unpivoted.append(tagged.unpivot("table_name", columns, "column_name", "value"))
    per_value = reduce(DataFrame.unionByName, unpivoted).groupBy(
        "table_name", "column_name", "value"
    )
    # Add a zero-count row per column so that columns of empty tables appear in the result.
    placeholders = create_local_df(
        unpivoted[0].sparkSession,
        placeholder_rows,
        {"table_name": "string", "column_name": "string", "count": "bigint"},
    )
    metrics = (
        "sum(count) AS row_count",
        "sum(if(value IS NULL, count, 0)) AS null_count",
        "sum(if(value = '', count, 0)) AS empty_count",
        r"sum(if(value <> btrim(value, ' \t'), count, 0)) AS padded_count",
        "count(value) AS distinct_count",
        "max(if(value IS NULL, 0, count)) AS top_count",
        "coalesce(max(length(value)), 0) AS max_length",
    )
    return (
        per_value.count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(*map(F.expr, metrics))
    )
