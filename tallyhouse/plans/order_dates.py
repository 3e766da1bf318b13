"""Parse order dates, optionally inferring or imputing those that fail strict parsing."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import lenient_date, strict_date, cast_if_temporal
from tallyhouse.functions.free_dates import infer_dates

# Imputed for every row when none of the dates can be parsed.
FALLBACK_ORDER_DATE = date(2018, 1, 1)

DATE_HANDLING_MODES = ("strict", "lenient", "impute")


def compute_mode(df: DataFrame, column: Column) -> Any:
    """Return the most frequent non-null value (the smallest on a tie), or None if there is none."""
    counts = df.groupBy(column.alias("value")).count()
    mode_row = counts.orderBy(F.isnull("value"), F.desc("count"), "value").first()
    return mode_row["value"] if mode_row else None


def read_order_dates(orders: DataFrame, date_handling: str = "strict") -> DataFrame:
    """Parse the ``order_date`` string into a date, or null if the header cannot be loaded.

    ``strict`` accepts the three numeric formats. ``lenient`` tries all declared formats, then falls
    back to inference. ``impute`` also fills the remaining nulls with the most frequent date.

    Adds an ``ordered_at`` column for watermark comparison: the original value if the source has
    timestamps, otherwise the date at midnight.
    """
    if date_handling not in DATE_HANDLING_MODES:
        raise ValueError(
            f"The date handling must be one of {', '.join(DATE_HANDLING_MODES)}."
        )
    with_timestamp = orders.withColumn(
        "ordered_at", cast_if_temporal("order_date", "timestamp_ntz")
    )
    if date_handling == "strict":
        parsed_orders = with_timestamp.withColumn(
            "order_date", strict_date("order_date")
        )
    else:
        with_lenient_date = with_timestamp.withColumn(
            "declared", lenient_date("order_date")
        )
        unparsed_text = F.when(F.isnull("declared"), F.col("order_date").cast("string"))
        with_inferred_date = _infer_dates_from_arrival(
            with_lenient_date.withColumn("order_date", unparsed_text)
        )
        parsed_orders = with_inferred_date.withColumn(
            "order_date", F.coalesce("declared", "inferred_date")
        )
        parsed_orders = (
            impute_dates(parsed_orders) if date_handling == "impute" else parsed_orders
        ).select(*with_timestamp.columns)
    midnight = F.col("order_date").cast("timestamp_ntz")
    return parsed_orders.withColumn("ordered_at", F.coalesce("ordered_at", midnight))


def impute_dates(
    parsed_orders: DataFrame, fallback: date = FALLBACK_ORDER_DATE
) -> DataFrame:
    """Fill null ``order_date`` values with the most frequent date and flag them as ``imputed``."""
    fill_date = compute_mode(parsed_orders, F.col("order_date")) or fallback
    return parsed_orders.withColumns(
        {
            "order_date": F.coalesce("order_date", F.lit(fill_date)),
            "imputed": F.isnull("order_date"),
        }
    )


def infer_undeclared_dates(orders: DataFrame) -> DataFrame:
    """Return the headers whose date string matches no declared format, with the inferred date."""
    return _infer_dates_from_arrival(
        orders.filter(F.isnotnull("order_date") & lenient_date("order_date").isNull())
    )


def _infer_dates_from_arrival(orders: DataFrame) -> DataFrame:
    """Infer dates, resolving day/month ambiguity by arrival date, as most orders arrive the same day."""
    arrival_date = (
        F.col("arrived_at").cast("date") if "arrived_at" in orders.columns else None
    )
    return infer_dates(orders, "order_date", near=arrival_date)
