"""Read the orders, details and targets feeds from tables or CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_money, parse_whole_number
from tallyhouse.operators.joins import anti_join
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.schemas import COLUMNS, MONEY, TIME_TYPES
from tallyhouse.sources.csv_records import read_records, split_fields, unquote
from tallyhouse.sources.tables import empty_table, find_tables, read_tables
from tallyhouse.sources.warehouse import Change, Warehouse

SOURCE_FORMATS = ("parquet", "csv", "catalog")

FEED_TABLES = {
    "orders": "raw_orders",
    "details": "raw_order_details",
    "targets": "raw_sales_targets",
}

# Mapping of CSV header names to column names for each feed.
FEED_HEADERS = {
    "orders": {
        "Order ID": "order_id",
        "Order Date": "order_date",
        "CustomerName": "customer_name",
        "State": "state",
        "City": "city",
    },
    "details": {
        "Order ID": "order_id",
        "Amount": "amount",
        "Profit": "profit",
        "Quantity": "quantity",
        "Category": "category",
        "Sub-Category": "sub_category",
    },
    "targets": {
        "Month of Order Date": "month_label",
        "Category": "category",
        "Target": "target",
    },
}

# CSV field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_NUMBER_PARSERS = {MONEY: parse_money, "int": parse_whole_number}


class Feeds(NamedTuple):
    """Order headers, order lines and sales targets. ``src_pos`` defines each feed's row order."""

    orders: DataFrame
    details: DataFrame
    targets: DataFrame


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the feeds from a data folder. The sales targets feed is optional."""
    orders, details, targets = FEED_TABLES.values()
    if find_tables(spark, data_dir, [targets]):
        return Feeds(*read_tables(spark, data_dir, orders, details, targets))
    return Feeds(
        *read_tables(spark, data_dir, orders, details), empty_table(spark, targets)
    )


def open_feeds(
    warehouse: Warehouse,
    source: str | Mapping[str, str],
    source_format: str = "parquet",
) -> Feeds:
    """Open the feeds for a load into ``warehouse``.

    ``source`` maps each feed to a location, or is a single location for all three: a data folder
    (``parquet``), a folder with ``orders``, ``details`` and ``targets`` files or subfolders
    (``csv``), or a schema with the three ``raw_`` tables (``catalog``). The warehouse is modified
    only if CSV files contain rejected records that have not been quarantined yet.
    """
    spark = warehouse.spark
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"The source format must be one of {', '.join(SOURCE_FORMATS)}."
        )
    if isinstance(source, str):
        if source_format == "parquet":
            return read_feeds(spark, source)
        source = {
            feed: f"{source}/{feed}*" if source_format == "csv" else f"{source}.{table}"
            for feed, table in FEED_TABLES.items()
        }
    if source_format != "csv":
        read = spark.table if source_format == "catalog" else spark.read.parquet
        return Feeds(
            *(conform_to_schema(read(source[feed]), feed) for feed in FEED_TABLES)
        )
    with warehouse.change() as txn:
        actions = [
            partial(read_csv_feed, txn, source[feed], feed) for feed in FEED_TABLES
        ]
        return Feeds(*run_concurrently(spark, *actions))


def conform_to_schema(df: DataFrame, feed: str) -> DataFrame:
    """Rename and cast columns to match the feed's schema. CSV header names are also accepted.

    Only ``src_pos`` and ``arrived_at`` are optional; without them, new dimension members get
    surrogate keys in natural key order. Order dates that are dates or timestamps keep their type.
    """
    header_map, schema = FEED_HEADERS[feed], COLUMNS[FEED_TABLES[feed]]
    names = [header_map.get(name.strip(), name.strip()) for name in df.columns]
    if missing := [name for name in header_map.values() if name not in names]:
        raise ValueError(f"The {feed} feed lacks these columns: {', '.join(missing)}.")
    renamed_df = df.toDF(*names)
    if (
        date_type := dict(renamed_df.dtypes).get("order_date")
    ) in TIME_TYPES and feed == "orders":
        schema = {**schema, "order_date": date_type}
    cast_exprs = (
        f"CAST({name if name in names else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    )
    return renamed_df.selectExpr(*cast_exprs)


def read_csv_feed(txn: Change, location: str, feed: str) -> DataFrame:
    """Read and parse a feed's CSV files at or under ``location``; see :func:`parse_records`."""
    return parse_records(txn, read_records(txn.spark, location), feed)


def parse_records(txn: Change, records_df: DataFrame, feed: str) -> DataFrame:
    """Parse and materialize a feed's CSV records, returning the valid rows.

    ``src_pos`` is a struct of ``file_path`` and ``position``, and ``arrived_at`` is the file
    modification time. Records with more fields than their header are malformed. They are
    quarantined with their file path in ``rejected_<feed>``, unless already present there.
    """
    parsed = materialize(
        map_columns_by_header(records_df, feed), rejected=F.count("rejected_record")
    )
    quarantine_table = f"rejected_{feed}"
    join_keys = ["file_path", "rejected_record"]
    rejected_df = parsed.rows.select(
        "file_path", "position", "rejected_record"
    ).dropna()
    if parsed.figures["rejected"]:
        txn.create(quarantine_table, rejected_df)
        new_rejects = materialize(
            anti_join(rejected_df, txn.table(quarantine_table), join_keys)
        )
        if new_rejects.count:
            txn.append(quarantine_table, new_rejects.rows)
    valid_df = parsed.rows.filter("rejected_record IS NULL")
    with_src_pos_df = valid_df.withColumn("src_pos", F.struct("file_path", "position"))
    return with_src_pos_df.select(*COLUMNS[FEED_TABLES[feed]])


def map_columns_by_header(records_df: DataFrame, feed: str) -> DataFrame:
    """Map fields to typed columns by header name. Missing or unparseable values become null."""
    header_map = FEED_HEADERS[feed]
    mapped_df = records_df.withColumn(
        "fields", split_fields(F.col("record"))
    ).selectExpr(
        "file_path",
        "position",
        "arrived_at",
        "if(size(fields) > size(header), record, NULL) AS rejected_record",
        *(
            f"get(fields, int(array_position(header, '{header}')) - 1) AS {column}"
            for header, column in header_map.items()
        ),
    )
    schema = COLUMNS[FEED_TABLES[feed]]
    return mapped_df.withColumns(
        {column: _typed(column, schema[column]) for column in header_map.values()}
    )


def _typed(column: str, data_type: str) -> Column:
    text = unquote(F.col(column))
    if data_type in _NUMBER_PARSERS:
        return _NUMBER_PARSERS[data_type](text)
    return F.when(~text.isin(*NULL_MARKERS), text)
