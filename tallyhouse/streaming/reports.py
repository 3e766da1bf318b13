"""Streaming jobs that maintain the staging table, reports and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.reports import (
    TOP_N,
    aggregate_customer_totals,
    aggregate_daily_sales,
    take_top_by_profit,
    get_monthly_customers,
    build_monthly_report,
    profit_by_customer,
    profit_sort_order,
)
from tallyhouse.models.staging import (
    PLAUSIBLE_PROFIT,
    POSITIVE_AMOUNT,
    STAGING_TABLE,
    stage_orders,
)
from tallyhouse.models.stored_reports import (
    MONTHLY_REVENUE,
    TOP_CUSTOMERS,
    get_order_months,
)
from tallyhouse.operators.joins import join_on, prune_by_keys
from tallyhouse.quality.gate import NULL_MEASURE, NULL_PRODUCT
from tallyhouse.runtime import WriteResult, materialize, run_concurrently
from tallyhouse.schemas import PRODUCT_ATTRIBUTES
from tallyhouse.sources.warehouse import Change
from tallyhouse.streaming.sink import WarehouseSink
from tallyhouse.streaming.state import KeyedState

QUALITY_TABLE = "daily_line_quality"

_DAILY_SALES_TABLE = "streamed_daily_sales"
_MONTHLY_BUYERS_TABLE = "streamed_monthly_buyers"
_BUYER_COUNTS_TABLE = "streamed_buyer_counts"
_CUSTOMER_TOTALS = KeyedState("streamed_customer_totals", ["customer_id"])
_TOP_CUSTOMERS_BY_BUCKET = KeyedState("streamed_bucket_leaders", ["bucket"])

# Approximate number of range partitions per staging append; more are used if they get too large.
_NUM_RANGES = 15
_MAX_ROWS_PER_RANGE = 5_000_000


def maintain_staging(sink: WarehouseSink, facts: DataFrame) -> StreamingQuery:
    """Upsert orders into the staging table, keeping the highest-ranked row for each order.

    The table itself is the state, with batches range-partitioned by order id. Each micro-batch
    scans its own id range once and rewrites only the batches that contain superseded rows.
    """

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        upserts = materialize(
            stage_orders(batch_df), low=F.min("order_id"), high=F.max("order_id")
        )
        if upserts.count and txn.batches(STAGING_TABLE):
            upserts = _evict_superseded_rows(txn, upserts)
        if upserts.count:
            num_ranges = (
                max(
                    upserts.count // _MAX_ROWS_PER_RANGE,
                    min(_NUM_RANGES, upserts.count // 64),
                )
                + 1
            )
            partitioned_df = upserts.rows.select(*facts.columns).repartitionByRange(
                num_ranges, "order_id"
            )
            txn.append_parts(STAGING_TABLE, partitioned_df, F.spark_partition_id())

    with sink.warehouse.change() as txn:
        txn.create(STAGING_TABLE, facts)
    return sink.add("maintain_staging", facts, process_batch)


def _evict_superseded_rows(txn: Change, incoming: WriteResult) -> WriteResult:
    """Delete staged rows superseded by ``incoming`` and return the incoming rows to insert."""
    in_range = F.col("order_id").between(
        incoming.figures["low"], incoming.figures["high"]
    )
    in_range_df = txn.with_files(STAGING_TABLE).filter(in_range).drop("_file", "_bytes")
    matched_df = materialize(
        in_range_df.join(incoming.rows, "order_id", "left_semi")
    ).rows
    staged_df = matched_df.drop("_folder")
    upserts = materialize(
        stage_orders(staged_df.unionByName(incoming.rows)).exceptAll(staged_df)
    )
    affected_folders = (
        matched_df.join(upserts.rows, "order_id", "left_semi")
        .select("_folder")
        .distinct()
    )
    txn.rewrite_folders(
        STAGING_TABLE,
        [folder for (folder,) in affected_folders.collect()],
        lambda df: df.join(upserts.rows, "order_id", "left_anti"),
    )
    return upserts


def maintain_monthly_revenue(
    sink: WarehouseSink, facts: DataFrame, dim_date: DataFrame
) -> StreamingQuery:
    """Maintain an exact monthly revenue report, regardless of how late facts arrive.

    Sums are stored per day. For distinct customer counts, each (month, customer) is stored once
    and counted when first seen. Both use partial aggregation before the shuffle, which Spark's
    streaming deduplication would not do for a hot key such as a shared account.
    """

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        daily_sales, buyer_counts = run_concurrently(
            txn.spark,
            lambda: _accumulate(
                txn, _DAILY_SALES_TABLE, aggregate_daily_sales(batch_df), ["order_date"]
            ),
            lambda: _count_buyers(txn, batch_df, dim_date),
        )
        MONTHLY_REVENUE.store(
            txn, build_monthly_report(dim_date, daily_sales, buyer_counts)
        )

    sales_df = facts.select("order_date", "customer_id", "amount")
    return sink.add("maintain_monthly_revenue", sales_df, process_batch)


def _count_buyers(txn: Change, facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    buyers = get_monthly_customers(dim_date, facts)
    if txn.batches(_MONTHLY_BUYERS_TABLE):
        months = get_order_months(facts)
        existing_buyers = txn.table(_MONTHLY_BUYERS_TABLE).filter(
            F.col("year").isin({day.year for day in months})
            & F.col("month").isin({day.month for day in months})
        )
        existing_buyers = prune_by_keys(existing_buyers, facts, ["customer_id"])
        buyers = buyers.join(existing_buyers, buyers.columns, "left_anti")
    new_counts = (
        txn.append(_MONTHLY_BUYERS_TABLE, buyers).rows.groupBy("year", "month").count()
    )
    return _accumulate(txn, _BUYER_COUNTS_TABLE, new_counts, ["year", "month"])


def _accumulate(
    txn: Change, table: str, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``increments`` to a table of running totals and return the updated totals."""
    if txn.batches(table):
        sum_exprs = [
            F.sum(name).alias(name) for name in increments.columns if name not in keys
        ]
        increments = (
            increments.unionByName(txn.table(table)).groupBy(*keys).agg(*sum_exprs)
        )
    return txn.replace(table, increments).rows


def maintain_top_customers(
    sink: WarehouseSink, facts: DataFrame, customers: DataFrame
) -> StreamingQuery:
    """Incrementally maintain the top customers by profit.

    Losses can move any customer back into the top N, so a running total is stored for every
    customer, along with the top N of each hash bucket. Each micro-batch upserts the totals it
    changes and re-ranks only the affected buckets.
    """

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        deltas = _CUSTOMER_TOTALS.changes(aggregate_customer_totals(batch_df))
        totals_df = deltas.rows
        if _CUSTOMER_TOTALS.table in txn.tables:
            totals_df = totals_df.unionByName(_CUSTOMER_TOTALS.before(txn, deltas))
        sum_exprs = (F.sum(name).alias(name) for name in ("profit", "lines"))
        _CUSTOMER_TOTALS.put(txn, totals_df.groupBy("customer_id").agg(*sum_exprs))

        buckets = deltas.figures["buckets"]
        current_df = materialize(_CUSTOMER_TOTALS.read(txn, buckets)).rows
        candidates = profit_by_customer(
            customers.filter(_CUSTOMER_TOTALS.bucket.isin(buckets)), current_df
        )
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(*profit_sort_order())
        )
        ranked_df = candidates.withColumn("bucket", _CUSTOMER_TOTALS.bucket).withColumn(
            "place", rank
        )
        top_n_agg = F.collect_list(F.struct(*candidates.columns)).alias("leaders")
        _TOP_CUSTOMERS_BY_BUCKET.put(
            txn,
            ranked_df.filter(F.col("place") <= TOP_N).groupBy("bucket").agg(top_n_agg),
        )
        TOP_CUSTOMERS.store(
            txn,
            take_top_by_profit(
                _TOP_CUSTOMERS_BY_BUCKET.read(txn).select(F.inline("leaders"))
            ),
        )

    return sink.add(
        "maintain_top_customers", facts.select("customer_id", "profit"), process_batch
    )


def monitor_lines(
    sink: WarehouseSink, details: DataFrame, products: DataFrame
) -> StreamingQuery:
    """Count lines per arrival date that would fail the quality gate or be dropped in staging."""
    product_counts = details.groupBy(
        F.expr("date(arrived_at) AS arrival_date"), *PRODUCT_ATTRIBUTES
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr(f"count_if({NULL_MEASURE}) AS unmeasured"),
        F.expr(
            f"count_if(NOT ({POSITIVE_AMOUNT}) OR NOT ({PLAUSIBLE_PROFIT})) AS breaches"
        ),
    )
    known_products = products.selectExpr(
        *PRODUCT_ATTRIBUTES, "true AS known"
    ).distinct()
    agg_exprs = (
        "sum(lines) AS line_count",
        "sum(unmeasured) AS null_measures",
        f"sum(if({NULL_PRODUCT}, lines, 0)) AS null_products",
        "sum(if(known, 0, lines)) AS unknown_products",
        "sum(breaches) AS rule_breaches",
    )

    def process_batch(txn: Change, counts_df: DataFrame) -> None:
        joined_df = join_on(
            counts_df, known_products, PRODUCT_ATTRIBUTES, "left", nulls_match=True
        )
        daily_metrics = joined_df.groupBy("arrival_date").agg(*map(F.expr, agg_exprs))
        is_critical = F.expr("null_measures > 0 OR null_products > 0")
        txn.replace(QUALITY_TABLE, daily_metrics.withColumn("critical", is_critical))

    return sink.mirror("monitor_lines", product_counts, process_batch)
