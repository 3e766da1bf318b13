"""Creation, full refresh and incremental monthly refresh of the two materialized reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_in_months, month_start
from tallyhouse.models.reports import (
    aggregate_customer_totals,
    get_top_customers,
    aggregate_revenue_by_month,
)
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Change, Snapshot


@dataclass(frozen=True)
class MaterializedReport:
    """A query whose result is stored as a table and only changes on refresh."""

    table: str
    comment: str
    query: Callable[[Snapshot], DataFrame]

    def store(self, txn: Change, df: DataFrame) -> DataFrame:
        """Overwrite the report table with ``df`` and return the stored rows."""
        txn.create(self.table, df, self.comment)
        return txn.replace(self.table, df).rows

    def refresh(self, txn: Change) -> DataFrame:
        """Recompute the report in full, creating it if it does not exist."""
        return self.store(txn, self.query(txn))


MONTHLY_REVENUE = MaterializedReport(
    "monthly_revenue_view",
    "Revenue, distinct customers and order lines per month, as of the last refresh.",
    lambda snapshot: aggregate_revenue_by_month(
        snapshot.table("dim_date"), snapshot.table("fact_orders")
    ),
)
TOP_CUSTOMERS = MaterializedReport(
    "top_customers_view",
    "The ten most profitable customers, as of the last refresh.",
    lambda snapshot: get_top_customers(
        snapshot.table("dim_customers"),
        aggregate_customer_totals(snapshot.table("fact_orders")),
    ),
)
REPORTS = (MONTHLY_REVENUE, TOP_CUSTOMERS)


def create_reports(txn: Change) -> None:
    """Create any missing reports, leaving existing ones unchanged."""
    refresh_reports(
        txn, [report for report in REPORTS if report.table not in txn.tables]
    )


def refresh_reports(
    txn: Change, reports: Sequence[MaterializedReport] = REPORTS
) -> None:
    """Recompute the reports from the same facts. The updates become visible atomically."""
    run_concurrently(txn.spark, *(partial(report.refresh, txn) for report in reports))


def get_order_months(df: DataFrame) -> list[date]:
    """Return the first day of each distinct order month in ``df``, in ascending order."""
    months = df.select(month_start("order_date")).distinct().collect()
    return sorted(month for (month,) in months if month is not None)


def in_months(months: Sequence[date]) -> Column:
    """Return a predicate matching rows whose ``year`` and ``month`` are in ``months``."""
    return F.expr("year * 100 + month").isin(
        [day.year * 100 + day.month for day in months]
    )


def refresh_monthly_report(txn: Change, months: Sequence[date]) -> None:
    """Refresh only ``months`` of the monthly report, or build it in full if it does not exist.

    Distinct customer counts are not additive, so those months are recomputed from all their
    facts, existing and new. The scan skips the files of earlier and later months.
    """
    if MONTHLY_REVENUE.table not in txn.tables:
        MONTHLY_REVENUE.refresh(txn)
    elif months:
        facts = txn.table("fact_orders").filter(is_in_months(months))
        recomputed = aggregate_revenue_by_month(
            txn.table("dim_date").filter(in_months(months)), facts
        )
        unchanged = txn.table(MONTHLY_REVENUE.table).filter(~in_months(months))
        MONTHLY_REVENUE.store(txn, unchanged.unionByName(recomputed))
