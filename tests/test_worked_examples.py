"""Reports and audits match hand-computed results for ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.cli import discover_queries
from tests.support import to_multiset, write_data_folder

PLACEHOLDER_DATE = "2024-02-01"


@pytest.fixture
def expect(spark, tmp_path):
    """Assert that a query over the given tables returns ``rows``, with dates as ISO strings."""

    def normalize_value(value):
        if isinstance(value, (Decimal, float)):
            return round(float(value), 6)
        return value.isoformat() if isinstance(value, date) else value

    def assert_query_returns(
        query_name: str, rows: list[tuple], **tables: list[tuple]
    ) -> None:
        actual_rows = discover_queries()[query_name](
            spark, write_data_folder(tmp_path, **tables)
        ).collect()
        assert to_multiset(
            map(normalize_value, row) for row in actual_rows
        ) == to_multiset(rows)

    return assert_query_returns


def make_fact_row(order_id, order_date, amount, *, customer=1, product=1, profit=0):
    monetary_values = (
        None if value is None else str(value) for value in (amount, profit)
    )
    return (order_id, order_date, customer, product, 1, *monetary_values)


def headers(*rows):
    """Build ``raw_orders`` rows from (order id, date string, arrival time[, customer name])."""
    return [
        (
            position,
            order_id,
            order_date,
            name[0] if name else "Ada",
            "North",
            "Port",
            arrived_at,
        )
        for position, (order_id, order_date, arrived_at, *name) in enumerate(rows)
    ]


def lines(*rows):
    """Build ``raw_order_details`` rows from (order id, amount, arrival time)."""
    return [
        (
            position,
            order_id,
            None if amount is None else str(amount),
            "0",
            1,
            "Toys",
            "Kites",
            arrived_at,
        )
        for position, (order_id, amount, arrived_at) in enumerate(rows)
    ]


def test_category_rollup(expect):
    expect(
        "category_rollup",
        dim_products=[(1, "Toys", None), (1, "Toys", "Kites"), (2, "Toys", "Balls")],
        fact_orders=[
            make_fact_row("A", "2024-01-01", 30, profit=6),
            make_fact_row("A", "2024-12-31", 10, product=2, profit=4),
            make_fact_row(None, None, None, product=9, profit=2),
        ],
        rows=[
            (3, 2024, "Toys", "Kites", 1, 1, 30, 6, 0.2),
            (3, 2024, "Toys", "Balls", 1, 1, 10, 4, 0.4),
            (2, 2024, "Toys", None, 2, 1, 40, 10, 0.25),
            (1, 2024, None, None, 2, 1, 40, 10, 0.25),
            *((level, None, None, None, 1, 0, 0, 2, None) for level in (1, 2, 3)),
            (0, None, None, None, 3, 1, 40, 12, 0.3),
        ],
    )


def test_regional_revenue(expect):
    expect(
        "regional_revenue",
        dim_customers=[
            (1, "A", "N", "Port"),
            (1, "B", "N", None),
            (2, "C", "N", "port"),
        ],
        fact_orders=[
            *[make_fact_row("A", None, 15, profit=1)] * 2,
            make_fact_row("A", None, 10, customer=2, profit=None),
            make_fact_row("B", None, 5, customer=7),
            make_fact_row(None, None, -5, customer=None),
        ],
        rows=[
            ("N", "Port", 1, 1, 30, 2, 0.75),
            ("N", "port", 1, 1, 10, 0, 0.25),
            (None, None, 1, 1, 0, 0, None),
        ],
    )


def test_monthly_growth(expect):
    sales = {"2023-01-31": 10, "2023-12-01": 20, "2024-01-01": 30}
    sales |= {"2024-03-09": -5, "2024-04-02": 8}
    expect(
        "monthly_growth",
        dim_products=[(1, None, "x"), (1, "Toys", "y")],
        fact_orders=[
            make_fact_row("A", None, 99),
            *(make_fact_row("A", *sale) for sale in sales.items()),
        ],
        rows=[
            ("Toys", "2023-01-01", 10, 10, None, None),
            ("Toys", "2023-12-01", 20, 30, None, None),
            ("Toys", "2024-01-01", 30, 30, 0.5, 2),
            ("Toys", "2024-03-01", -5, 25, None, None),
            ("Toys", "2024-04-01", 8, 33, None, None),
        ],
    )


def test_cohort_retention(expect):
    expect(
        "cohort_retention",
        fact_orders=[
            make_fact_row("A", "2023-11-05", 0),
            make_fact_row("B", "2023-12-31", 4),
            *[make_fact_row("C", "2024-01-01", 3)] * 2,
            make_fact_row("D", "2023-12-01", 1, customer=2),
            make_fact_row("E", "2023-10-01", 9, customer=None),
        ],
        rows=[("2023-12-01", 0, 2, 2, 5, 1), ("2023-12-01", 1, 2, 1, 6, 0.5)],
    )


def test_customer_rfm(expect):
    expect(
        "customer_rfm",
        fact_orders=[
            make_fact_row("A", "2024-01-10", 5),
            make_fact_row("B", "2024-01-01", 5),
            make_fact_row("C", "2024-01-10", 10, customer=2),
            make_fact_row(None, "2024-01-07", 1, customer=3),
            *[make_fact_row("D", "2024-01-01", 20, customer=4)] * 2,
            make_fact_row("E", "2024-02-01", -1, customer=5),
        ],
        rows=[
            (1, 0, 2, 10, 3, 4, 2),
            (2, 0, 1, 10, 3, 2, 2),
            (3, 3, 0, 1, 2, 1, 1),
            (4, 9, 1, 40, 1, 2, 4),
        ],
    )


def test_customer_pareto(expect):
    revenues = {1: 40, 2: 40, 3: 15, 4: 5, 5: 0, None: 70}
    expect(
        "customer_pareto",
        fact_orders=[
            make_fact_row("A", None, amount, customer=customer_id)
            for customer_id, amount in revenues.items()
        ],
        rows=[(1, 40, 0.8, "A"), (2, 40, 0.8, "A"), (3, 15, 0.95, "B"), (4, 5, 1, "C")],
    )


def test_reorder_intervals(expect):
    expect(
        "reorder_intervals",
        fact_orders=[
            make_fact_row("a", "2024-02-28", 1),
            make_fact_row("B", "2024-02-28", 2),
            make_fact_row("B", "2024-05-01", 4),
            make_fact_row("C", "2024-03-01", 8),
            make_fact_row(None, "2024-01-01", 16),
        ],
        rows=[
            (1, "B", "2024-02-28", 6, 1, None, 6),
            (1, "a", "2024-02-28", 1, 2, 0, 7),
            (1, "C", "2024-03-01", 8, 3, 2, 15),
        ],
    )


def test_check_constraints(expect):
    expect(
        "check_constraints",
        dim_customers=[
            (1, "🙂" * 255, "s" * 100 + " ", None),
            (1, "n" * 256, None, "c" * 100),
        ],
        dim_products=[(1, None, "p" * 101)],
        dim_date=[("2024-01-01", 1, 2024)] * 3,
        fact_orders=[
            make_fact_row("A", None, 1, customer=None),
            make_fact_row("a", None, 1, customer=2, product=None),
            make_fact_row(None, None, 1),
        ],
        rows=[
            ("customers_pk", 1, 2, "critical", False),
            ("name_length", 1, 2, "critical", False),
            ("state_length", 1, 2, "critical", False),
            ("city_length", 0, 2, "critical", True),
            ("products_pk", 0, 1, "critical", True),
            ("category_length", 0, 1, "critical", True),
            ("sub_category_length", 1, 1, "critical", False),
            ("date_unique", 2, 3, "critical", False),
            ("orders_pk", 1, 3, "warning", False),
            ("customer_fk", 1, 3, "critical", False),
            ("product_fk", 0, 3, "critical", True),
            ("target_category_length", 0, 0, "critical", True),
        ],
    )


def test_csv_file_audit(expect):
    csv_text = '\ufeff Target ,category\r\n1,"a\nb,c"\r\n\r\n2\n3,4,5'
    input_files = [
        (7, "targets", csv_text),
        (3, "targets", csv_text),
        (4, "other", csv_text),
        (5, "orders", ""),
    ]
    expect(
        "csv_file_audit",
        landing_files=[
            (file_id, feed, f"{file_id}.csv", "2025-01-01", text)
            for file_id, feed, text in input_files
        ],
        rows=[
            (3, "targets", 3, 1, 1, 2, None),
            (7, "targets", 3, 1, 1, 2, 3),
            (4, "other", 3, 1, 1, 0, None),
            (5, "orders", 0, 0, 0, 5, None),
        ],
    )


def test_header_conflicts(expect):
    source_headers = [
        ("A", "1-2-2024"),
        ("A", "2024-02-01"),
        ("C", "1-2-2024"),
        ("C", "30-2-2024"),
    ]
    source_headers += [("B", "1/2/2024"), (None, "1/2/2024")] * 2
    expect(
        "header_conflicts",
        raw_orders=headers(
            *((*header, PLACEHOLDER_DATE) for header in source_headers),
            ("A", "1/2/2024", PLACEHOLDER_DATE, None),
        ),
        raw_order_details=lines(
            ("A", 7, PLACEHOLDER_DATE), ("A", None, PLACEHOLDER_DATE)
        ),
        rows=[("A", 3, 2, 2, 4, 14), ("B", 2, 1, 0, 0, 0)],
    )


def test_late_order_audit(expect):
    expect(
        "late_order_audit",
        raw_orders=headers(
            ("first", "1-1-1900", "2024-01-05 12:00:00"),
            ("sets the mark", "5-1-2024", "2024-01-05 12:00:00"),
            ("same run", "2-1-2024", "2024-01-06 01:59:59"),
            (None, "5-1-2024", "2024-01-06 02:00:00"),
            ("next day", "6-1-2024", "2024-01-06 02:00:00"),
            ("padded", " 1-1-2024", "2024-01-09 00:00:00"),
        ),
        rows=[
            (0, "first", "1900-01-01", "2024-01-06", "1900-01-01"),
            (3, None, "2024-01-05", "2024-01-07", "2024-01-05"),
        ],
    )


def test_late_line_audit(expect):
    expect(
        "late_line_audit",
        raw_orders=headers(
            ("A", "5-1-2024", "2024-01-05 12:00:00"),
            (None, "5-1-2024", "2024-01-05 12:00:00"),
            ("never loaded", "4-1-2024", "2024-01-07 12:00:00"),
        ),
        raw_order_details=lines(
            ("A", 1, "2024-01-06 01:59:59"),
            ("A", 2, "2024-01-06 02:00:00"),
            (None, 3, "2024-01-08 00:00:00"),
            ("never loaded", 4, "2024-01-20 00:00:00"),
        ),
        rows=[
            (1, "A", 2, "2024-01-07", "2024-01-06"),
            (2, None, 3, "2024-01-08", "2024-01-06"),
        ],
    )


def test_reconcile_source_warehouse(expect):
    source_headers = [
        ("same", "1-1-2024"),
        *[("twice", "9-1-2024")] * 2,
        ("new", "9-1-2024"),
    ]
    source_headers += [("later", "10-1-2024"), (None, "2-1-2024")]
    warehouse_orders = {"same": "2024-01-01", "twice": "2024-01-09"}
    warehouse_orders |= {"gone": "2024-01-02", "old": "2023-12-31"}
    expect(
        "reconcile_source_warehouse",
        load_tracker=[
            (1, "2024-01-09 08:00:00"),
            (2, "2024-01-03 00:00:00"),
            (3, None),
        ],
        raw_orders=headers(*((*header, PLACEHOLDER_DATE) for header in source_headers)),
        raw_order_details=lines(
            *((order_id, 5, PLACEHOLDER_DATE) for order_id in dict(source_headers))
        ),
        fact_orders=[
            make_fact_row(order_id, order_date, 5)
            for order_id, order_date in warehouse_orders.items()
        ],
        rows=[
            ("twice", "different", 2, 1, 10, 5),
            ("new", "missing_in_warehouse", 1, 0, 5, 0),
            ("gone", "missing_in_source", 0, 1, 0, 5),
        ],
    )


def test_staging_rejects(expect):
    expect(
        "staging_rejects",
        fact_orders=[
            make_fact_row(None, None, 1),
            make_fact_row("A", None, -2),
            make_fact_row("A", "2024-01-01", 0, profit=None),
            make_fact_row("A", "2024-01-01", None),
            make_fact_row("A", "2024-01-01", 4, profit=-8.01),
            *[make_fact_row("A", "2024-01-31", 5, profit=-10)] * 2,
            make_fact_row("A", "2024-01-31", 3),
            make_fact_row("A", "2024-02-01", 90),
        ],
        rows=[
            (None, "null_order_id", 1, 1),
            (None, "null_date", 1, -2),
            ("2024-01-01", "bad_amount", 2, 0),
            ("2024-01-01", "bad_profit", 1, 4),
            ("2024-01-01", "kept", 1, 5),
            ("2024-01-01", "extra_line", 2, 8),
            ("2024-02-01", "extra_line", 1, 90),
        ],
    )


def test_load_volume_audit(expect):
    watermarks = [
        None,
        "2024-01-09 18:00:00",
        *(f"2024-01-0{day} 00:00:00" for day in range(9, 0, -1)),
    ]
    order_dates = [
        "2023-06-01",
        "2024-01-01",
        "2024-01-08",
        "2024-01-09",
        "2024-01-10",
        None,
    ]
    expect(
        "load_volume_audit",
        load_tracker=list(enumerate(watermarks)),
        fact_orders=[make_fact_row("A", order_date, 3) for order_date in order_dates],
        rows=[
            ("2024-01-01", 2, 6, None),
            *((f"2024-01-0{day}", 0, 0, 0) for day in range(2, 8)),
            ("2024-01-08", 1, 3, 3.5),
            ("2024-01-09", 1, 3, 7),
        ],
    )


def test_revenue_restatements(expect):
    expect(
        "revenue_restatements",
        raw_orders=headers(
            ("A", "30-1-2024", "2024-01-31 23:00:00"),
            ("A", "29-1-2024", "2024-02-02 00:00:00"),
            ("A", "1-3-2024", "2024-02-05 09:00:00"),
            ("A", "1-2-2024", "2024-02-05 09:00:00"),
            ("A", "31-4-2024", "2024-02-06 00:00:00"),
        ),
        raw_order_details=lines(
            ("A", 10, "2024-01-20"), ("A", None, "2024-02-01"), ("B", 5, "2024-02-01")
        ),
        rows=[
            ("2024-01-01", "2024-01-31", 1, 10, 10, False),
            ("2024-01-01", "2024-02-01", 2, 10, 0, True),
            ("2024-01-01", "2024-02-05", 0, 0, -10, True),
            ("2024-02-01", "2024-02-05", 2, 10, 10, False),
        ],
    )
