"""A synthetic retail dataset small enough to compute every expected result by hand."""

from __future__ import annotations

import csv
from pathlib import Path

from tallyhouse.sources.feeds import FEED_HEADERS
from tests.support import append_table_file

ARRIVAL_TIME = "2018-07-01 00:00:00"

ORDERS = [
    ("B-1", "01-04-2018", "Asha", "Gujarat", "Surat"),
    ("B-2", "02/04/2018", "Ravi", "Kerala", "Kochi"),
    ("B-3", "2018-04-02", "Asha", "Gujarat", "Surat"),
    ("B-4", "15-05-2018", "Asha", "Punjab", "Amritsar"),
    ("B-5", "20-05-2018", None, "Goa", "Panaji"),
    ("B-6", "01-06-2018", "Ravi", "Kerala", "Kochi"),
    ("B-7", "04/13/2018", "Mina", "Delhi", "Delhi"),
    (None, None, None, None, None),
]
DETAILS = [
    ("B-1", "100.00", "20.00", 2, "Furniture", "Chairs"),
    ("B-1", "300.00", "-50.00", 1, "Electronics", "Phones"),
    ("B-2", "50.00", "-100.00", 1, "Clothing", "Saree"),
    ("B-3", "140.00", "-280.01", 3, "Clothing", "Saree"),
    ("B-3", "100.00", "10.00", 1, "Furniture", "Chairs"),
    ("B-4", "0.00", "0.00", 1, "Clothing", "Stole"),
    ("B-5", "75.50", "5.25", 2, "Electronics", "Phones"),
    ("B-7", "500.00", "90.00", 1, "Furniture", "Tables"),
    ("B-99", "10.00", "1.00", 1, "Clothing", "Shirt"),
]
TARGETS = [
    ("04-2018", "Furniture", "1000.00"),
    ("Apr-18", "Clothing", "1200.00"),
    ("01-2019", "Electronics", "900.00"),
]


def export(
    folder: Path, orders=ORDERS, details=DETAILS, targets=TARGETS, start: int = 0
) -> str:
    """Append rows to the three raw tables in ``folder``, numbered from ``start``."""
    append_table_file(
        folder,
        "raw_orders",
        [(n, *row, ARRIVAL_TIME) for n, row in enumerate(orders, start)],
    )
    append_table_file(
        folder,
        "raw_order_details",
        [(n, *row, ARRIVAL_TIME) for n, row in enumerate(details, start)],
    )
    append_table_file(
        folder, "raw_sales_targets", [(n, *row) for n, row in enumerate(targets, start)]
    )
    return str(folder)


def write_feed_csv(folder: Path, feed: str, file_name: str, rows) -> str:
    """Write one CSV file to a feed's subfolder."""
    (folder / feed).mkdir(parents=True, exist_ok=True)
    with open(folder / feed / file_name, "w", newline="") as file:
        csv.writer(file).writerows([list(FEED_HEADERS[feed]), *rows])
    return str(folder)


def export_csv(folder: Path) -> str:
    """Write the full dataset as one CSV file per feed."""
    for feed, rows in zip(FEED_HEADERS, (ORDERS, DETAILS, TARGETS)):
        write_feed_csv(folder, feed, "all.csv", rows)
    return str(folder)
