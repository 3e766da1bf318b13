"""A small, low-cardinality retail dataset with many nulls, ties, duplicates and hot keys.

All names, orders and malformed strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.sources.feeds import FEED_HEADERS

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada ",
    "Adam",
    "Zoë",
    "ZOË",
    "Zo🌿",
    "Zo～",
    'A "B", C',
    "x\r\ny",
    "n" * 300,
]
STATES = [None, "North", "North", "north", "S" * 101]
CITIES = [None, "", "Port", "Port"]
CATEGORIES = [None, "Toys", "Toys", "toys", "Café"]
SUB_CATEGORIES = [None, "", "Kites", "Balls"]
AMOUNTS = [
    None,
    "0.00",
    "-5.00",
    "0.01",
    "0.05",
    "10.00",
    "10.00",
    "10.00",
    "35.50",
    "99999999.99",
]
PROFITS = [None, "0.00", "2.50", "2.50", "-20.00", "-20.01", "7.75", "99999999.99"]
QUANTITIES = [None, 0, -1, 1, 1, 2, 3]
DATE_FORMATS = ["%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d", "%-d-%-m-%Y", "%Y-%-m-%-d"]
EDGE_CASE_DATES = [
    None,
    "",
    "nan",
    "31-02-2024",
    "29-02-2023",
    "01-01-1900",
    "01-01-0000",
    "01-04-2024\n",
    " 01-04-2024 ",
    "2024-04-01\t",
    "04/13/2024",
    "01-04/2024",
    "01-04-24",
    "Apr-24",
    "APRIL-69",
    "May-68",
    "apr 2024",
    "April 2024",
    "1 apr 2024",
    "13 April 2024",
    "Apr 3, 2024",
    "2024/4/1",
    "1.4.2024",
    "2024-3-10 2:30:0",
    "2024-03-15 24:00:00",
    "15/03/2024 18:00:00",
    "٠١-٠٤-٢٠٢٤",
]
LABELS = [
    None,
    "Dec-23",
    " DEC-23 ",
    "12-2023",
    "1-2024",
    "January-24",
    "Jan 2024",
    "13-2024",
    "May",
    "99999999999",
]
NUMBER_TEXTS = [
    "",
    "NA",
    "3",
    "3.0",
    " 17.845 ",
    "-2.345",
    "+4",
    "$5.99",
    "1,299.00",
    "99999999.995",
]
DAYS = [
    date(2022, 12, 31) + timedelta(days=offset)
    for offset in (0, 1, 2, 32, 334, 335, 365, 366, 367, 397, 440)
]
NEW_DAYS = [
    date(2024, 3, 16),
    date(2024, 4, 1),
    date(2024, 10, 2),
    date(2025, 1, 5),
    date(2025, 6, 26),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = Random(seed)
    pick = rng.choice

    def make_order_id() -> str | None:
        return pick(
            [
                "HOT",
                "HOT",
                None,
                pick(["", "o-1", "O-1 "]),
                *(f"O-{rng.randrange(40)}",) * 5,
            ]
        )

    def make_customer() -> tuple:
        return pick(
            [
                ("Guest", "North", "Port"),
                *((pick(NAMES), pick(STATES), pick(CITIES)),) * 2,
            ]
        )

    def make_product() -> tuple:
        return pick(
            [
                ("Toys", "Kites"),
                ("Toys", "Balls"),
                (pick(CATEGORIES), pick(SUB_CATEGORIES)),
            ]
        )

    def make_arrival_time(day: date) -> datetime:
        return datetime(day.year, day.month, day.day) + timedelta(
            hours=pick([0, 2, 2, 24, 26, 900])
        )

    def make_order_header(position: int) -> tuple:
        day = pick(DAYS[-4:] + NEW_DAYS)
        date_text = (
            EDGE_CASE_DATES[position]
            if position < len(EDGE_CASE_DATES)
            else day.strftime(pick(DATE_FORMATS))
        )
        return (
            position,
            make_order_id(),
            date_text,
            *make_customer(),
            make_arrival_time(day),
        )

    def make_order_line(position: int) -> tuple:
        measures = (pick(AMOUNTS), pick(PROFITS), pick(QUANTITIES))
        return (
            position,
            make_order_id(),
            *measures,
            *make_product(),
            make_arrival_time(pick(DAYS[-4:] + NEW_DAYS)),
        )

    def make_fact_row() -> tuple:
        stored_id = make_order_id()
        return (
            stored_id and stored_id.replace("O-3", "P-3"),
            pick([None, *DAYS]),
            pick([1, 1, None, *(rng.randrange(-2, 45),) * 4]),
            pick([None, 1, 1, 2, 2, 3, rng.randrange(14)]),
            pick(QUANTITIES),
            pick(AMOUNTS),
            pick(PROFITS),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_csv_body(feed: str) -> str:
        columns = rng.sample(
            [*FEED_HEADERS[feed], "Note"], len(FEED_HEADERS[feed]) + pick([0, 1, 1])
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=pick(["\n", "\r\n"]), quoting=pick([0, 0, 1])
        )
        writer.writerow(pick([name, f" {name} "]) for name in columns)
        for _ in range(pick([0, 6, 12])):
            values = {
                "Order ID": make_order_id(),
                "Order Date": make_order_header(rng.randrange(120))[2],
            }
            values |= {
                name: pick(NUMBER_TEXTS)
                for name in ("Amount", "Profit", "Quantity", "Target")
            }
            fields = [
                values[name] if name in values else pick([*NAMES, "NULL"])
                for name in columns
            ]
            writer.writerow(pick([[], fields[:2], [*fields, ""], *(fields,) * 6]))
        return pick(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + buffer.getvalue()

    bodies = add_duplicates(
        [(feed, make_csv_body(feed)) for feed in [*FEED_HEADERS] * 5]
    )
    bodies += [("orders", ""), ("details", ""), ("orders", ""), ("notes", "a,b\n1")]
    load_times = [
        None,
        *(datetime(day.year, day.month, day.day, pick([0, 17])) for day in DAYS[::2]),
    ]
    return {
        "raw_orders": rng.sample(
            [make_order_header(position) for position in range(130)], 130
        ),
        "raw_order_details": rng.sample(
            [make_order_line(position) for position in range(220)], 220
        ),
        "raw_sales_targets": [
            (n, pick(LABELS), pick(CATEGORIES), pick(AMOUNTS)) for n in range(60)
        ],
        "landing_files": [
            (n, feed, f"day {n}/{feed}.csv", make_arrival_time(NEW_DAYS[0]), body)
            for n, (feed, body) in enumerate(bodies)
        ],
        "dim_customers": add_duplicates(
            [(rng.randrange(-2, 40), *make_customer()) for _ in range(45)]
        ),
        "dim_products": add_duplicates([(n % 9, *make_product()) for n in range(12)]),
        "dim_date": add_duplicates(
            [(day, day.month, day.year) for day in DAYS[1:] + NEW_DAYS[1:2]]
        ),
        "fact_sales_targets": [
            (pick([None, 12, 23]), 2024, pick(CATEGORIES), pick(AMOUNTS))
            for _ in range(60)
        ],
        "fact_orders": add_duplicates([make_fact_row() for _ in range(300)]),
        "load_tracker": list(
            enumerate(rng.sample(load_times * 2, len(load_times) * 2))
        ),
    }
