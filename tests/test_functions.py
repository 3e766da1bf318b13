"""Tests for parsing dates and numbers from strings. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers
from tallyhouse.functions.free_dates import infer_dates
from tallyhouse.plans.order_dates import impute_dates
from tests.support import to_multiset, make_df

APRIL_1 = date(2018, 4, 1)
APRIL_13 = date(2018, 4, 13)


def assert_parses(spark, parser, expected: dict) -> None:
    input_df = make_df(spark, [(text,) for text in expected], text="string")
    assert dict(input_df.select("text", parser("text")).collect()) == expected


def test_strict_date_parsing(spark):
    valid = ["01-04-2018", "1-4-2018", "1/04/2018", "2018-4-1"]
    invalid = [
        " 01-04-2018",
        "01-04-2018\n",
        "04/13/2018",
        "31-02-2018",
        "1-4/2018",
        "1-4-18",
    ]
    invalid += ["1-4-20188", "001-4-2018", "2018/4/1", "1-1-0000", "nan", "", None]
    leap_day_cases = {"29-02-2024": date(2024, 2, 29), "29-02-1900": None}
    expected = dict.fromkeys(valid, APRIL_1) | dict.fromkeys(invalid) | leap_day_cases
    assert_parses(spark, dates.strict_date, expected)


def test_lenient_date_parsing(spark):
    april_1_inputs = [
        "\t01-04-2018 \r\n",
        "Apr-18",
        "APRIL-18",
        "apr 2018",
        "2018/4/1",
        "2018-4-1 7:5:9",
    ]
    april_13_inputs = ["04/13/2018", "13 Apr 2018", "13 april 2018", "Apr 13, 2018"]
    invalid = ["April 2018", "Apx-18", "2018-4-1 24:00:00", "13.04.2018", "nan", None]
    expected = dict.fromkeys(april_1_inputs, APRIL_1) | dict.fromkeys(
        april_13_inputs, APRIL_13
    )
    expected |= dict.fromkeys(invalid) | {"03/04/2018": date(2018, 4, 3)}
    expected |= {"Apr-68": date(2068, 4, 1), "Apr-69": date(1969, 4, 1)}
    assert_parses(spark, dates.lenient_date, expected)


def test_day_first_timestamps_ignore_session_time_zone(spark):
    expected = {
        " 3.4.2018 ": datetime(2018, 4, 3),
        "2018/4/3 1:2:3": datetime(2018, 4, 3, 1, 2, 3),
        "10/03/2024 2:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "04/13/2018",
        "3.4-2018",
        "2018.4.3",
        "3-4-2018 25:0:0",
        "3-4-2018 1:2",
        None,
    ]
    assert_parses(spark, dates.day_first_timestamp, expected | dict.fromkeys(invalid))


def test_number_parsing(spark):
    money_cases = {
        "2.345": "2.35",
        "-2.345": "-2.35",
        " +7 ": "7",
        "99999999.994": "99999999.99",
    }
    invalid = ["$5", "1,299.00", "free", "99999999.995", "1e3", "5\n", "", None]
    expected = {
        text: Decimal(value) for text, value in money_cases.items()
    } | dict.fromkeys(invalid)
    assert_parses(spark, numbers.parse_money, expected)
    whole_number_cases = {"3": 3, " -3.00": -3, "3.5": None, "2147483648": None}
    assert_parses(spark, numbers.parse_whole_number, whole_number_cases)
    first_integer_cases = {
        "04-2018": 4,
        "Apr-18": 18,
        "April": None,
        "x99999999999": None,
        None: None,
    }
    assert_parses(spark, numbers.first_integer, first_integer_cases)


def test_unit_prices_match_decimal_division(spark):
    rng = Random(1)
    quantities = [rng.choice([2, 6, 8, 14, 1000, 2**31 - 2]) for _ in range(3000)]
    rounding_boundary_cases = [
        (rng.randrange(10**10 // n - 1) * n + n // 2 + rng.choice([-1, 0, 1]), n)
        for n in quantities
    ]
    rows = [
        (Decimal(cents) / 100, quantity) for cents, quantity in rounding_boundary_cases
    ]
    lines = make_df(spark, rows, amount="decimal(10,2)", quantity="int")
    for amount, quantity, cents in lines.select(
        "*", numbers.cents_per_unit(lines.amount, lines.quantity)
    ).collect():
        assert cents == (amount * 100 / quantity).quantize(1, ROUND_HALF_UP)


def test_free_form_dates_round_trip(spark):
    formats = [
        "%d.%m.%Y",
        "%m.%d.%Y",
        "%d-%m-%y",
        "%m/%d/%y %I:%M %p",
        "%Y%m%d",
        "%Y.%m.%d",
    ]
    formats += [
        "%A, the %dth of %B %Y",
        "%a %b %d %H:%M:%S UTC %Y",
        "%d%b%Y",
        "%B %d, '%y",
    ]
    formats += ["%Y-%m-%dT%H:%M:%S.123+05:30", "%Y-%m-%dT%H:%M:%SZ", "%Y %b %d"]
    rng = Random(2)
    days = [date(1970, 1, 1) + timedelta(days=rng.randrange(30_000)) for _ in range(60)]
    rows = [(day.strftime(fmt), day) for day in days for fmt in formats]
    input_df = make_df(spark, rows, text="string", day="date")
    inferred = infer_dates(input_df, "text", near=F.col("day") + 3)
    assert not inferred.filter("inferred_date IS DISTINCT FROM day").collect()


def test_free_form_dates_without_reference_date(spark):
    expected = {
        "01.06.2024": (date(2024, 6, 1), True),
        "06.06.2024": (date(2024, 6, 6), False),
        "06.13.2024": (date(2024, 6, 13), False),
        "Sept. 2024": (date(2024, 9, 1), False),
        "2024-09": (date(2024, 9, 1), False),
    }
    invalid = [
        "pending",
        "order 1 2 2024",
        "31.02.2024",
        "May June 2024",
        "12",
        "1 2 3 4",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid, (None, False))
    input_df = make_df(spark, [(text,) for text in expected], text="string")
    assert {
        row[0]: row[1:] for row in infer_dates(input_df, "text").collect()
    } == expected


@pytest.mark.parametrize(
    ("readable", "stand_in"),
    [
        (["13-4-2018", "Apr 13, 2018", "Apr-18"], APRIL_13),
        (["13-4-2018", "Apr-18"], APRIL_1),
        ([], date(2018, 1, 1)),
    ],
)
def test_unparseable_dates_are_imputed_with_mode(spark, readable, stand_in):
    rows = [(text,) for text in [*readable, None, None, None]]
    orders = make_df(spark, rows, order_date="string")
    parsed = orders.withColumn("order_date", dates.lenient_date("order_date"))
    assert to_multiset(impute_dates(parsed).filter("imputed")) == {(stand_in, True): 3}
