"""Exact monetary arithmetic, and numeric parsers that return null on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY, MONEY_TOTAL


def as_money(value: Column) -> Column:
    """Cast to ``MONEY_TOTAL``, rounding to cents (half away from zero) and preserving nulls."""
    return value.cast(MONEY_TOTAL)


def money_or_zero(value: Column | str) -> Column:
    """Like :func:`as_money`, but null becomes 0."""
    return as_money(F.zeroifnull(value))


def money_sum(value: Column | str) -> Column:
    """Return the exact sum of a group's non-null values, or 0 if there are none."""
    return money_or_zero(F.sum(value))


def count_sum(value: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is null or 0."""
    operands = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(*(col.cast("double") for col in operands))


def cents_per_unit(amount: Column, quantity: Column) -> Column:
    """Return ``amount / quantity`` in whole cents, rounded half up, or null if ``quantity`` is 0.

    Double division is several times faster than decimal division and rounds correctly here: any
    quotient that is not an exact tie differs from one by far more than the floating-point error.
    """
    return F.floor(F.try_divide(F.rint(amount.cast("double") * 100), quantity) + 0.5)


def parse_money(text: Column | str) -> Column:
    """Parse a plain decimal, rounded to cents. Return null on overflow or input such as ``$5``."""
    return _extract(text, r"\A *([+-]?\d+(?:\.\d+)?) *\z").try_cast(MONEY)


def parse_whole_number(text: Column | str) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``3.0``. Return null on invalid input."""
    return _extract(text, r"\A *([+-]?\d+)(?:\.0+)? *\z").try_cast("int")


def first_integer(text: Column | str) -> Column:
    """Extract the first digit sequence as a 32-bit integer, or null if missing or out of range."""
    return _extract(text, r"(\d+)").try_cast("int")


def _extract(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1)
