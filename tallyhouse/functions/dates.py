"""Date parsing for manually entered text. Unparseable input returns null instead of raising.

Order dates that are already dates or timestamps are cast without parsing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TIME_TYPES

# Spark datetime patterns, tried in order: 03/04/2024 is 3 April, but 04/13/2024 is 13 April.
STRICT_FORMATS = ("d-M-yyyy", "d/M/yyyy", "yyyy-M-d")
LENIENT_FORMATS = (
    *STRICT_FORMATS,
    "M/d/yyyy",
    "MMM-yy",
    "MMMM-yy",
    "MMM yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "yyyy/M/d",
    "yyyy-M-d H:m:s",
)
MONTH_LABEL_FORMATS = ("M-yyyy", "MMM-yy", "MMMM-yy", "MMM yyyy")

# Two-digit years map to 1969 through 2068.
TWO_DIGIT_YEAR_MAX = 2068

_WHITESPACE = " \t\r\n"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_FIELD_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "yy": r"\d{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
}


def _format_to_regex(date_format: str) -> str:
    """Convert a Spark datetime pattern to an anchored regex matching strings in that format."""

    def token_to_regex(match: re.Match[str]) -> str:
        token = match.group()
        return (
            _FIELD_PATTERNS.get(token, r"\d{1,2}")
            if token.isalpha()
            else re.escape(token)
        )

    return r"\A" + re.sub(r"([A-Za-z])\1*|.", token_to_regex, date_format) + r"\z"


def parse_date(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first of ``formats`` that fully matches and yields a valid date.

    Spark's parser throws an exception on a mismatch, which is slow, so each format is only tried
    on values that match its regex.
    """
    candidates = []
    for date_format in formats:
        parsed = F.try_to_date(text, date_format)
        if date_format.count("y") == 2:
            parsed = F.add_months(
                parsed, F.when(F.year(parsed) > TWO_DIGIT_YEAR_MAX, -1200).otherwise(0)
            )
        candidates.append(
            F.when(F.rlike(text, F.lit(_format_to_regex(date_format))), parsed)
        )
    return F.coalesce(*candidates)


def cast_if_temporal(value: Column | str, data_type: str) -> Column:
    """Cast a date or timestamp to ``data_type``. Strings resolve to null during query planning."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.typeof(value).isin(*TIME_TYPES), value.try_cast(data_type))


def strict_date(text: Column | str) -> Column:
    """Parse an order date with the default load rules: three numeric formats, no whitespace."""
    return F.coalesce(cast_if_temporal(text, "date"), parse_date(text, STRICT_FORMATS))


def lenient_date(text: Column | str) -> Column:
    """Trim and parse a date in any of ``LENIENT_FORMATS``. A missing day defaults to 1."""
    parsed = parse_date(F.btrim(text, F.lit(_WHITESPACE)), LENIENT_FORMATS)
    return F.coalesce(cast_if_temporal(text, "date"), parsed)


def parse_month_label(label: Column | str) -> Column:
    """Parse a month label such as ``Apr-24`` to the first day of that month."""
    return parse_date(F.trim(label), MONTH_LABEL_FORMATS)


def day_first_timestamp(text: Column | str) -> Column:
    """Convert a numeric date with an optional ``H:m:s`` time to ``timestamp_ntz``.

    Dates are day-first unless they start with the year. The text is rewritten in ISO order and
    cast rather than parsed, so the session time zone cannot shift the result.
    """
    time_pattern = r"(?: \d{1,2}:\d{1,2}:\d{1,2})?\z"
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    dmy_pattern = (
        rf"\A(\d{{1,2}})([-/.])(\d{{1,2}})\2({_YEAR_PATTERN})(?={time_pattern})"
    )
    ymd_pattern = (
        rf"\A({_YEAR_PATTERN})([-/])(\d{{1,2}})\2(\d{{1,2}})(?={time_pattern})"
    )
    iso_text = F.when(
        trimmed.rlike(dmy_pattern), F.regexp_replace(trimmed, dmy_pattern, "$4-$3-$1")
    ).when(
        trimmed.rlike(ymd_pattern), F.regexp_replace(trimmed, ymd_pattern, "$1-$3-$4")
    )
    return F.coalesce(
        cast_if_temporal(text, "timestamp_ntz"), iso_text.try_cast("timestamp_ntz")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return F.trunc(date_col, "month")


def is_in_months(months: Sequence[date], date_col: str = "order_date") -> Column:
    """Return a predicate for ``date_col`` falling in ``months``, with bounds for file skipping."""
    if not months:
        return F.lit(False)
    start_dates = [month.replace(day=1) for month in months]
    in_range = F.col(date_col).between(
        min(start_dates), F.last_day(F.lit(max(start_dates)))
    )
    return in_range & month_start(date_col).isin(start_dates)
