"""Date inference for free-form text that matches none of the predefined formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import TWO_DIGIT_YEAR_MAX

# English month names, weekday names and filler words allowed in a date string.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
_FILLER_WORDS = "st nd rd th of the on at".split()

_TIME_OF_DAY_PATTERN = (
    r"(?:(?<=\d)t)?\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?: ?[ap]\.?m\b)?"
    r"(?: ?(?:z|utc|gmt)\b)?(?: ?[+-]\d{2}:?\d{2})?"
)


def infer_dates(df: DataFrame, text_col: str, near: Column | None = None) -> DataFrame:
    """Add ``inferred_date`` and ``ambiguous`` columns based on the tokens in ``text_col``.

    Times of day, weekdays, ordinal suffixes, filler words and punctuation are ignored; any
    unrecognized word gives a null date. Ambiguous values such as ``01.06.2024`` resolve to the
    candidate closest to the reference date ``near`` (e.g. the arrival date), or else to day-first.
    """
    normalized = F.regexp_replace(F.lower(text_col), _TIME_OF_DAY_PATTERN, " ")
    normalized = F.regexp_replace(
        normalized, _build_word_prefix_pattern(_WEEKDAYS + _FILLER_WORDS), " "
    )
    normalized = F.regexp_replace(
        normalized, r"\A\W*(\d{4})(\d{2})(\d{2})\W*\z", "$1 $2 $3"
    )

    month_name = F.regexp_extract("_words", _build_word_prefix_pattern(_MONTHS), 0)
    month = F.array_position(
        F.lit([name[:3] for name in _MONTHS]), F.substring(month_name, 1, 3)
    )
    tokens_df = df.withColumn("_words", normalized).withColumns(
        {
            "_month": F.nullifzero(month).cast("string"),
            "_word_count": F.regexp_count("_words", F.lit(r"\p{L}+")),
            "_numbers": F.regexp_extract_all("_words", F.lit(r"\d+"), 0),
        }
    )
    candidates_df = tokens_df.withColumn("_fields", _fields()).withColumns(
        {
            "_day_first": _try_make_date(F.col("_fields.month"), F.col("_fields.day")),
            "_month_first": F.when(
                F.col("_fields.swappable"),
                _try_make_date(F.col("_fields.day"), F.col("_fields.month")),
            ),
        }
    )

    day_first = F.col("_day_first")
    month_first = F.col("_month_first")
    inferred_date = F.coalesce(day_first, month_first)
    if near is not None:
        is_month_first_closer = F.abs(F.datediff(month_first, near)) < F.abs(
            F.datediff(day_first, near)
        )
        inferred_date = F.when(is_month_first_closer, month_first).otherwise(
            inferred_date
        )
    return candidates_df.select(
        *df.columns,
        inferred_date.alias("inferred_date"),
        F.coalesce(day_first != month_first, F.lit(False)).alias("ambiguous"),
    )


def _build_word_prefix_pattern(words: list[str]) -> str:
    """Build a regex matching any of ``words``, in full or as a prefix of at least three letters."""
    prefixes = {word[:length] for word in words for length in range(3, 10)}
    return rf"(?<!\p{{L}})(?:{'|'.join(sorted(prefixes))})(?!\p{{L}})"


def _fields() -> Column:
    """Map the numeric tokens to year, month and day based on their count and length."""
    first, second, third = (F.get("_numbers", index) for index in range(3))
    number_count = F.size("_numbers")
    is_year_first = F.length(first) == 4
    has_month_name = (F.col("_word_count") == 1) & F.col("_month").isNotNull()
    is_numeric = F.col("_word_count") == 0
    named_month = F.col("_month")
    default_day = F.lit("1")

    def build_struct(
        year: Column, month: Column, day: Column, swappable: bool = False
    ) -> Column:
        return F.struct(
            year.alias("year"),
            month.alias("month"),
            day.alias("day"),
            F.lit(swappable).alias("swappable"),
        )

    return (
        F.when(
            has_month_name & (number_count == 2) & is_year_first,
            build_struct(first, named_month, second),
        )
        .when(
            has_month_name & (number_count == 2),
            build_struct(second, named_month, first),
        )
        .when(
            has_month_name & (number_count == 1) & is_year_first,
            build_struct(first, named_month, default_day),
        )
        .when(
            is_numeric & (number_count == 3) & is_year_first,
            build_struct(first, second, third),
        )
        .when(
            is_numeric & (number_count == 3),
            build_struct(third, second, first, swappable=True),
        )
        .when(
            is_numeric & (number_count == 2) & is_year_first,
            build_struct(first, second, default_day),
        )
        .when(
            is_numeric & (number_count == 2) & (F.length(second) == 4),
            build_struct(second, first, default_day),
        )
    )


def _try_make_date(month: Column, day: Column) -> Column:
    raw_year = F.col("_fields.year")
    century = F.when(raw_year <= str(TWO_DIGIT_YEAR_MAX % 100), "20").otherwise("19")
    year = F.when(F.length(raw_year) == 2, F.concat(century, raw_year)).when(
        raw_year.rlike(r"\A(?!0000)\d{4}\z"), raw_year
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
