"""Building blocks for data quality checks.

Each check returns rows of ``check_name``, ``violations`` and ``total``, even for an empty table.
Conditions passed in the same call are counted in a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime import create_local_df

log = logging.getLogger(__name__)

RESULT_COLUMNS = {
    "check_name": "string",
    "table_name": "string",
    "violations": "bigint",
    "total": "bigint",
    "severity": "string",
    "passed": "boolean",
}

# A longer IN list would slow down query planning.
_MOST_LISTED_KEYS = 10_000


def aggregate_checks(
    rows: DataFrame, aggregates: Mapping[str, str], total: str = "count(*)"
) -> DataFrame:
    """Return one result row for each named SQL aggregate."""
    counts = rows.selectExpr(
        f"coalesce({total}, 0) AS total",
        *(
            f"coalesce({aggregate}, 0) AS `{name}`"
            for name, aggregate in aggregates.items()
        ),
    )
    return counts.unpivot("total", list(aggregates), "check_name", "violations")


def count_where(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows for which each named SQL condition is true."""
    return aggregate_checks(
        rows, {name: f"count_if({condition})" for name, condition in conditions.items()}
    )


def count_rule_violations(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows for which each named SQL rule is false. A null result is not a violation."""
    return count_where(rows, {name: f"NOT ({rule})" for name, rule in rules.items()})


def count_duplicate_rows(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Count primary key violations: the number of rows minus the distinct non-null keys."""
    return aggregate_checks(
        rows.groupBy(key).count(), {name: f"sum(count) - count({key})"}, "sum(count)"
    )


def count_duplicate_keys(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Count the non-null values of ``key`` that occur more than once."""
    duplicates_expr = f"count_if({key} IS NOT NULL AND count > 1)"
    return aggregate_checks(
        rows.groupBy(key).count(), {name: duplicates_expr}, "sum(count)"
    )


def count_orphans(
    rows: DataFrame,
    name: str,
    key: str,
    dimension: DataFrame,
    *,
    allow_null: bool,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the rows whose ``key`` is not in ``dimension``. Only distinct keys are joined.

    The conditions in ``also`` are counted in the same pass, as in :func:`count_where`.
    """
    also = also or {}
    dim_keys = dimension.selectExpr(key, "true AS known").distinct()
    is_orphan = (
        f"known IS NULL AND {key} IS NOT NULL" if allow_null else "known IS NULL"
    )
    extra_counts = (
        F.expr(f"count_if({condition}) AS `{check}`")
        for check, condition in also.items()
    )
    key_counts = (
        rows.groupBy(key)
        .agg(F.expr("count(*) AS count"), *extra_counts)
        .join(dim_keys, key, "left")
    )
    sums = {check: f"sum(`{check}`)" for check in also}
    return aggregate_checks(
        key_counts,
        {**sums, name: f"sum(count) FILTER (WHERE {is_orphan})"},
        "sum(count)",
    )


def is_possible_orphan(key: str, dimension: DataFrame) -> Column:
    """Check whether an integer ``key`` may be null or missing from ``dimension``, without a join.

    The predicate is exact for a small dimension, and always true if there are too many keys for
    an IN list.
    """
    dim_keys = dimension.select(key).dropna().coalesce(1).take(_MOST_LISTED_KEYS + 1)
    if not dim_keys or len(dim_keys) > _MOST_LISTED_KEYS:
        return F.lit(True)
    return F.expr(
        f"{key} IS NULL OR {key} NOT IN ({', '.join(str(row[key]) for row in dim_keys)})"
    )


def union_table_results(results: Mapping[str, list[DataFrame]]) -> DataFrame:
    """Union the check results for several tables, tagging each with its ``table_name``."""
    tagged = (
        result.selectExpr(
            "check_name", f"'{table}' AS table_name", "violations", "total"
        )
        for table, table_results in results.items()
        for result in table_results
    )
    return reduce(DataFrame.unionByName, tagged)


@dataclass(frozen=True)
class ValidationResult:
    """Check results keyed by check name. Warnings never fail validation."""

    checks: Mapping[str, Row]

    @classmethod
    def of(cls, results: DataFrame) -> ValidationResult:
        """Collect and log check results, which must have ``severity`` and ``passed`` columns."""
        checks = {
            row.check_name: row for row in results.select(*RESULT_COLUMNS).collect()
        }
        for row in checks.values():
            failure_level = (
                logging.ERROR if row.severity == "critical" else logging.WARNING
            )
            log.log(
                logging.INFO if row.passed else failure_level,
                "%s on %s %s: %d violations in %d rows",
                row.check_name,
                row.table_name,
                "passed" if row.passed else "failed",
                row.violations,
                row.total,
            )
        return cls(checks)

    @property
    def failures(self) -> list[str]:
        """The names of the critical checks that failed."""
        rows = self.checks.values()
        return [
            row.check_name
            for row in rows
            if row.severity == "critical" and not row.passed
        ]

    @property
    def passed(self) -> bool:
        """Whether every critical check passed."""
        return not self.failures

    def require(self) -> ValidationResult:
        """Raise :class:`QualityError` unless every critical check passed."""
        if not self.passed:
            raise QualityError(self)
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the collected results as a DataFrame."""
        return create_local_df(spark, list(self.checks.values()), RESULT_COLUMNS)


class QualityError(RuntimeError):
    """Raised when at least one critical check fails."""

    def __init__(self, result: ValidationResult) -> None:
        super().__init__(f"Critical checks failed: {', '.join(result.failures)}")
        self.verdict = result
