"""Daily pipeline: load new data, run quality checks, and publish only if they pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.models.ranking import publish_revenue_ranking
from tallyhouse.models.staging import rebuild_staging
from tallyhouse.models.stored_reports import refresh_reports
from tallyhouse.plans.load import DEFAULT_RULES, LoadResult, LoadRules, load_into
from tallyhouse.quality.checks import QualityError, ValidationResult
from tallyhouse.quality.gate import check_staging, run_gate
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRunResult:
    """Results of a daily run's load and post-load quality gate."""

    load: LoadResult
    gate: ValidationResult


class QualityGateError(QualityError):
    """The quality gate failed. Loaded rows and the watermark stay committed; nothing is published."""

    def __init__(self, run: DailyRunResult) -> None:
        super().__init__(run.gate)
        self.run = run


def run_daily(
    spark: SparkSession,
    source: str | Mapping[str, str],
    location: str,
    schema: str,
    *,
    source_format: str = "parquet",
    rules: LoadRules = DEFAULT_RULES,
) -> DailyRunResult:
    """Load ``source`` into the warehouse at ``location`` and publish it as ``schema``.

    If there are no new orders, only the load is skipped, so a rerun recovers from a failure
    at any step. Raises :class:`QualityGateError` if a critical check fails.
    """
    warehouse = Warehouse(spark, location, schema)
    load_result = load_into(warehouse, source, source_format, rules)
    result = DailyRunResult(load_result, run_gate(warehouse.snapshot()))
    if not result.gate.passed:
        raise QualityGateError(result)
    publish_models(warehouse)
    return result


def publish_models(warehouse: Warehouse) -> None:
    """Rebuild staging and both reports from one snapshot of the facts and publish them atomically.

    Raises :class:`QualityError` if a staging test fails, leaving the previous versions in place.
    """
    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: check_staging(rebuild_staging(txn)).require(),
            lambda: refresh_reports(txn),
        )
    publish_revenue_ranking(warehouse)
