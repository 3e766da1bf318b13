"""Warehouse validation rules: the quality gate, staging tests and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.models.staging import PLAUSIBLE_PROFIT, POSITIVE_AMOUNT, STAGING_TABLE
from tallyhouse.quality.checks import (
    ValidationResult,
    count_rule_violations,
    count_orphans,
    count_duplicate_keys,
    count_duplicate_rows,
    count_where,
    union_table_results,
    is_possible_orphan,
)
from tallyhouse.runtime import create_local_df
from tallyhouse.sources.warehouse import Snapshot

NULL_MEASURE = "amount IS NULL OR profit IS NULL OR quantity IS NULL"
NULL_PRODUCT = "category IS NULL OR sub_category IS NULL"

# Declared maximum string lengths, in code points.
MAX_NAME_LENGTH = 255
MAX_LABEL_LENGTH = 100


def run_gate(
    snapshot: Snapshot, *, max_duplicate_percent: int = 10, max_null_customers: int = 50
) -> ValidationResult:
    """Validate the whole warehouse to determine whether it can be published.

    Null measures, null product attributes and facts without a product are critical. Duplicate
    order ids and null customer names are warnings, reported only above their thresholds.
    """
    facts = snapshot.table("fact_orders")
    products = snapshot.table("dim_products")
    results = union_table_results(
        {
            "fact_orders": _check_facts(facts, products),
            "dim_customers": [
                count_where(
                    snapshot.table("dim_customers"),
                    {"null_customers": "customer_name IS NULL"},
                )
            ],
            "dim_products": [count_where(products, {"null_products": NULL_PRODUCT})],
        }
    )
    thresholds = {
        "duplicate_orders": f"violations * 100 <= total * {max_duplicate_percent}",
        "null_customers": f"violations <= {max_null_customers}",
    }
    return ValidationResult.of(_add_check_status(results, thresholds))


def _check_facts(facts: DataFrame, products: DataFrame) -> list[DataFrame]:
    """Run the gate's three fact table checks, in a single scan if the data is valid.

    The pass that counts duplicate orders also observes whether any product key may be orphaned.
    If not, only null measures remain to be counted, and Parquet statistics skip files without
    nulls. Violations are not counted in the observation because task retries would double-count.
    """
    observation = Observation()
    may_have_orphans = F.bool_or(is_possible_orphan("product_id", products)).alias(
        "orphans"
    )
    keys = facts.select("order_id", "product_id").observe(observation, may_have_orphans)
    duplicate_check = count_duplicate_rows(keys, "duplicate_orders", "order_id")
    (duplicate_stats,) = duplicate_check.collect()

    # Spark reports no observation for an empty table.
    candidates = (
        facts
        if duplicate_stats.total and observation.get["orphans"]
        else facts.filter(NULL_MEASURE)
    )
    measure_checks = {"null_measures": NULL_MEASURE}
    violations = count_orphans(
        candidates,
        "product_fk",
        "product_id",
        products,
        allow_null=False,
        also=measure_checks,
    )
    return [
        violations.withColumn("total", F.lit(duplicate_stats.total).cast("bigint")),
        create_local_df(
            facts.sparkSession, [duplicate_stats], dict(duplicate_check.dtypes)
        ),
    ]


def check_staging(df: DataFrame, table: str = STAGING_TABLE) -> ValidationResult:
    """Run the seven tests that every staging table must pass."""
    required_columns = ("order_id", "order_date", "amount", "profit")
    rules = {
        **{
            f"not_null_{column}": f"{column} IS NOT NULL" for column in required_columns
        },
        "amount_positive": POSITIVE_AMOUNT,
        "profit_floor": PLAUSIBLE_PROFIT,
    }
    duplicate_check = count_duplicate_keys(df, "unique_order_id", "order_id")
    results = union_table_results(
        {table: [duplicate_check, count_rule_violations(df, rules)]}
    )
    return ValidationResult.of(_add_check_status(results, warnings={}))


def constraint_violations(snapshot: Snapshot) -> DataFrame:
    """Count violations of key and string length constraints, which Parquet cannot enforce.

    The fact grain is the order line, so a duplicate order id is only a warning.
    """
    customers = snapshot.table("dim_customers")
    products = snapshot.table("dim_products")
    facts = snapshot.table("fact_orders")
    targets = snapshot.table("fact_sales_targets")
    customer_length_rules = {
        "name_length": f"length(customer_name) <= {MAX_NAME_LENGTH}",
        "state_length": f"length(state) <= {MAX_LABEL_LENGTH}",
        "city_length": f"length(city) <= {MAX_LABEL_LENGTH}",
    }
    product_length_rules = {
        "category_length": f"length(category) <= {MAX_LABEL_LENGTH}",
        "sub_category_length": f"length(sub_category) <= {MAX_LABEL_LENGTH}",
    }
    target_length_rules = {
        "target_category_length": f"length(category) <= {MAX_LABEL_LENGTH}"
    }
    results = union_table_results(
        {
            "dim_customers": [
                count_duplicate_rows(customers, "customers_pk", "customer_id"),
                count_rule_violations(customers, customer_length_rules),
            ],
            "dim_products": [
                count_duplicate_rows(products, "products_pk", "product_id"),
                count_rule_violations(products, product_length_rules),
            ],
            "dim_date": [
                count_duplicate_rows(snapshot.table("dim_date"), "date_unique", "date")
            ],
            "fact_orders": [
                count_duplicate_rows(facts, "orders_pk", "order_id"),
                count_orphans(
                    facts, "customer_fk", "customer_id", customers, allow_null=True
                ),
                count_orphans(
                    facts, "product_fk", "product_id", products, allow_null=True
                ),
            ],
            "fact_sales_targets": [count_rule_violations(targets, target_length_rules)],
        }
    )
    return _add_check_status(results, {"orders_pk": "violations = 0"})


def _add_check_status(results: DataFrame, warnings: dict[str, str]) -> DataFrame:
    """Add ``severity`` and ``passed``. ``warnings`` maps non-critical checks to pass conditions."""
    check_name = F.col("check_name")
    passed = F.col("violations") == 0
    for name, pass_condition in warnings.items():
        passed = F.when(check_name == name, F.expr(pass_condition)).otherwise(passed)
    severity = F.when(check_name.isin(list(warnings)), "warning").otherwise("critical")
    return results.withColumns({"severity": severity, "passed": passed})
