"""Imputation of missing order line profits that would otherwise fail the quality gate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import cents_per_unit
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import compute_lower_medians
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.schemas import MONEY, PRODUCT_ATTRIBUTES
from tallyhouse.sources.warehouse import Change

IMPUTED_LINES_TABLE = "filled_order_lines"

_MAX_AMOUNT = "99999999.99"


def predict_profit(lines_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_profit`` to ``lines_df``, fitted on ``train_df`` rows with a known profit.

    Profit is the amount minus quantity times unit cost. The model uses each product's median unit
    cost, which is robust to mistyped amounts. Unseen products fall back to the average margin.
    The prediction is null only when the amount or quantity is null.
    """
    labeled_df = train_df.dropna(subset=["amount", "quantity", "profit"])
    unit_cost = cents_per_unit(F.expr("amount - profit"), F.col("quantity"))
    costs_df = labeled_df.filter("quantity <> 0").select(
        *PRODUCT_ATTRIBUTES, unit_cost.alias("cents")
    )
    avg_margin_df = labeled_df.filter(
        "amount > 0 AND abs(profit) <= amount"
    ).selectExpr("coalesce(round(avg(double(profit) / double(amount)), 4), 0)")
    median_costs_df, avg_margin = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(
            compute_lower_medians(costs_df, "cents", PRODUCT_ATTRIBUTES)
        ).rows,
        lambda: avg_margin_df.collect()[0][0],
    )
    prediction_sql = f"coalesce(double(amount) - quantity * (median / 100), double(amount) * {avg_margin}D)"
    return lookup_join(
        lines_df, median_costs_df, PRODUCT_ATTRIBUTES, nulls_match=True
    ).selectExpr(
        *lines_df.columns,
        f"if(quantity IS NULL, NULL, {prediction_sql}) AS predicted_profit",
    )


def impute_missing_profits(txn: Change, lines_df: DataFrame, cutoff: date) -> DataFrame:
    """Impute and flag missing profits, then write and return all order lines.

    The model trains only on lines that arrived before ``cutoff``. Existing profits are preserved.
    """
    train_df = lines_df.filter(f"arrived_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    clamped_sql = f"greatest(least(predicted_profit, {_MAX_AMOUNT}), -{_MAX_AMOUNT})"
    is_imputed = F.expr("profit IS NULL AND predicted_profit IS NOT NULL")
    profit = F.when(is_imputed, F.expr(clamped_sql).cast(MONEY)).otherwise(
        F.col("profit")
    )
    imputed_df = predict_profit(lines_df, train_df).withColumns(
        {"profit": profit, "profit_imputed": is_imputed}
    )
    return txn.replace(IMPUTED_LINES_TABLE, imputed_df).rows
