"""Monthly revenue forecasts per category, used as a basis for sales targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.sales import aggregate_category_sales
from tallyhouse.functions.numbers import count_sum, money_or_zero
from tallyhouse.runtime import WriteResult, materialize

_MAX_YEARLY_GROWTH = 4.0
# Weight of a historical month when forecasting month ``step``: 1 for the same calendar month
# and 0.5 for the two adjacent months.
_SEASONAL_WEIGHT_SQL = "CASE (age + step) % 12 WHEN 0 THEN 1D WHEN 1 THEN 0.5D WHEN 11 THEN 0.5D ELSE 0D END"


def forecast_revenue(
    facts_df: DataFrame,
    products_df: DataFrame,
    first_month: date,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast revenue for ``horizon_months`` from ``first_month``, using only earlier facts.

    Order line counts are modeled as a seasonal level times a constant yearly growth factor, then
    multiplied by the category's typical line value. Using counts keeps a single outlier or
    mistyped amount from skewing the forecast. Calendar months with no history use the category
    mean. ``actual`` and ``baseline`` (the same month a year earlier) are included for evaluation.
    """
    start_sql = f"DATE '{first_month.replace(day=1).isoformat()}'"
    histories = _build_category_histories(
        aggregate_category_sales(facts_df, products_df), start_sql
    )
    steps_df = histories.rows.withColumn(
        "growth", _estimate_yearly_growth(histories)
    ).selectExpr("*", f"explode(sequence(0, {horizon_months - 1})) AS step")

    def build_weighted_sum(term: str) -> str:
        return f"aggregate(sequence(1, span), 0D, (total, age) -> total + {_SEASONAL_WEIGHT_SQL} * {term})"

    weighted_lines = build_weighted_sum("coalesce(by_age[age].lines, 0)")
    normalizer = build_weighted_sum("pow(growth, -(age + step) / 12)")
    forecast_lines = (
        f"if(span + step % 12 >= 12, {weighted_lines} / {normalizer}, mean_lines)"
    )
    return steps_df.select(
        "category",
        F.expr(f"add_months({start_sql}, step) AS month_start"),
        money_or_zero(F.expr("by_age[-step].revenue")).alias("actual"),
        money_or_zero(F.expr("by_age[12 - step].revenue")).alias("baseline"),
        F.expr(f"greatest({forecast_lines} * line_value, 0D) AS forecast"),
    )


def _build_category_histories(sales_df: DataFrame, start_sql: str) -> WriteResult:
    """Build one row per category with sales before ``start_sql``, with its months in ``by_age``.

    ``age`` is the lag in months: 1 is the last historical month and 0 the first forecast month.
    """
    sales_with_age_df = sales_df.filter("category IS NOT NULL").selectExpr(
        "*", f"int(months_between({start_sql}, month_start)) AS age"
    )
    agg_exprs = (
        "map_from_entries(collect_list(struct(age, struct(lines, revenue)))) AS by_age",
        "sum(if(age > 0, lines, 0)) / span AS mean_lines",
        "percentile(double(revenue) / lines, 0.5, lines) FILTER (WHERE age > 0) AS line_value",
        "sum(if(age BETWEEN 1 AND least(12, span - 12), lines, 0)) AS recent",
        "sum(if(age BETWEEN 13 AND 24, lines, 0)) AS prior",
    )
    return materialize(
        sales_with_age_df.selectExpr(
            "*", "max(age) OVER (PARTITION BY category) AS span"
        )
        .filter("span > 0")
        .groupBy("category", "span")
        .agg(*map(F.expr, agg_exprs)),
        recent=count_sum("recent"),
        prior=count_sum("prior"),
    )


def _estimate_yearly_growth(histories: WriteResult) -> Column:
    """Estimate year-over-year growth, smoothed by adding the totals across all categories."""
    recent, prior = (
        F.col(period) + histories.figures[period] for period in ("recent", "prior")
    )
    growth = F.when(prior > 0, recent / prior).otherwise(1.0)
    return F.greatest(
        F.least(growth, F.lit(_MAX_YEARLY_GROWTH)), F.lit(1 / _MAX_YEARLY_GROWTH)
    )
