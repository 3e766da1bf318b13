"""Repeat purchase prediction, used to identify customers at risk of churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import filter_valid_purchases
from tallyhouse.runtime import materialize

_FEATURES = (
    "ln(recency_days)",
    "recency_days / 365",
    "ln(tenure_days)",
    "ln(visits)",
    "ln(1 + quarter_visits)",
    "ln(1 + year_visits)",
    # Recency relative to the customer's typical interval between purchases.
    "ln(1 + recency_days * visits / (tenure_days - recency_days + 90))",
)


def predict_repeat_purchases(
    facts_df: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's purchase probability for ``horizon_days`` from ``cutoff``.

    A logistic regression is trained on features as of one horizon earlier, so all labels are
    known by the cutoff. ``bought_again`` holds the actual outcome for evaluating ``probability``.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    is_train = F.col("cutoff") == train_cutoff
    features = materialize(
        _build_customer_features(facts_df, [train_cutoff, cutoff], horizon_days),
        examples=F.count_if(is_train),
        returned=F.count_if(is_train & F.col("bought_again")),
    )
    num_examples = features.figures["examples"]
    num_positives = features.figures["returned"]
    if 0 < num_positives < num_examples:
        probability = _fit_logistic_regression(features.rows.filter(is_train))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return features.rows.filter(~is_train).select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    labeled_df = train_df.select(
        array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        F.expr("double(bought_again) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(labeled_df)
    terms = (
        f"{weight}D * {feature}"
        for weight, feature in zip(model.coefficients, _FEATURES)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def _build_customer_features(
    facts_df: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the repeat purchase label for each customer and cutoff."""
    visits_df = (
        filter_valid_purchases(facts_df)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("ago", F.datediff("cutoff", "order_date"))
    )
    agg_exprs = (
        "min(ago) FILTER (WHERE ago > 0) AS recency_days",
        "max(ago) AS tenure_days",
        "count_if(ago > 0) AS visits",
        "count_if(ago BETWEEN 1 AND 90) AS quarter_visits",
        "count_if(ago BETWEEN 1 AND 365) AS year_visits",
        f"bool_or(ago BETWEEN {1 - horizon_days} AND 0) AS bought_again",
    )
    return (
        visits_df.groupBy("customer_id", "cutoff")
        .agg(*map(F.expr, agg_exprs))
        .filter("visits > 0")
    )
