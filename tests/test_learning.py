"""Test that the ML models outperform simple baselines on holdout data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.learning import queries
from tallyhouse.learning.forecast import forecast_revenue
from tallyhouse.learning.profit import impute_missing_profits
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.repeat_purchase import predict_repeat_purchases
from tallyhouse.learning.segments import segment_customers
from tallyhouse.sources.tables import read_table, read_tables
from tests.support import to_multiset, connect_duckdb, make_table_df, get_sample_folder

DECEMBER = date(2023, 12, 1)


@pytest.fixture
def shop() -> str:
    return get_sample_folder("sf0.01")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_forecast_beats_prior_year_baseline_without_leakage(spark, shop):
    result = queries.revenue_forecast(spark, shop)
    errors = result.selectExpr(
        "sum(abs(forecast - actual))", "double(sum(abs(baseline - actual)))"
    )
    forecast_error, baseline_error = errors.first()
    assert forecast_error <= 0.9 * baseline_error

    facts, products = read_tables(spark, shop, "fact_orders", "dim_products")
    train_only_result = forecast_revenue(
        facts.where("order_date < '2023-09-01'"), products, date(2023, 9, 1)
    )
    assert to_multiset(train_only_result.drop("actual")) == to_multiset(
        result.drop("actual")
    )


def test_forecast_captures_trend_and_seasonality_despite_outlier(spark):
    def make_fact(product_id: int, year: int, month: int, amount: str | None) -> tuple:
        return ("A", date(year, month, 9), 1, product_id, 1, amount, None)

    rows = [
        make_fact(1, 2020 + year, month, "10")
        for year in range(3)
        for month in range(1, 13)
        for _ in range((3 if 4 <= month <= 8 else 1) * 2**year)
    ]
    rows[rows.index(make_fact(1, 2021, 2, "10"))] = make_fact(1, 2021, 2, "9990")
    rows += [make_fact(2, 2021, 11, "8"), make_fact(3, 2021, 1, None)]
    products = [(1, "Steady", ""), (2, "New", ""), (3, "Idle", ""), (4, "Unsold", "")]
    result = forecast_revenue(
        make_table_df(spark, "fact_orders", rows),
        make_table_df(spark, "dim_products", products),
        date(2022, 1, 1),
    )
    forecasts = {(row[0], row[1].month): row[2:] for row in result.collect()}
    assert len(forecasts) == 18
    assert forecasts["Steady", 2] == (40, 10_000, pytest.approx(40, rel=0.05))
    assert forecasts["Steady", 6] == (120, 60, pytest.approx(120, rel=0.05))
    assert (forecasts["New", 1], forecasts["Idle", 1]) == ((0, 0, 4), (0, 0, 0))


def test_profit_estimates_beat_constant_margin_baseline(spark, shop):
    connection = connect_duckdb(shop)
    connection.register("estimates", queries.impute_profit(spark, shop).toArrow())
    [(model_error, baseline_error, mismatch_count)] = connection.sql("""
        WITH lines AS (
          SELECT *, arrived_at >= '2025-04-01' AS held_out FROM raw_order_details
          WHERE amount IS NOT NULL AND quantity IS NOT NULL
        ),
        flat AS (
          SELECT median(profit / amount) AS margin FROM lines WHERE NOT held_out AND amount > 0
        )
        SELECT median(abs(l.profit - predicted_profit)) FILTER (held_out),
               median(abs(l.profit - amount * (SELECT margin FROM flat))) FILTER (held_out),
               count(*) FILTER (
                 amount + predicted_profit IS NULL OR l.profit IS DISTINCT FROM e.profit)
        FROM lines l FULL JOIN estimates e USING (src_pos)
        """).fetchall()
    assert model_error <= 0.6 * baseline_error and mismatch_count == 0


def test_only_missing_profits_are_imputed(spark, warehouse):
    train_ts = "2024-01-01 00:00:00"
    holdout_ts = "2024-02-01 00:00:00"
    rows = [
        (1, "A", "20.00", "8.00", 2, "Toys", None, train_ts),
        (2, "A", "10.00", "-90.00", 1, "Toys", None, holdout_ts),
        (3, "A", "10.00", "-90.00", 1, "Toys", None, holdout_ts),
        (4, "A", "33.00", None, 3, "Toys", None, holdout_ts),
        (5, "A", "50.00", None, 1, "Unseen", None, holdout_ts),
        (6, "A", None, None, 1, "Toys", None, holdout_ts),
        (7, "A", "1.00", None, 2_000_000_000, "Toys", None, holdout_ts),
    ]
    with warehouse.change() as txn:
        imputed = impute_missing_profits(
            txn, make_table_df(spark, "raw_order_details", rows), date(2024, 2, 1)
        )
    lines = sorted(
        imputed.selectExpr("src_pos", "double(profit)", "profit_imputed").collect()
    )
    assert [line.profit for line in lines] == [8, -90, -90, 15, 20, None, -99999999.99]
    assert [line.src_pos for line in lines if line.profit_imputed] == [4, 5, 7]


def test_repeat_purchase_model_meets_auc_and_brier_thresholds_without_leakage(
    spark, shop
):
    result = (
        queries.repeat_purchase_model(spark, shop).orderBy("customer_id").toPandas()
    )
    labels = result.bought_again
    recency_auc = area_under_curve(-result.recency_days, labels)
    assert area_under_curve(result.probability, labels) >= recency_auc - 0.02
    assert ((result.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)

    history = read_table(spark, shop, "fact_orders").where(
        F.col("order_date") < DECEMBER
    )
    train_only_result = (
        predict_repeat_purchases(history, DECEMBER).orderBy("customer_id").toPandas()
    )
    assert not train_only_result.bought_again.any()
    assert np.allclose(train_only_result.probability, result.probability, atol=1e-9)


def test_prediction_horizon_covers_90_days_from_cutoff(spark):
    repeat_dates = {1: "2023-12-01", 2: "2024-02-28", 3: "2024-02-29"}
    rows = [
        ("A", day, customer, 1, 1, "1.00", None)
        for customer, repeat_date in repeat_dates.items()
        for day in ("2023-11-30", repeat_date)
    ]
    result = predict_repeat_purchases(
        make_table_df(spark, "fact_orders", rows), DECEMBER
    )
    assert to_multiset(result) == to_multiset(
        [(1, 1, True, 0.5), (2, 1, True, 0.5), (3, 1, False, 0.5)]
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, shop):
    result = queries.customer_segments(spark, shop).toPandas()
    points = np.log1p(
        result[["recency_days", "order_count", "revenue"]].to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(30):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    assert set(result.segment) == set(range(5))
    assert (
        within_cluster_sum_of_squares(points, result.segment.to_numpy())
        <= 1.15 * best_inertia
    )


@pytest.mark.parametrize("count", [1, 7])
def test_identical_customers_share_one_segment_and_get_no_recommendations(spark, count):
    rows = [
        ("A", "2023-01-01", customer, 1, 1, "5.00", None) for customer in range(count)
    ]
    facts = make_table_df(spark, "fact_orders", rows)
    assert to_multiset(segment_customers(facts).select("segment")) == {(0,): count}
    assert recommend(facts, DECEMBER).isEmpty()


def get_validated_recommendations(spark, folder: str):
    """Validate the recommendations and return them with each customer's purchase history."""
    purchases = defaultdict(set)
    recommendations = defaultdict(dict)
    history_sql = "SELECT customer_id, product_id FROM fact_orders WHERE order_date < '2023-12-01'"
    for customer, product in connect_duckdb(folder).sql(history_sql).fetchall():
        if None not in (customer, product):
            purchases[customer].add(product)
    result = queries.product_recommendations(spark, folder).collect()
    for customer, rank, product in result:
        assert recommendations[customer].setdefault(rank, product) == product
    products = set().union(*purchases.values())
    assert recommendations.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        expected_count = min(5, len(products - purchased))
        assert sorted(recommendations[customer]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommendations[customer].values()) & (products - purchased))
            == expected_count
        )
    return result, purchases


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, odd_folder):
    get_validated_recommendations(spark, odd_folder)


def test_recommendations_beat_popularity_baseline_without_leakage(spark, shop):
    result, purchases = get_validated_recommendations(spark, shop)
    holdout_sql = "SELECT customer_id, product_id FROM fact_orders WHERE order_date >= '2023-12-01'"
    holdout_purchases = set(connect_duckdb(shop).sql(holdout_sql).fetchall())
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in purchases.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:5]
    }
    hits = {(row.customer_id, row.product_id) for row in result} & holdout_purchases
    assert len(hits) >= 1.2 * len(baseline & holdout_purchases)

    history = read_table(spark, shop, "fact_orders").where(
        F.col("order_date") < DECEMBER
    )
    assert to_multiset(recommend(history.repartition(3), DECEMBER)) == to_multiset(
        result
    )
