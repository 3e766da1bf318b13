"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import build_rfm_profiles
from tallyhouse.runtime import run_concurrently

_RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    facts_df: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on log-scaled, standardized RFM features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    Segments are numbered by ascending revenue so that their meaning is stable across runs.
    """
    profiles = build_rfm_profiles(facts_df)
    if not profiles.count:
        return profiles.rows.withColumn("segment", F.lit(0))
    feature_stats = profiles.rows.selectExpr(
        *(
            f"struct(avg(log1p({feature})), stddev_pop(log1p({feature})))"
            for feature in _RFM_FEATURES
        )
    ).collect()[0]
    scaled_features = [
        (F.log1p(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
    ]
    features_df = profiles.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    fit_tasks = (
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.02, solver="row").fit,
            features_df,
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(facts_df.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_revenues = [
        centroid[_RFM_FEATURES.index("revenue")]
        for centroid in best_model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast("int")
        - 1
    )
    return best_model.transform(features_df).select(
        *profiles.rows.columns, segment.alias("segment")
    )
