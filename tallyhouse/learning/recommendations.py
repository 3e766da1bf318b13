"""Product recommendations based on the purchases of similar customers."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import WriteResult, materialize, get_shuffle_partitions

# Products are hashed into this many dimensions, so the model's size is fixed.
_NUM_FEATURES = 4096
_CUSTOMERS_PER_TASK = 10_000
_REFINEMENT_ITERATIONS = 2


def recommend(
    facts_df: DataFrame, cutoff: date, top_k: int = 5, num_clusters: int = 24
) -> DataFrame:
    """Recommend ``top_k`` products that each customer had not purchased before ``cutoff``.

    Customers are clustered by purchase history, and every product is ranked once per cluster.
    For a customer with n purchased products, the best new ones fall within the first
    n + ``top_k`` ranks, so all products are considered without scoring every customer-product pair.
    """
    history_df = facts_df.dropna(subset=["customer_id", "product_id"]).filter(
        F.col("order_date") < cutoff
    )
    # Each collected set is bounded by the number of products, regardless of the fact row count.
    customer_products = materialize(
        history_df.groupBy("customer_id").agg(
            F.expr("sort_array(collect_set(product_id)) AS owned")
        )
    )
    if customer_products.count:
        clustered_df = materialize(
            _assign_customer_clusters(customer_products, num_clusters)
        ).rows
    else:
        clustered_df = customer_products.rows.withColumn("taste", F.lit(0))
    purchases_df = clustered_df.selectExpr(
        "customer_id", "taste", "explode(owned) AS product_id"
    )
    ranking_df = materialize(_rank_products(purchases_df, num_clusters)).rows

    unpurchased_ranks = (
        f"slice(array_except(sequence(1, size(taken) + {top_k}), taken), 1, {top_k})"
    )
    recommended_ranks_df = (
        lookup_join(purchases_df, ranking_df, ["taste", "product_id"], "inner")
        .groupBy("customer_id", "taste")
        .agg(F.collect_list("rank").alias("taken"))
        .selectExpr(
            "customer_id", "taste", f"posexplode({unpurchased_ranks}) AS (index, rank)"
        )
    )
    return lookup_join(
        recommended_ranks_df, ranking_df, ["taste", "rank"], "inner"
    ).selectExpr("customer_id", "index + 1 AS position", "product_id")


def _assign_customer_clusters(
    customer_products: WriteResult, num_clusters: int
) -> DataFrame:
    """Cluster customers with k-means, then refine the assignments with Naive Bayes.

    K-means tends to group customers who have only a best-selling product in common.
    Naive Bayes weights each product by how well it discriminates between clusters.
    """
    hashing_tf = HashingTF(
        inputCol="owned", outputCol="features", numFeatures=_NUM_FEATURES
    )
    # Fix the partitioning and row order so the seeded initialization gives reproducible results.
    num_partitions = min(
        math.ceil(customer_products.count / _CUSTOMERS_PER_TASK),
        get_shuffle_partitions(customer_products.rows),
    )
    partitioned_df = customer_products.rows.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        initMode="random",
        solver="row",
        maxIter=8,
        seed=0,
    )
    model = kmeans.fit(hashing_tf.transform(partitioned_df))

    features_df = hashing_tf.transform(customer_products.rows)
    for _ in range(_REFINEMENT_ITERATIONS):
        labeled_df = model.transform(features_df).selectExpr(
            "features", "prediction AS label"
        )
        model = NaiveBayes(smoothing=0.05).fit(labeled_df)
    return model.transform(features_df).selectExpr(
        *customer_products.rows.columns, "int(prediction) AS taste"
    )


def _rank_products(purchases_df: DataFrame, num_clusters: int) -> DataFrame:
    """Rank all products by buyer count within each cluster, then by overall buyer count."""
    cluster_counts_sql = ", ".join(
        f"count_if(taste = {cluster})" for cluster in range(num_clusters)
    )
    buyer_counts_df = (
        purchases_df.groupBy("product_id")
        .agg(
            F.expr(f"array({cluster_counts_sql}) AS per_taste"),
            F.expr("count(*) AS everybody"),
        )
        .selectExpr(
            "product_id", "everybody", "posexplode(per_taste) AS (taste, buyers)"
        )
    )
    window = Window.partitionBy("taste").orderBy(
        F.desc("buyers"), F.desc("everybody"), "product_id"
    )
    return buyer_counts_df.select(
        "taste", "product_id", F.row_number().over(window).alias("rank")
    )
