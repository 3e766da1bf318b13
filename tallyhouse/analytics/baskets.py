"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize, get_shuffle_partitions, create_local_df
from tallyhouse.schemas import PRODUCT_ATTRIBUTES

# Chunk size for pair generation: the number of products one task pairs with the rest of a basket.
_PRODUCTS_PER_TASK = 256
_MASK_BITS = 63


def compute_product_pair_metrics(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for ordered product pairs in at least ``min_baskets`` baskets.

    Counts are exact, but very large orders covering most of the catalog are not exploded into
    pairs. A qualifying pair must also occur outside the ``min_baskets - 1`` largest baskets, so
    those are encoded in a per-product bitmask and added to the counts from the remaining baskets.
    """
    valid_lines = lines.dropna(subset=["order_id", *PRODUCT_ATTRIBUTES])
    items = materialize(
        valid_lines.select(
            "order_id", F.struct(*PRODUCT_ATTRIBUTES).alias("product")
        ).distinct()
    )
    basket_sizes = materialize(
        items.rows.groupBy("order_id").agg(F.count("*").alias("width"))
    )
    num_masked = min(min_baskets - 1, _MASK_BITS)
    largest_baskets = basket_sizes.rows.orderBy(F.desc("width"), "order_id").take(
        num_masked + 1
    )
    masked_ids = F.lit(
        [basket.order_id for basket in largest_baskets[:num_masked]]
    ).cast("array<string>")
    tagged_items = items.rows.withColumn(
        "wide", F.array_position(masked_ids, F.col("order_id"))
    )

    mask = F.expr("bit_or(if(wide > 0, shiftleft(1L, int(wide) - 1), 0L)) AS mask")
    product_counts = tagged_items.groupBy("product").agg(
        F.count("*").alias("holders"), mask
    )
    frequent_products = product_counts.filter(F.col("holders") >= min_baskets)

    unmasked_items = lookup_join(
        tagged_items.filter("wide = 0"), frequent_products, ["product"], "left_semi"
    )
    needs_repartition = any(
        basket.width > _PRODUCTS_PER_TASK for basket in largest_baskets[num_masked:]
    )
    pairs = _count_pairs(unmasked_items, needs_repartition)
    for side in "ab":
        pairs = pairs.join(
            frequent_products.toDF(side, f"holders_{side}", f"mask_{side}"), side
        )
    symmetric_pairs_expr = (
        "stack(2, a, holders_a, b, holders_b, b, holders_b, a, holders_a)"
    )
    return (
        pairs.withColumn("baskets", F.expr("count + bit_count(mask_a & mask_b)"))
        .filter(F.col("baskets") >= min_baskets)
        .selectExpr(
            "baskets", f"{symmetric_pairs_expr} AS (a, holders_a, b, holders_b)"
        )
        .selectExpr(
            *(
                f"{side}.{column} AS {column}_{side}"
                for side in "ab"
                for column in PRODUCT_ATTRIBUTES
            ),
            "baskets",
            "baskets / holders_a AS confidence",
            f"baskets / holders_a * {basket_sizes.count} / holders_b AS lift",
        )
    )


def _count_pairs(items: DataFrame, repartition: bool) -> DataFrame:
    """Count the baskets containing both ``a`` and ``b``, for a < b.

    Basket size is bounded by the number of frequent products, and pairs are aggregated map-side.
    If ``repartition`` is set, chunks of large baskets are distributed across tasks first.
    """
    baskets = items.groupBy("order_id").agg(
        F.expr("sort_array(collect_list(product)) AS basket")
    )
    suffixes = baskets.selectExpr(
        "basket", f"explode(sequence(1, size(basket), {_PRODUCTS_PER_TASK})) AS start"
    ).selectExpr("slice(basket, start, size(basket)) AS tail")
    if repartition:
        suffixes = suffixes.repartition(get_shuffle_partitions(items))
    return (
        suffixes.selectExpr(
            "tail", f"posexplode(slice(tail, 1, {_PRODUCTS_PER_TASK})) AS (index, a)"
        )
        .selectExpr("a", "explode(slice(tail, index + 2, size(tail))) AS b")
        .groupBy("a", "b")
        .count()
    )


def find_frequent_itemsets(
    facts: DataFrame, min_baskets: int = 5, one_in: int = 500
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support of at least ``1 / one_in``.

    Parallel FP-growth avoids enumerating the subsets of each basket. Basket size is bounded by
    the number of distinct products, regardless of how many lines an order has.
    """
    lines_by_order = facts.dropna(subset=["order_id", "product_id"]).groupBy("order_id")
    baskets = materialize(
        lines_by_order.agg(F.collect_set("product_id").alias("items")).drop("order_id")
    )
    min_count = max(min_baskets, math.ceil(baskets.count / one_in))
    if baskets.count < min_count:
        itemsets = create_local_df(
            facts.sparkSession, [], {"items": "array<bigint>", "freq": "bigint"}
        )
    else:
        # FP-growth uses ceil(minSupport * basket count); subtract 0.5 to keep the threshold exact.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / baskets.count,
            numPartitions=get_shuffle_partitions(facts),
        )
        itemsets = fp_growth.fit(baskets.rows).freqItemsets
    return itemsets.selectExpr(
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "freq AS baskets",
        f"try_divide(freq, {baskets.count}) AS support",
    )
