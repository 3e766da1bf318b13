"""Product pairs and frequent itemsets match brute-force counts."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from tallyhouse.analytics.baskets import (
    find_frequent_itemsets,
    compute_product_pair_metrics,
)
from tests.support import make_df


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_pair_counts_do_not_truncate_large_baskets(spark, min_baskets):
    rng = Random(9)
    baskets = [rng.sample(range(8), rng.randint(1, 4)) for _ in range(40)]
    baskets += [rng.sample(range(300), size) for size in (300, 280, 270)]
    rows = [
        (str(n), "Toys", str(product))
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    lines_df = make_df(
        spark, rows * 2, order_id="string", category="string", sub_category="string"
    )

    actual = compute_product_pair_metrics(lines_df, min_baskets).toArrow().to_pylist()
    counts = Counter(
        pair for basket in baskets for pair in permutations(map(str, basket), 2)
    )
    assert {
        (row["sub_category_a"], row["sub_category_b"]): row["baskets"] for row in actual
    } == {pair: count for pair, count in counts.items() if count >= min_baskets}


def test_itemsets_require_min_count_and_min_support(spark):
    rng = Random(10)
    baskets = [sorted(rng.sample(range(7, 13), rng.randint(1, 6))) for _ in range(101)]
    rows = [(str(n), product) for n, basket in enumerate(baskets) for product in basket]
    facts_df = make_df(spark, rows, order_id="string", product_id="bigint")

    counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(facts_df, one_in=4).select(
        "product_ids", "baskets"
    )
    assert dict(itemsets_df.collect()) == {
        itemset: count for itemset, count in counts.items() if count >= 26
    }
