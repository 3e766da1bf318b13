"""Generic operators match their plain equivalents and distribute hot keys across tasks."""

from __future__ import annotations

from itertools import combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import repeat_rows
from tallyhouse.operators.joins import (
    anti_join,
    join_on,
    semi_join,
    lookup_join,
    skew_join,
    prune_by_keys,
    bloom_prefilter,
)
from tallyhouse.operators.ordered import (
    SLICE_COLUMN,
    compute_lower_medians,
    add_row_numbers,
    apply_sliced_window,
    slice_skewed_groups,
    compute_cumulative_weights,
)
from tallyhouse.operators.similarity import find_single_edit_links
from tallyhouse.operators.skew import compute_salt_factors
from tests.support import to_multiset, make_df


def make_skewed_df(spark, num_rows: int, hot_key: str = "7") -> DataFrame:
    """Build a DataFrame in which a third of the rows share one ``key``."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_components(edges) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def test_uniform_keys_are_not_salted(spark):
    assert compute_salt_factors(spark.range(200_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how, nulls_match):
    skewed_df = make_skewed_df(spark, 300).union(make_skewed_df(spark, 300, "NULL"))
    lookup_df = spark.range(1, 300, 2).selectExpr(
        "nullif(id, 1) AS key", "-id AS value"
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert to_multiset(salted_df) == to_multiset(
        join_on(skewed_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    )


@pytest.mark.parametrize("other_hot_key", ["7", "8", "NULL"])
def test_skew_join_matches_plain_join_when_both_sides_are_salted(
    spark, as_if_large, other_hot_key
):
    left = make_skewed_df(spark, 150)
    right = make_skewed_df(spark, 120, other_hot_key).toDF("key", "other")
    salted_df = skew_join(left, right, ["key"], nulls_match=True)
    assert to_multiset(salted_df) == to_multiset(
        join_on(left, right, ["key"], nulls_match=True)
    )


def test_salted_joins_spread_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_df(spark, 90_000)
    lookup_df = spark.range(90_000).toDF("key")
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_share(lookup_join(skewed_df, lookup_df, ["key"])) < 0.07
    assert largest_partition_share(skew_join(lookup_df, skewed_df, ["key"])) < 0.07


def test_skew_join_salts_rare_key_that_dominates_output(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    left = spark.range(50_000).selectExpr("if(id < 500, NULL, id) AS key", "id")
    right = spark.range(50_000).selectExpr(
        "if(id < 700, NULL, id) AS key", "id AS other"
    )
    assert (
        largest_partition_share(join_on(left, right, ["key"], nulls_match=True)) > 0.8
    )
    salted_df = skew_join(left, right, ["key"], nulls_match=True)
    assert salted_df.count() == salted_df.distinct().count() == 500 * 700 + 49_300
    assert largest_partition_share(salted_df) < 0.1


def test_small_batch_prunes_large_table_before_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    batch_df = make_df(spark, [(1,), (1,), (3,), (None,)], key="bigint")
    large_df = make_skewed_df(spark, 3000, "NULL")
    assert to_multiset(prune_by_keys(large_df, batch_df, ["key"]).select("key")) == {
        (1,): 1,
        (None,): 1000,
    }
    assert prune_by_keys(large_df, large_df, ["key"]) is large_df
    assert to_multiset(anti_join(batch_df, large_df, ["key"])) == to_multiset(
        [(3,), (None,)]
    )


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    values = Random(3).sample(range(-(10**15), 10**15), 500)
    df = make_df(spark, [(value,) for value in values], value="bigint")
    numbered_df = add_row_numbers(df, ["value"], "number")
    assert dict(numbered_df.collect()) == {
        v: n for n, v in enumerate(sorted(values), start=1)
    }


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_sliced_window_matches_plain_window(spark, as_if_large, hot):
    df = make_skewed_df(spark, 900, hot).selectExpr(
        "key div 5 AS key", "id", "nullif(id % 4, 0) AS value"
    )
    sliced_df = slice_skewed_groups(df, ["key"], ["id"])
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 150
    )

    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    actual_df = apply_sliced_window(
        sliced_df,
        ["key"],
        ["id"],
        running={"a": value},
        previous={"b": value},
        following={"c": value},
    )
    expected_df = df.select(
        "*", *(window_fn(value).over(window) for window_fn in (F.sum, F.lag, F.lead))
    )
    assert to_multiset(actual_df.drop(SLICE_COLUMN)) == to_multiset(expected_df)


@pytest.mark.parametrize("descending", [False, True])
def test_cumulative_weights_count_preceding_values(spark, descending):
    rng = Random(4)
    values = [rng.randint(-(10**digits), 10**digits) for digits in [0, 1, 3, 18] * 60]
    df = make_df(spark, [(value,) for value in values], value="bigint")
    sorted_values = sorted(values, reverse=descending)
    expected = {
        (value, values.count(value), sorted_values.index(value)) for value in values
    }
    assert to_multiset(
        compute_cumulative_weights(df, "value", F.count("*"), descending=descending)
    ) == to_multiset(expected)


def test_lower_medians(spark):
    rng = Random(5)
    groups = {
        key: [rng.randint(-9, 99) for _ in range(key or 8)]
        for key in (None, 1, 2, 3, 50)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    medians_df = compute_lower_medians(
        make_df(spark, pairs, key="int", value="int"), "value", ["key"]
    )
    assert dict(medians_df.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


def test_rows_are_repeated_in_chunks(spark):
    counts = [1, 2, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(
        make_df(spark, [(n,) for n in counts], n="bigint"), F.col("n")
    )
    assert dict(repeated_df.groupBy("n").count().collect()) == {n: n for n in counts}


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(6)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(300, 400)), (900, 900)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    components_df = connected_components(make_df(spark, edges, a="bigint", b="bigint"))
    assert to_multiset(components_df) == to_multiset(
        reference_components(edges).items()
    )


def test_single_edits_are_detected_at_any_position(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return (
            b[prefix_len + 1 :] in (a[prefix_len:], a[prefix_len + 1 :])
            or a[prefix_len + 1 :] == b[prefix_len:]
        )

    rng = Random(7)
    alphabet = "ab🌿é"
    texts = set()
    for group, length in enumerate([1, 2, 3, 63, 64, 65, 127, 128, 129] * 12):
        text = "".join(rng.choices(alphabet, k=length))
        texts.add((group, text))
        for _ in range(rng.choice([1, 1, 2])):
            position = min(rng.choice([0, 62, 63, 64, 65, 127, 128, 999]), len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        texts.add((group, text or "a"))
    rows = [(node, *entry) for node, entry in enumerate(sorted(texts))]
    expected = {
        (b[0], a[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    }
    names_df = make_df(spark, rows, id="bigint", place="int", name="string")
    assert (
        set(to_multiset(find_single_edit_links(names_df, "id", "name", ["place"])))
        == expected
    )


def test_bloom_filter_prunes_rows_when_keys_exceed_broadcast_threshold(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4000")
    df = spark.range(50_000).selectExpr("nullif(string(id), '0') AS key")
    keys_df = df.filter("key IS NULL OR endswith(key, '00')")
    candidates = to_multiset(bloom_prefilter(df, keys_df, ["key"]))
    assert to_multiset(keys_df) <= candidates and candidates.total() < 1500
    assert to_multiset(
        semi_join(df, keys_df, ["key"], nulls_match=True)
    ) == to_multiset(keys_df)


def test_semi_join_with_right_side_pruning_matches_plain_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "4000")
    left = make_skewed_df(spark, 3000, "NULL")
    right = make_skewed_df(spark, 50_000, "NULL").filter("id > 100")
    for nulls_match in (False, True):
        actual_df = semi_join(
            left, right, ["key"], nulls_match=nulls_match, most_match=True
        )
        expected_df = join_on(
            left, right.select("key"), ["key"], "left_semi", nulls_match=nulls_match
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)
