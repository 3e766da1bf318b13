"""Test that near-duplicate clusters match all-pairs alignment regardless of bucket tiling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.alignment import within_edit_distance
from tallyhouse.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.order_minhash import Shingles, SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    edited,
    prose,
    read_sample_rows,
    words_of,
)
from tests.support import to_multiset, get_sample_folder


def edit_distance(left, right):
    row = offsets = np.arange(len(right) + 1)
    for i, symbol in enumerate(left, 1):
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != symbol)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return row[-1]


def shingles_of(text):
    words = words_of((text or "").lower())
    return np.array(
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
    )


def brute_force_classes(texts):
    sequences = list(map(shingles_of, texts))
    counts = [Counter(seq.tolist()) for seq in sequences]
    cluster_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        min_len, max_len = sorted([len(sequences[i]), len(sequences[j])])
        if 5 * min_len < 4 * max_len or 2 * (counts[i] & counts[j]).total() < max_len:
            continue
        if 5 * edit_distance(sequences[i], sequences[j]) <= max_len:
            min_id, max_id = sorted(cluster_ids[[i, j]])
            cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids.tolist()


def test_banded_alignment_is_exact_at_edit_distance_threshold():
    rng = np.random.default_rng(0)
    for _ in range(400):
        left = rng.integers(0, rng.integers(1, 6), rng.integers(0, 120))
        right = np.append(
            rng.integers(0, 4, rng.integers(0, 40)), left[rng.random(len(left)) < 0.8]
        )
        distance = int(edit_distance(left, right))
        assert within_edit_distance(left, right, distance)
        assert not within_edit_distance(right, left, distance - 1)


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    parts = [prose(seed, 200) for seed in range(6)]
    texts = [" ".join(parts), " ".join(reversed(parts)), " ".join(parts * 3)]
    texts.append(edited(texts[0], 1, 5))
    config = SimilarityConfig(bands=300)
    sketches = Shingles(pa.array(texts), config).sketches()
    _, reordered_sim, repeated_sim, edited_sim = (sketches == sketches[0]).mean(axis=1)
    assert max(reordered_sim, repeated_sim) < 0.15 and edited_sim > 0.75
    assert (Shingles(pa.array(texts[3:]), config).sketches() == sketches[3]).all()


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(part_texts=5, part_shingles=5000)]
)
def test_clusters_match_brute_force(spark, as_if_large, tiling):
    rng, prefix = random.Random(3), prose(1, 120)
    variants = [edited(prose(2, 150), seed, rng.randint(0, 9)) for seed in range(70)]
    prefixed = [
        f"{prefix} {prose(seed, rng.randint(10, 90))}" for seed in range(100, 160)
    ]
    windows = [
        " ".join(prose(3, 400).split()[start : start + 200])
        for start in range(0, 200, 12)
    ]
    swapped = [f"{prose(4, 80)} {prose(5, 80)}", f"{prose(5, 80)} {prose(4, 80)}"]
    texts = [
        *variants,
        *prefixed,
        *windows,
        *swapped,
        *[prose(6, 60)] * 40,
        prose(6, 60).upper(),
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], "echo " * 280]
    rng.shuffle(texts)
    actual = collect_sorted_by_id(
        cluster_near_duplicates(documents(spark, texts), tiling=tiling)
    )
    assert [row.class_id for row in actual] == brute_force_classes(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words_a = prose(1, 104).split()
    words_b = prose(2, 104).split()
    long_text = prose(3, 60_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += [
        long_text,
        edited(long_text, 1, 300),
        f"{long_text[: len(long_text) // 2]} {prose(4, 30_000)}",
    ]
    actual = collect_sorted_by_id(cluster_near_duplicates(documents(spark, texts)))
    assert [row.class_id for row in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = prose(1, 200)
    docs = documents(
        spark, [text, text, edited(text, 1, 2), text, "other"], [3, 3, 8, None, 9]
    )
    assert to_multiset(cluster_near_duplicates(docs)) == to_multiset(
        [(3, 3), (3, 3), (8, 3), (None, None), (9, 9)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(3, text), (None, text), (9, "other")]
    )


def test_distinct_texts_with_same_id_are_not_merged_or_dropped(spark, as_if_large):
    text_a, text_b, text_c, text_d = (prose(seed, 200) for seed in range(4))
    rows = [
        (1, text_a),
        (5, edited(text_a, 1, 2)),
        (5, text_b),
        (6, edited(text_b, 1, 2)),
    ]
    rows += [(7, text_c), (7, text_d), (9, text_d)]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids)
    assert to_multiset(cluster_near_duplicates(docs)) == to_multiset(
        zip(ids, [1, 1, 5, 5, 7, 7, 7])
    )
    deduped_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset(
        [(1, text_a), (5, text_b), (7, text_c), (7, text_d)]
    )


def test_exact_duplicate_rows_are_aligned_once(spark, monkeypatch):
    original_map_batches = near_duplicates.map_batches
    tile_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "map_batches",
        lambda df, *args: tile_dfs.append(df) or original_map_batches(df, *args),
    )
    text = prose(1, 200)
    docs = documents(spark, [*[text] * 500, edited(text, 1, 2)], [*[3] * 500, 8])
    assert to_multiset(cluster_near_duplicates(docs)) == to_multiset(
        [*[(3, 3)] * 500, (8, 3)]
    )
    assert [df.count() for df in tile_dfs] == [2]


def test_remaining_columns_break_ties_on_id_and_text(spark):
    rows = [(1, "the same text", {"source": source}) for source in "cadb"]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, tags map<string, string>"
    )
    assert drop_near_duplicates(docs).collect() == [rows[1]]


def test_clusters_match_brute_force_on_sample_data(spark):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    expected = [
        rows[i]["doc_id"] for i in brute_force_classes([row["text"] for row in rows])
    ]
    actual = collect_sorted_by_id(
        queries.duplicate_classes(spark, get_sample_folder("sf0.001"))
    )
    assert [row.class_id for row in actual] == expected and len(set(expected)) < len(
        rows
    )
