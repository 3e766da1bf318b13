"""Tests for word splitting, hashing, rebatching and the word cache."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import sample_by_id_hash, rebatch_by_key, rebatch_by_size
from tallyhouse.llm.words import WordCache, Words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab \n\t\x00\x1cé漢", max_size=40), min_size=1, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    words = Words(pa.array(["before", *texts])[1:])
    expected = [words_of(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat = sum(expected, [])
    assert len(set(zip(flat, words.hashes))) == len(set(flat)) == len(set(words.hashes))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(Words(pa.array(words)).hashes)) == len(words)


def test_occurrences_are_counted_within_each_list():
    hashes = np.array([7, 8, 7, 7, 7, 9], np.uint64)
    prior_counts, is_repeated = arrays.count_occurrences(
        hashes, np.array([0, 0, 0, 0, 1, 1])
    )
    assert prior_counts.tolist() == [0, 0, 1, 2, 0, 0]
    assert is_repeated.tolist() == [True, False, True, True, False, False]


def test_integer_compression_round_trips():
    for numbers in ([], [0], [1, 2**32 - 1, 70_000]):
        assert arrays.decompress(arrays.compress(np.array(numbers))).tolist() == numbers


def test_rebatch_by_size_splits_large_batches_and_merges_small_ones():
    texts = ["x" * 936] * 10
    single_batch = [pa.record_batch({"text": texts})]
    per_row_batches = [pa.record_batch({"text": [text]}) for text in texts]
    for batches in (single_batch, per_row_batches):
        assert [len(batch) for batch in rebatch_by_size(batches, "text", 4000)] == [
            4,
            4,
            2,
        ]


def test_rebatch_by_key_groups_across_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_cache_keeps_only_most_frequent_short_words():
    calls = []

    def compute_lengths(words):
        calls.append(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, capacity=1, longest=3)
    words = pa.array(["a", "bb", "bb", "long", "long", "long"])
    assert cache(words).to_pylist() == cache(words).to_pylist() == [1, 2, 2, 4, 4, 4]
    assert calls[-2:] == [["a", "bb", "long"], ["a", "long"]]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        set(
            sample_by_id_hash(
                spark.range(0, 5000, 1, n_partitions).toDF("doc_id"), 50
            ).collect()
        )
        for n_partitions in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]
