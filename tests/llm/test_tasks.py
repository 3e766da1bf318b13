"""Training samples are bounded, deterministic and not skewed by null IDs or duplicates."""

from __future__ import annotations

from tallyhouse.llm.tasks import sample_by_id_hash, select_id_and_text
from tests.llm.corpus import documents
from tests.support import to_multiset


def test_rows_with_null_ids_are_sampled_proportionally(spark):
    texts = [f"text {number}" for number in range(1000)]
    df = select_id_and_text(documents(spark, texts, [*range(500), *[None] * 500]))
    sample = sample_by_id_hash(df, 100).collect()
    assert len(sample) == 100 and 30 < sum(row.doc_id is None for row in sample) < 70
    assert to_multiset(sample_by_id_hash(df.repartition(7), 100)) == to_multiset(sample)


def test_duplicate_rows_are_sampled_once(spark):
    df = select_id_and_text(documents(spark, ["a", "b", None] * 20, [1, 2, None] * 20))
    assert to_multiset(sample_by_id_hash(df, 10)) == to_multiset(
        [(1, "a"), (2, "b"), (None, "")]
    )
