"""Test that CRF inference is exact and that quality rules keep prose and reject low-quality text."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.chain_crf import LinearChainCrf
from tallyhouse.llm.quality_rules import (
    apply_quality_rules,
    extract_content,
    fit_line_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    read_sample_rows,
    words_of,
)
from tests.support import get_sample_folder

OFFSETS = np.array([0, 1, 7, 10])


def random_field(seed):
    rng = np.random.default_rng(seed)
    return LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(10, 3)
    )


def enumerate_labellings(model, features):
    """Yield every label sequence for one chain, with its feature counts and score."""
    for labels in product((0, 1), repeat=len(features)):
        transition_counts = np.bincount(
            [2 * a + b for a, b in zip(labels, labels[1:])], minlength=4
        )
        counts = np.append(np.array(labels) @ features, transition_counts)
        yield labels, counts, counts @ np.append(model.weights, model.transitions)


def test_viterbi_finds_highest_scoring_label_sequence():
    for model, features in map(random_field, range(40)):
        chains = np.split(features, OFFSETS[1:-1])
        best_paths = [
            max(enumerate_labellings(model, chain), key=lambda path: path[2])[0]
            for chain in chains
        ]
        assert tuple(model.decode(features, OFFSETS)) == sum(best_paths, ())


def test_constrained_forward_backward_matches_brute_force():
    allowed = np.ones((10, 2), bool)
    allowed[2, 0] = allowed[9, 1] = False
    for model, features in map(random_field, range(10)):
        expected = 0
        for start, end in zip(OFFSETS, OFFSETS[1:]):
            paths = enumerate_labellings(model, features[start:end])
            _, counts, scores = zip(
                *(p for p in paths if allowed[range(start, end), p[0]].all())
            )
            expected += np.average(counts, axis=0, weights=np.exp(scores))
        assert model.expected_counts(features, allowed, OFFSETS) == pytest.approx(
            expected
        )


def test_base_rules_at_threshold_boundaries(spark):
    fillers = [first + second for first in "klmn" for second in "opqrstuvwz"]
    texts = [
        None,
        "é漢 #a*\n \né漢 #a*\né漢 #a* \n \n",
        " ".join(fillers[:9]),
        " ".join(fillers[:10]),
        " ".join(["a b c d e", *fillers, "a b c d\ne"]),
        " ".join(["a b c d e", *fillers[1:], "a b c d e"]),
        "x x x x x x y",
    ]
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    actual = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [tuple(row[name] for name in columns) for row in actual] == [
        (0, 0, 0, 0, 0, True, False),
        (6, 15, 6, 1, 0, True, False),
        (9, 18, 0, 0, 0, True, False),
        (10, 20, 0, 0, 0, False, True),
        (50, 90, 0, 0, 10, False, True),
        (49, 88, 0, 0, 10, True, False),
        (7, 7, 0, 0, 6, True, False),
    ]


def test_ambiguous_line_is_classified_by_adjacent_lines(spark):
    first, second = (prose(seed, 30).replace("\n", " ") for seed in (1, 2))
    article = f"{first}\nGarden tools\n{second}"
    page = f"Home | Login | Cart\nKitchen tools\nPrivacy | Terms | Contact\n{article}\n© 2020"
    extracted = collect_sorted_by_id(extract_content(documents(spark, [page, None])))
    assert [row.content for row in extracted] == [article, ""]


def test_keeps_documents_based_on_content_ratio(spark):
    texts = [f"{prose(1, 300)}\n{junk(3, 100)}", f"{prose(1, 100)}\n{junk(3, 300)}"]
    texts += [
        generate(seed, 200) for generate in (prose, junk) for seed in range(10, 16)
    ]
    docs = documents(spark, texts)
    actual = collect_sorted_by_id(apply_quality_rules(docs, fit_line_model(docs)))
    assert [row.kept for row in actual] == [True, False] + [True] * 6 + [False] * 6
    assert not any(row.base_failed for row in actual)


def test_explicit_labels_override_prior(spark):
    numeric_texts = [
        " ".join(str(seed * 977 + i) for i in range(12)) for seed in range(60)
    ]
    docs = documents(spark, numeric_texts).withColumn(
        "wanted", F.array(F.lit(1), F.lit(None))
    )
    assert apply_quality_rules(docs).filter("kept").isEmpty()
    assert (
        apply_quality_rules(docs, fit_line_model(docs, "wanted"))
        .filter("NOT kept")
        .isEmpty()
    )


def test_per_class_recall_against_unseen_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    actual_df = queries.quality_verdicts(spark, get_sample_folder("sf0.01")).filter(
        "NOT base_failed"
    )
    rows = actual_df.collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.97
        )


def test_quality_metrics_match_reference_counts(spark):
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in read_sample_rows("documents"))]
    for row in apply_quality_rules(documents(spark, texts)).collect():
        words = words_of(row.text)
        lines = list(filter(words_of, (row.text or "").split("\n")))
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in row.text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(
            {i + offset for i in repeat_starts for offset in range(5)}
        )
