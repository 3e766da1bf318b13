"""Test that the classifier converges and generalises to unseen texts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm import classifier, queries
from tallyhouse.llm.classifier import TrainingConfig, classify, fit_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, get_sample_folder

QUALITY_LABELS = [int(i % 4 > 0) for i in range(120)]
TEXTS = [
    (prose if label else junk)(seed, 20 + 3 * seed)
    for seed, label in enumerate(QUALITY_LABELS)
]


def labels(spark, rows):
    return make_df(spark, list(rows), doc_id="bigint", quality="int")


def test_log_count_ratios_use_smoothed_per_class_frequencies():
    examples = [np.array(features) for features in ([0, 1], [0], [1, 2], [1])]
    is_positive = np.array([True, True, False, False])
    ratios = classifier.log_count_ratios(
        examples, is_positive, TrainingConfig(min_examples=2)
    )
    assert ratios[:3] == pytest.approx(
        [math.log(3 / 5 * 4), math.log(2 / 5 * 4 / 3), 0]
    )


def test_coordinate_descent_closes_duality_gap():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 5))
    signs = np.sign(points[:, 0] + rng.normal(size=60) + 0.5)
    config = TrainingConfig(cost=0.5, tolerance=1e-6, max_passes=3000)
    rows = [(np.arange(5), point) for point in points]
    weights, bias, duals = classifier.dual_coordinate_descent(rows, signs, config)
    l2_penalty = (weights @ weights + bias**2) / 2
    hinge_losses = np.maximum(0, 1 - signs * (points @ weights[:5] + bias))
    assert 0 <= duals.min() and duals.max() <= 0.5
    assert l2_penalty + 0.5 * hinge_losses.sum() == pytest.approx(
        duals.sum() - l2_penalty, rel=1e-4
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    label_rows = [
        *enumerate(QUALITY_LABELS),
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    model = fit_classifier(documents(spark, TEXTS), labels(spark, label_rows))
    unseen = [
        generate(seed, 80) for generate in (prose, junk) for seed in range(500, 506)
    ]
    scored = collect_sorted_by_id(
        classify(documents(spark, [*unseen, *EDGE_CASE_TEXTS]), model)
    )
    assert [row.predicted for row in scored[:12]] == [1] * 6 + [0] * 6
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert scored[12].score == scored[13].score and scored[-1].predicted == 1


@pytest.mark.parametrize(
    "rows, share", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0), (1, 1)], 1 / 3)]
)
def test_falls_back_to_class_prior_with_fewer_than_two_classes(spark, rows, share):
    docs = documents(spark, ["a", "a", None], [1, 1, 2])
    scored = classify(docs, fit_classifier(docs, labels(spark, rows))).collect()
    assert [row.score for row in scored] == pytest.approx([share] * 3)


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_examples=9), TrainingConfig(max_indicators=2000)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, training):
    monkeypatch.setattr(classifier, "fit_examples", lambda examples, *_: examples)
    labels_df = labels(spark, enumerate(QUALITY_LABELS))
    sample = fit_classifier(documents(spark, TEXTS), labels_df, training=training)
    assert 0 < len(sample) <= training.max_examples
    assert sum(map(len, sample)) <= training.max_indicators


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("true"), TEXTS, QUALITY_LABELS)
    scored = collect_sorted_by_id(queries.quality_scores(spark, folder))
    flipped = [label ^ row.held_out for label, row in zip(QUALITY_LABELS, scored)]
    folder = write_corpus(tmp_path_factory.mktemp("flipped"), TEXTS, flipped)
    assert (
        flipped != QUALITY_LABELS
        and collect_sorted_by_id(queries.quality_scores(spark, folder)) == scored
    )


def test_per_class_recall_on_held_out_sample_data(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    scored = (
        queries.quality_scores(spark, get_sample_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored
                    if true_labels.get(r.doc_id) == label
                ]
            )
            > 0.9
        )
