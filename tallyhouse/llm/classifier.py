"""A text quality classifier using a support vector machine with naive Bayes features (NBSVM).

The method follows Wang and Manning, "Baselines and Bigrams" (2012). Each text is represented by
binary n-gram features, scaled by their log-count ratios between the two classes. A linear
hinge-loss model is fitted to these using the dual coordinate descent of Hsieh et al. (2008).

N-grams are extracted from both words and word shapes, such as "uppercase, ending in !". Shape
features generalise to words and languages not seen in training.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import (
    sample_by_id_hash,
    select_id_and_text,
    store,
    sanitise_text,
    with_computed_columns,
)
from tallyhouse.llm.words import Words

# N-grams are hashed to this many bits, giving the model a fixed size.
FEATURE_BITS = 20
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)

_NUM_FEATURES = 1 << FEATURE_BITS
# Reserve a small feature range for shapes to avoid hash collisions with the many rare words.
_NUM_SHAPE_FEATURES = 1 << 16
_NUM_FOLDS = 3

_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The training sample is capped at ``max_examples`` labelled rows and ``max_indicators`` n-grams
    in total. N-grams that occur in fewer than ``min_examples`` sampled rows are ignored.
    """

    max_examples: int = 8_000
    max_indicators: int = 8_000_000
    min_examples: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    max_passes: int = 50


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: log-count ratios, SVM weights and sigmoid calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's signed margin, given the output of :func:`extract_binary_features`."""
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(arrays.segment_sums(scaled * scaled, offsets))
        dot_products = arrays.segment_sums(scaled * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _sigmoid(
            self.slope * self.margins(*extract_binary_features(texts)) + self.intercept
        )


def fit_classifier(
    docs_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the 0/1 ``label_col`` of ``labels``, joined to texts on ``doc_id``.

    Null ids and null or non-binary labels are dropped. Conflicting labels for an id resolve to 0.
    If either class has no examples, the model predicts the smoothed positive rate for every text.
    """
    valid_df = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled_df = sample_by_id_hash(valid_df, training.max_examples)
    sampled_df = sampled_df.groupBy("doc_id").agg(F.min("label").alias("label"))

    def compute_features(texts: pa.Array) -> dict:
        return {"features": arrays.to_binary(*extract_binary_features(texts))}

    labelled_df = select_id_and_text(docs_df).join(F.broadcast(sampled_df), "doc_id")
    features_df = with_computed_columns(
        labelled_df, F.col("text"), compute_features, {"features": "binary"}
    )
    examples = store(
        features_df.groupBy("doc_id", "label").agg(F.min("features").alias("features"))
    )

    sizes = examples.rows.select(
        F.xxhash64("doc_id"), F.octet_length("features") / 4
    ).collect()
    id_hashes, sizes = zip(*sorted(sizes)) if sizes else ((), ())
    sample_size = np.searchsorted(
        np.cumsum(sizes), training.max_indicators, side="right"
    )
    in_sample = (
        F.xxhash64("doc_id") <= id_hashes[sample_size - 1]
        if sample_size
        else F.lit(False)
    )
    sample = sorted(examples.rows.filter(in_sample).toLocalIterator())
    features = [np.frombuffer(row.features, np.int32) for row in sample]
    return fit_examples(
        features, np.array([row.label for row in sample], bool), training
    )


def classify(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores depend only on the text, so identical texts score the same. Null or empty texts have no
    n-grams and are scored from the model's bias alone.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict:
        scores = broadcast_model.value.scores(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed_columns(
        docs_df, sanitise_text(), predict, {"score": "double", "predicted": "int"}
    )


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as flat values and offsets."""
    words = Words(texts)
    feature_groups = [
        (_compute_word_shapes(words), SHAPE_NGRAM_SIZES, 0, _NUM_SHAPE_FEATURES),
        (
            words.hashes,
            WORD_NGRAM_SIZES,
            _NUM_SHAPE_FEATURES,
            _NUM_FEATURES - _NUM_SHAPE_FEATURES,
        ),
    ]
    keys = []
    for tokens, sizes, base_index, num_buckets in feature_groups:
        for size in sizes:
            starts, hashes = words.windows(size, tokens)
            features = base_index + (
                (hashes >> 32) * np.uint64(num_buckets) >> 32
            ).view(np.int64)
            keys.append(words.texts[starts] << FEATURE_BITS | features)
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first, middle and last byte classes with a consecutive-repeat flag."""
    first, last = words.starts, words.ends - 1
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(words.texts, prepend=-1) == 0
    )
    shapes = is_repeat.astype(np.uint64)
    for positions in (first, (first + last) >> 1, last):
        shapes = shapes << 8 | _BYTE_SHAPES[words.data[positions]]
    return arrays.mix64(shapes)


def fit_examples(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the features of labelled texts, and calibrate it by cross-validation."""
    if labels.all() or not labels.any():
        odds = (labels.sum() + 1) / ((~labels).sum() + 1)
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, 0.0, intercept=float(np.log(odds)))

    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        model = _fit_nbsvm(
            [examples[row] for row in train_rows], labels[train_rows], training
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = model.margins(
                examples[row], np.array([0, len(examples[row])])
            )[0]
    slope, intercept = _fit_sigmoid(margins, labels)
    return replace(
        _fit_nbsvm(examples, labels, training), slope=slope, intercept=intercept
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed probability in class 1 versus class 0."""
    counts = np.zeros((2, _NUM_FEATURES))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    is_frequent = counts.sum(axis=0) >= training.min_examples
    probs = counts[:, is_frequent] + training.smoothing
    probs /= probs.sum(axis=1, keepdims=True)
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(probs[1] / probs[0])
    return ratios


def _fit_nbsvm(
    examples: Sequence[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    ratios = log_count_ratios(examples, labels, training)
    rows = []
    for features in examples:
        features = features[ratios[features] != 0]
        rows.append(
            (features, ratios[features] / (np.linalg.norm(ratios[features]) or 1))
        )
    weights, bias, _ = dual_coordinate_descent(
        rows, np.where(labels, 1.0, -1.0), training
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge losses)`` over sparse rows.

    Returns the weights, bias and dual variables. Each step solves for one dual variable exactly.
    Iteration stops early once no projected gradient exceeds the tolerance.
    """
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(training.max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)):
            features, values = rows[row]
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            dual = min(
                max(duals[row] - gradient / hessian_diag[row], 0.0), training.cost
            )
            if dual != duals[row]:
                step, duals[row] = (dual - duals[row]) * signs[row], dual
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= training.tolerance:
            break
    return weights, float(bias), duals


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, regularised towards a default increasing sigmoid for small samples."""
    num_pos, num_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([3.0, 0.0])
    # Use an upper bound on the Hessian so that no step overshoots.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(1000):
        gradient = inputs.T @ (_sigmoid(inputs @ params) - targets) + params - prior
        params = params - inv_hessian_bound @ gradient
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -700, 700)))
