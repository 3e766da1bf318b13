"""Document quality filtering and boilerplate removal.

Two heuristic rules reject texts that are too short or too repetitive. A linear-chain conditional
random field (CRF) then labels each line as content or boilerplate in context, so that a heading
between paragraphs counts as content and a sentence inside a menu does not. A document passes if a
large enough share of its characters is in content lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.chain_crf import UNLABELLED, LinearChainCrf
from tallyhouse.llm.tasks import (
    Batches,
    sample_by_id_hash,
    select_id_and_text,
    map_batches,
    rebatch_by_size,
    sanitise_text,
    with_computed_columns,
)
from tallyhouse.llm.words import Words

SYMBOLS = "#*$%&|<>"

# Words that are typical of banners, menus and footers.
BOILERPLATE_WORDS = """
    © advertisement cart checkout click contact cookie cookies copyright facebook faq home instagram
    javascript login logout menu newsletter policy privacy register reserved search share sign
    sitemap subscribe terms twitter unsubscribe
""".split()

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": -0.5,
    "length": 3.0,
    "ends_sentence": 2.0,
    "marked_words": -10.0,
    "capitals": -4.0,
    "digits": -4.0,
    "stutter": -8.0,
    "site_words": -12.0,
    "seen_before": -2.0,
}
PRIOR_MODEL = LinearChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0, -1.0], [-1.0, 0]])
)

_TRAINING_CHAIN_LINES = 16
_COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_content_lines".split()
_RESULT_COLUMNS = {
    "content_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    model: LinearChainCrf = PRIOR_MODEL,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag, ``kept``, to each row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an
    earlier line), ``n_repeat_words`` (words in a repeated n-gram), ``n_content_lines``,
    ``content_share`` (of ``word_chars``) and ``base_failed`` (too short or too repetitive).

    Null or empty text gets zero counts and is rejected. Thresholds are inclusive. Rows are
    evaluated independently, including duplicates.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        lines = Lines(texts)
        is_content = model.decode(lines.features, lines.offsets)
        n_words = np.diff(lines.words.offsets)
        word_chars = lines.per_text(lines.characters)
        n_repeat_words = _count_repeated_words(lines.words, thresholds.window)
        is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        content_share = lines.per_text(lines.characters * is_content) / np.maximum(
            word_chars, 1
        )
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": lines.per_text(lines.count(_IS_SYMBOL)),
            "n_dup_lines": lines.per_text(lines.seen_before),
            "n_repeat_words": n_repeat_words,
            "n_lines": np.diff(lines.offsets),
            "n_content_lines": lines.per_text(is_content),
            "content_share": content_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        }

    return with_computed_columns(
        docs,
        sanitise_text(),
        compute_metrics,
        dict.fromkeys(_COUNT_COLUMNS, "bigint") | _RESULT_COLUMNS,
    )


def extract_content(docs: DataFrame, model: LinearChainCrf = PRIOR_MODEL) -> DataFrame:
    """Add a ``content`` column with the content lines of ``text``, empty if there are none."""

    def extract_batch(texts: pa.Array) -> dict:
        lines = Lines(texts)
        is_content = model.decode(lines.features, lines.offsets)
        offsets = arrays.sizes_to_offsets(is_content)[lines.offsets]
        content_lines = arrays.to_lists(lines.text.filter(is_content), offsets)
        return {"content": pc.binary_join(content_lines, "\n")}

    return with_computed_columns(
        docs, sanitise_text(), extract_batch, {"content": "string"}
    )


def fit_line_model(
    docs: DataFrame,
    label_col: str | None = None,
    max_docs: int = 2000,
    max_chains: int = 2000,
) -> LinearChainCrf:
    """Train the CRF on at most ``max_chains`` 16-line chains from at most ``max_docs`` rows.

    ``label_col`` optionally names an array column with one label per non-blank line: 1 for content,
    0 for boilerplate or null. Without it, obvious lines are labelled heuristically and the rest are
    left unlabelled. Returns the prior model if there are no training lines.
    """
    provided_labels = F.col(label_col) if label_col else F.lit(None)
    sample = sample_by_id_hash(
        select_id_and_text(docs, provided_labels.cast("array<int>").alias("given")),
        max_docs,
    )

    def build_chains(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            lines = Lines(batch["text"])
            labels = (
                _align_provided_labels(lines, batch["given"])
                if label_col
                else _infer_heuristic_labels(lines)
            )
            is_chain_start = (
                arrays.concat_ranges(0, np.diff(lines.offsets)) % _TRAINING_CHAIN_LINES
                == 0
            )
            rows = np.column_stack([lines.features, labels])
            bounds = np.flatnonzero(np.append(is_chain_start, True)) * rows.shape[1]
            yield pa.record_batch({"chain": arrays.to_binary(rows.ravel(), bounds)})

    chains = map_batches(sample, build_chains, "chain binary").orderBy(
        F.xxhash64("chain")
    )
    values, bounds = arrays.from_binary(
        chains.limit(max_chains).toArrow()["chain"], np.float64
    )
    rows = values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
    return PRIOR_MODEL.fitted(rows[:, :-1], rows[:, -1], bounds // rows.shape[1])


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SYMBOL = _build_byte_mask(SYMBOLS.encode())
_IS_UPPERCASE = _build_byte_mask(string.ascii_uppercase.encode())
_IS_DIGIT = _build_byte_mask(string.digits.encode())
_IS_MARKUP = _build_byte_mask(SYMBOLS.encode() + b"!+-/=\\^_{}~")
_IS_SENTENCE_END = _build_byte_mask(b".!?\"')")
_STARTS_VISIBLE_CHARACTER = ~_build_byte_mask(
    string.whitespace.encode() + bytes(range(0x80, 0xC0))
)
_BOILERPLATE_WORD_HASHES = Words(
    pa.array(f"{w} {w.title()} {w.upper()}" for w in BOILERPLATE_WORDS)
).hashes


class Lines:
    """The non-blank lines of a batch of texts. ``offsets`` gives each text's range of lines."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        line_starts = np.append(0, np.flatnonzero(words.data == 0x0A) + 1)
        first_word_indices = np.searchsorted(words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(first_word_indices))
        self._word_offsets = np.append(first_word_indices[non_blank], len(words.starts))
        self._byte_offsets = np.append(line_starts[non_blank], len(words.data))
        self.offsets = np.searchsorted(self._word_offsets, words.offsets)
        self.text = (
            pc.split_pattern(texts.cast(pa.string()), "\n").flatten().take(non_blank)
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return arrays.segment_sums(values, self.offsets)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each line that match ``byte_mask``."""
        return arrays.segment_sums(byte_mask.take(self.words.data), self._byte_offsets)

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return self.count(_STARTS_VISIBLE_CHARACTER)

    @cached_property
    def seen_before(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        line_codes = self.text.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(line_codes), bool)
        is_duplicate[
            np.unique(
                arrays.parent_indices(self.offsets) << 32 | line_codes,
                return_index=True,
            )[1]
        ] = False
        return is_duplicate

    @cached_property
    def features(self) -> np.ndarray:
        """Feature matrix with one row per line and a column in [0, 1] per ``PRIOR_WEIGHTS`` key."""
        words = self.words
        word_counts = np.diff(self._word_offsets)
        last_bytes = words.data[words.ends - 1]
        repeats_previous = words.hashes == np.roll(words.hashes, 1)
        repeats_previous[self._word_offsets[:-1]] = False
        unicode_end_masks = [
            pc.ends_with(self.text, terminator).to_numpy(False)
            for terminator in "。！？…”।"
        ]
        ends_sentence = np.any(
            [
                _IS_SENTENCE_END[last_bytes[self._word_offsets[1:] - 1]],
                *unicode_end_masks,
            ],
            axis=0,
        )

        def compute_word_share(flags: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(flags, self._word_offsets) / word_counts

        features = {
            "bias": np.ones(len(word_counts)),
            "length": np.minimum(np.log2(word_counts) / 5, 1),
            "ends_sentence": ends_sentence,
            "marked_words": compute_word_share(_IS_MARKUP[last_bytes]),
            "capitals": self.count(_IS_UPPERCASE) / self.characters,
            "digits": self.count(_IS_DIGIT) / self.characters,
            "stutter": compute_word_share(repeats_previous),
            "site_words": compute_word_share(
                np.isin(words.hashes, _BOILERPLATE_WORD_HASHES)
            ),
            "seen_before": self.seen_before,
        }
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    ngram_starts, hashes = words.windows(ngram_size)
    repeated_starts = ngram_starts[
        arrays.count_occurrences(hashes, words.texts[ngram_starts])[1]
    ]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        in_repeated_ngram[repeated_starts + offset] = True
    return arrays.segment_sums(in_repeated_ngram, words.offsets)


def _infer_heuristic_labels(lines: Lines) -> np.ndarray:
    """Label obvious content and boilerplate lines, leaving the rest unlabelled.

    Complete, non-duplicate prose sentences are content. Lines dominated by markup, repeated words,
    boilerplate words, or capitals and digits are boilerplate.
    """
    features = dict(zip(PRIOR_WEIGHTS, lines.features.T))
    boilerplate_score = np.max(
        [features[name] for name in ("marked_words", "stutter", "site_words")], axis=0
    )
    is_noisy = (features["capitals"] + features["digits"] > 0.6) & (
        features["length"] >= 0.4
    )
    is_prose = (
        (boilerplate_score <= 0.15)
        & (features["ends_sentence"] > 0)
        & (features["length"] >= 0.4)
    )
    return np.select(
        [is_noisy | (boilerplate_score >= 0.45), is_prose & ~lines.seen_before],
        [0, 1],
        UNLABELLED,
    )


def _align_provided_labels(lines: Lines, provided_labels: pa.Array) -> np.ndarray:
    labels = np.full(lines.offsets[-1], UNLABELLED)
    for start, end, row in zip(
        lines.offsets, lines.offsets[1:], provided_labels.to_pylist()
    ):
        doc_labels = [
            UNLABELLED if label is None else label
            for label in (row or [])[: end - start]
        ]
        labels[start : start + len(doc_labels)] = doc_labels
    return labels
