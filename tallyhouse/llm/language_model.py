"""Score a corpus with a fully distributed n-gram language model trained on that corpus.

Texts are batched into blocks of a few megabytes. Each block emits its distinct n-grams with their
local training counts and receives their global counts. It then builds only the part of the backoff
automaton reachable from its own texts and uses it to score them.

No n-grams are pruned and nothing is broadcast. N-grams are partitioned by a 63-bit hash of all
their words, so frequent histories do not cause skew. Counts are pre-aggregated per block and summed
by tree aggregation, which bounds the rows per task even for a word that occurs in every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.automaton import END, BackoffAutomaton, NGramTable, Smoothing
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    rebatch_by_size,
    store,
)
from tallyhouse.llm.words import Words, window_hashes
from tallyhouse.runtime import WriteResult, get_shuffle_partitions

_NGRAMS_PER_SHARD = 400_000
# Approximate maximum number of requesters aggregated by a single task.
_FAN_IN = 200_000

_BLOCK_SCHEMA = """
    doc_ids array<bigint>, trains array<boolean>, vocabulary binary, tape binary,
    tokens bigint, train_tokens bigint
"""
_REQUEST_SCHEMA = "shard bigint, asker bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard bigint, asker bigint, counts binary, distinct_seen bigint"
_SCORE_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double
"""


def score_documents(
    docs_df: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Null or
    empty texts have only the end token. The result has ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10 probability under the
    unigram model (``base_score``) and the full model (``score``), and the model's ``perplexity``.

    Duplicate rows are trained on and scored once per occurrence, and null ids are preserved. With
    no training rows, every word maps to the single unknown token, so all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    texts_df = select_id_and_text(
        docs_df, F.coalesce(training, F.lit(False)).alias("trains")
    )
    encoded_df = map_batches(
        texts_df, partial(_encode_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = store(encoded_df.withColumn("block", F.monotonically_increasing_id()))
    token_totals = blocks.rows.groupBy().sum("tokens", "train_tokens").first()
    num_tokens, num_train_tokens = (total or 0 for total in token_totals)

    count_dtype = np.uint32 if num_train_tokens < 1 << 32 else np.uint64
    num_shards = max(
        math.ceil(num_tokens / _NGRAMS_PER_SHARD), 4 * get_shuffle_partitions(docs_df)
    )
    # Count one n-gram order at a time so that only one large shuffle is on disk at once.
    responses = {
        n: _count_corpus_ngrams(blocks, n, num_shards, count_dtype)
        for n in range(order, 0, -1)
    }
    vocab_size = responses[1].rows.groupBy().sum("distinct_seen").first()[0] or 0

    def score_block(block_rows: pa.Table, response_rows: pa.Table) -> pa.Table:
        block = next(_iter_blocks(block_rows))
        response_rows = response_rows.sort_by(
            [("length", "ascending"), ("shard", "ascending")]
        )
        counts = arrays.from_binary(response_rows["counts"], count_dtype)[0].astype(
            np.int64
        )
        tables = list(block.levels(order, counts))
        unigram_probs = smoothing.unigram(
            tables[0].counts, num_train_tokens, vocab_size
        )
        log_probs = BackoffAutomaton(tables, unigram_probs, smoothing).traverse(
            block.tape, order
        )
        unigram_indices = np.argsort(tables[0].symbols)[block.tape]
        return pa.table(
            {
                "doc_id": block_rows["doc_ids"][0].values,
                "held_out": ~block.trains,
                "n_tokens": np.diff(block.ends),
                "n_known": block.totals(tables[0].counts[unigram_indices] > 0),
                "train_tokens": np.full(len(block.trains), num_train_tokens),
                "base_score": block.totals(np.log10(unigram_probs)[unigram_indices]),
                "score": block.totals(log_probs),
            }
        )

    responses_df = reduce(
        DataFrame.unionByName, (response.rows for response in responses.values())
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(responses_df.groupBy("asker"))
    scores_df = cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


class _TokenBlock:
    """A batch of texts stored as one token sequence, with ``END`` before, between and after."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row: int) -> None:
        self.id = rows["block"][row].as_py()
        self.trains = rows["trains"][row].values.to_numpy(zero_copy_only=False)
        self.tape = arrays.decompress(rows["tape"][row].as_py())
        self.ends = np.flatnonzero(self.tape == END)
        self._hashes = np.frombuffer(rows["vocabulary"][row].as_py(), np.uint64)[
            self.tape
        ]
        self._reach = np.append(1, arrays.concat_ranges(2, np.diff(self.ends)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values, aligned with ``tape``, for each text."""
        return arrays.segment_sums(values[1:], self.ends)

    def own_counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted, distinct n-gram keys and their local training counts."""
        positions, keys = self._grams(length)
        is_training = np.append(False, np.repeat(self.trains, np.diff(self.ends)))
        packed = np.sort(keys << 1 | is_training[positions])
        runs = arrays.run_offsets(packed >> 1)
        return packed[runs[:-1]] >> 1, np.diff(
            arrays.sizes_to_offsets(packed & 1 == 1)[runs]
        )

    def levels(self, order: int, counts: np.ndarray) -> Iterator[NGramTable]:
        """Yield a table per n-gram length. ``counts`` must be ordered as in :meth:`own_counts`."""
        ngram_ids = np.zeros(len(self.tape), np.int64)
        for length in range(1, order + 1):
            positions, keys = self._grams(length)
            sort_order = np.argsort(keys)
            positions = positions[sort_order]
            runs = arrays.run_offsets(keys[sort_order])
            ends = positions[runs[:-1]]
            yield NGramTable(
                counts[: len(ends)],
                self.tape[ends],
                ngram_ids[ends - 1],
                ngram_ids[ends],
            )
            ngram_ids[positions], counts = (
                arrays.parent_indices(runs),
                counts[len(ends) :],
            )

    def _grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(self._reach >= length)
        return (
            positions,
            window_hashes(self._hashes, length)[positions - (length - 1)] >> 1,
        )


def _iter_blocks(rows: pa.Table | pa.RecordBatch) -> Iterator[_TokenBlock]:
    return (_TokenBlock(rows, row) for row in range(len(rows)))


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in rebatch_by_size(batches, "text", block_bytes):
        words = Words(pc.ascii_lower(batch["text"]))
        symbols, vocabulary = pd.factorize(np.insert(words.hashes, words.offsets, END))
        sizes = np.diff(words.offsets) + 1
        block_offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_lists(batch["doc_id"], block_offsets),
                "trains": arrays.to_lists(batch["trains"], block_offsets),
                "vocabulary": [vocabulary.tobytes()],
                "tape": [arrays.compress(symbols)],
                "tokens": [sizes.sum()],
                "train_tokens": [
                    sizes[batch["trains"].to_numpy(zero_copy_only=False)].sum()
                ],
            }
        )


def _count_corpus_ngrams(
    blocks: WriteResult, length: int, num_shards: int, count_dtype: type
) -> WriteResult:
    """Compute the global counts of each block's n-grams, with one row per block and key range."""

    def build_requests(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in _iter_blocks(batch)):
            keys, counts = block.own_counts(length)
            shard_ids = (keys // np.uint64((1 << 63) // num_shards + 1)).astype(
                np.int64
            )
            runs = arrays.run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[runs[:-1]],
                    "asker": np.full(len(runs) - 1, block.id),
                    "keys": arrays.to_binary(keys, runs),
                    "counts": arrays.to_binary(counts.astype(count_dtype), runs),
                }
            )

    blocks_df = blocks.rows.select("block", "trains", "vocabulary", "tape")
    responses_df = _resolve_count_requests(
        map_batches(blocks_df, build_requests, _REQUEST_SCHEMA),
        blocks.count,
        count_dtype,
    )
    return store(responses_df.withColumn("length", F.lit(length)))


def _resolve_count_requests(
    requests_df: DataFrame, num_requesters: int, count_dtype: type
) -> DataFrame:
    """Replace each request's local counts with the per-key totals across all requests.

    With more than ``_FAN_IN`` requesters, requests are hashed into buckets by requester. Each
    bucket is merged into one request per shard, and the merged requests are resolved recursively.
    """

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests, count_dtype)
        return merged.answers(merged.counts, np.count_nonzero(merged.counts))

    if num_requesters <= _FAN_IN:
        return requests_df.groupBy("shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )

    def merge_requests(requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests, count_dtype)
        payload = {"keys": [merged.keys.tobytes()], "counts": [merged.counts.tobytes()]}
        return pa.table(
            {"shard": requests["shard"][:1], "asker": requests["pool"][:1], **payload}
        )

    def distribute_totals(requests: pa.Table, response: pa.Table) -> pa.Table:
        totals = arrays.from_binary(response["counts"], count_dtype)[0]
        return _MergedRequests(requests, count_dtype).answers(
            totals, response["distinct_seen"][0].as_py()
        )

    num_buckets = math.ceil(num_requesters / _FAN_IN)
    bucketed_df = store(
        requests_df.withColumn("pool", F.pmod(F.xxhash64("asker"), F.lit(num_buckets)))
    ).rows
    grouped = bucketed_df.groupBy("shard", "pool")
    responses_df = store(
        _resolve_count_requests(
            grouped.applyInArrow(merge_requests, _REQUEST_SCHEMA),
            num_buckets,
            count_dtype,
        )
    ).rows
    return grouped.cogroup(responses_df.groupBy("shard", "asker")).applyInArrow(
        distribute_totals, _RESPONSE_SCHEMA
    )


class _MergedRequests:
    """Requests for one shard, merged into sorted distinct ``keys`` and summed ``counts``."""

    def __init__(self, requests: pa.Table, count_dtype: type) -> None:
        self._requests = requests
        keys, self._offsets = arrays.from_binary(requests["keys"], np.uint64)
        self.keys, self._numbers = np.unique(keys, return_inverse=True)
        local_counts = arrays.from_binary(requests["counts"], count_dtype)[0]
        self.counts = np.bincount(self._numbers, local_counts).astype(count_dtype)

    def answers(self, totals: np.ndarray, distinct_seen: int) -> pa.Table:
        """Return ``totals`` for each request's keys. Only the first row has ``distinct_seen``."""
        return pa.table(
            {
                "shard": self._requests["shard"],
                "asker": self._requests["asker"],
                "counts": arrays.to_binary(totals[self._numbers], self._offsets),
                "distinct_seen": np.pad([distinct_seen], (0, len(self._requests) - 1)),
            }
        )
