"""Pack documents, in order, into fixed-length training sequences.

Token ids are concatenated into one stream, which is split into sequences. Splitting at a document
boundary has no penalty, at a sentence boundary a small one and inside a long sentence a larger one.
Dynamic programming finds the split points that minimise padding plus penalties. A split's best
predecessor is a sliding-window minimum, so a monotonic queue finds it in amortised constant time.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, to_binary, to_lists
from tallyhouse.llm.byte_pairs import BytePairEncoder
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    rebatch_by_size,
)
from tallyhouse.llm.vocabularies import TOKENIZER_BATCH_BYTES

_SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, padding bigint, ids binary,
    pieces array<
        struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>
    >
"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    A sentence longer than ``run_on`` tokens may be split at any multiple of ``run_on``. It
    continues in the next sequence, so no tokens are dropped.
    """

    length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    run_on: int = 64

    def __post_init__(self) -> None:
        if min(self.length, self.run_on) < 1:
            raise ValueError("length and run_on must be at least 1.")


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``padding``, ``ids`` and ``pieces``. ``ids``
    holds little-endian uint32 token ids, padded to ``config.length`` unless the token count is a
    power of two. ``pieces`` maps each document span to its offset in the sequence.

    Sequence ids increase with ``doc_id`` but are not consecutive. Documents are range-partitioned
    by ``doc_id``, and packing is optimal within each batch of a few megabytes of text. Every row is
    packed; null or empty text produces only the end token. Null ids sort first, and rows with
    duplicate ids are adjacent.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(tokenizer_path))

    def pack_partition(batches: Batches) -> Batches:
        n_sequences = 0
        for batch in rebatch_by_size(batches, "text", TOKENIZER_BATCH_BYTES):
            first_sequence_id = (batch["range"][0].as_py() << 32) + n_sequences
            sequences = _pack_batch(batch, encoder.value, config, first_sequence_id)
            n_sequences += len(sequences)
            yield sequences

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(
        sorted_docs.withColumn("range", F.spark_partition_id()),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``ids``."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )


def choose_split_points(
    candidates: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost path from the first to the last of the ascending ``candidates``.

    Each sequence spans at most ``max_length`` tokens and costs its padding plus the penalty of the
    split point that ends it. Ties are broken in favour of filling earlier sequences.
    """
    # All paths cover the same tokens, so ``max_length`` per sequence ranks them as padding would.
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(candidates)):
        while candidates[queue[0]] < candidates[index] - max_length:
            queue.popleft()
        predecessors.append(queue[0])
        cost = costs[queue[0]] + max_length + penalties[index]
        costs.append(cost)
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)

    path = [len(candidates) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [candidates[index] for index in reversed(path)]


def _find_split_candidates(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    natural_bounds = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    step = min(config.run_on, config.length)
    n_truncations = np.maximum(np.diff(natural_bounds) - 1, 0) // step
    truncations = np.repeat(natural_bounds[:-1], n_truncations) + step * concat_ranges(
        1, n_truncations
    )

    groups = [doc_bounds, sentence_ends, truncations]
    penalties = [0, config.sentence_penalty, config.truncation_penalty]
    candidates, first_indices = np.unique(np.concatenate(groups), return_index=True)
    return (
        candidates.tolist(),
        np.repeat(penalties, [len(group) for group in groups])[first_indices].tolist(),
    )


def _pack_batch(
    batch: pa.RecordBatch,
    encoder: BytePairEncoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    sentence_ends = encoder.sentence_ends(ids)
    sentence_ends += np.searchsorted(offsets[1:], sentence_ends, side="right")
    token_stream = np.insert(ids.astype("<u4"), offsets[1:], config.end_id)
    doc_bounds = offsets + np.arange(len(offsets))
    split_points = np.array(
        choose_split_points(
            *_find_split_candidates(doc_bounds, sentence_ends, config), config.length
        )
    )

    piece_bounds = np.union1d(split_points, doc_bounds)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    pieces = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": starts
        - split_points[np.searchsorted(split_points, starts, side="right") - 1],
    }
    sizes = np.diff(split_points)
    padding = np.where(sizes & (sizes - 1), config.length - sizes, 0)
    padded_ids = np.insert(
        token_stream, np.repeat(split_points[1:], padding), config.pad_id
    )
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(sizes)),
            "n_tokens": sizes,
            "padding": padding,
            "ids": to_binary(padded_ids, sizes_to_offsets(sizes + padding)),
            "pieces": to_lists(
                pa.record_batch(pieces).to_struct_array(),
                np.searchsorted(piece_bounds, split_points),
            ),
        }
    )
