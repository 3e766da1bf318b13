"""Test that sequence packing preserves all tokens in order and minimises split cost."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.byte_pairs import BytePairEncoder
from tallyhouse.llm.packing import (
    PackingConfig,
    choose_split_points,
    pack_documents,
    explode_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import get_sample_folder

TOKENIZER = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
ENCODER = BytePairEncoder()


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


FRAGMENTS = [*"as't 1.\n\t\r\u00a0\u2003\x85é×漢", "'ll", "<|endoftext|>"]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_rejects_tokenizer_that_cannot_split_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_split_points_have_minimum_cost():
    rng, length = random.Random(1), 10
    for _ in range(200):
        positions = np.cumsum([0, *(rng.randint(1, length) for _ in range(8))]).tolist()
        penalties = {pos: rng.choice([0, 3, 12]) for pos in positions}

        def compute_cost(split_points):
            piece_lengths = np.diff(split_points)
            total = (length - piece_lengths).sum() + sum(
                penalties[pos] for pos in split_points[1:]
            )
            return total if piece_lengths.max() <= length else np.inf

        candidates = (
            splits
            for size in range(8)
            for splits in combinations(positions[1:-1], size)
        )
        min_cost = min(
            compute_cost([0, *splits, positions[-1]]) for splits in candidates
        )
        assert (
            compute_cost(
                choose_split_points(positions, list(penalties.values()), length)
            )
            == min_cost
        )


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_sequences_preserve_document_tokens_in_order(spark, as_if_large, length):
    config = PackingConfig(length=length, pad_id=9)
    sequences = collect_sorted_by_id(
        pack_documents(documents(spark, EDGE_CASE_TEXTS), config), "sequence_id"
    )
    token_stream = []
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else length)
        assert ids[n_tokens:] == [9] * sequence.padding
        assert sum(piece.length for piece in sequence.pieces) == n_tokens <= length
        token_stream += ids[:n_tokens]
        for piece in sequence.pieces:
            assert piece.start == len(tokens_by_doc[piece.doc_id])
            tokens_by_doc[piece.doc_id] += ids[
                piece.offset : piece.offset + piece.length
            ]
    expected = list(map(ids_of, EDGE_CASE_TEXTS))
    assert (
        token_stream == sum(expected, []) and list(tokens_by_doc.values()) == expected
    )


def test_splits_prefer_document_boundaries_then_sentence_boundaries(spark):
    short_text = "One two three. Four five six."
    packed_df = pack_documents(
        documents(spark, [short_text] * 2),
        PackingConfig(length=len(ids_of(short_text)) + 5),
    )
    assert [piece.start for piece in explode_pieces(packed_df).collect()] == [0, 0]

    packed_df = pack_documents(
        documents(spark, [prose(1, 3000)]), PackingConfig(length=500, run_on=500)
    )
    for piece in collect_sorted_by_id(explode_pieces(packed_df), "start")[:-1]:
        assert TOKENIZER.decode(np.frombuffer(piece.ids, "<u4").tolist())[-1] in ".\n"


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_documents(documents(spark, ["a b", "a b", "c"], [4, 4, None]))
    pieces = collect_sorted_by_id(explode_pieces(packed_df), "offset")
    assert [(piece.doc_id, piece.length) for piece in pieces] == [
        (None, 2),
        (4, 3),
        (4, 3),
    ]


def test_packs_sample_data_losslessly_with_low_padding(spark):
    expected = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_sample_rows("documents", "sf0.01")
    }
    pieces = queries.packed_pieces(spark, get_sample_folder("sf0.01")).collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        piece_tokens = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(piece_tokens),
        )
    total_tokens = sum(map(len, expected.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens >= 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
