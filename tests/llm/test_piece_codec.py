"""Test that encoding and decoding match the SentencePiece library."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.piece_codec import PieceCodec, decode, encode
from tallyhouse.llm.vocabularies import PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_folder

MODEL_PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel.load(MODEL_PATH)
CODECS = [PieceCodec(MODEL), PieceCodec(MODEL, max_rounds=2)]

TEXTS = st.one_of(
    st.text(max_size=30),
    st.text("ab =-.\n▁", max_size=80),
    st.lists(st.sampled_from(MODEL.pieces), max_size=12).map("".join),
)
# Control, byte, whitespace and regular token IDs.
IDS = st.one_of(
    st.integers(0, 270), st.sampled_from([1, 2, 132, 153, 229, 28705, 31999])
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(texts):
    for codec in CODECS:
        assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
            texts, num_threads=1
        )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=4))
def test_decode_matches_sentencepiece(sequences):
    decoded = CODECS[0].decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_PROCESSOR.decode(ids) for ids in sequences]


def test_round_trip_matches_sentencepiece_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, " " * 50_000]
    for row in collect_sorted_by_id(
        decode(encode(documents(spark, texts), MODEL_PATH, begin=True))
    ):
        ids = REFERENCE_PROCESSOR.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.decoded, row.score) == (
            ids,
            REFERENCE_PROCESSOR.decode(ids),
            "extra",
        )


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    df = spark.createDataFrame([(None,), ([264, None, -1, 32_000],)], "ids array<int>")
    assert [row.decoded for row in decode(df).collect()] == ["", "a" + " ⁇ " * 3]


def test_rejects_model_with_unsupported_normalisation(tmp_path):
    # Append a second, synthetic normaliser message that enables extra whitespace removal.
    with open(MODEL_PATH, "rb") as file:
        (tmp_path / "other.model").write_bytes(file.read() + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel.load(str(tmp_path / "other.model"))


def test_round_trip_matches_sentencepiece_on_sample_data(spark):
    def compute_expected(text):
        ids = REFERENCE_PROCESSOR.encode(text, add_eos=True)
        texts = " ".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    actual_df = queries.sentencepiece_round_trip(spark, get_sample_folder("sf0.01"))
    rows = read_sample_rows("documents", "sf0.01")
    assert to_multiset(actual_df) == to_multiset(
        (row["doc_id"], *compute_expected(row["text"])) for row in rows
    )
