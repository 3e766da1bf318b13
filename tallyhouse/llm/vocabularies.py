"""Load the vocabulary files of public tokenizers.

Files are read on the driver and broadcast to the executors. The broadcast size depends only on
the vocabulary, not on the corpus.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import from_binary
from tallyhouse.llm.words import split_texts

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

# Tokenizers process only distinct words, and larger batches have proportionally fewer of them.
TOKENIZER_BATCH_BYTES = 6 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class PieceType(IntEnum):
    """Piece types, numbered as in a SentencePiece model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by id, with space markers replaced by plain spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    merges_pairs: bool
    leading_space: bool
    begin_id: int
    end_id: int
    unknown_text: str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model. Only models with byte fallback and no normalisation are supported."""
        # Field numbers and defaults follow the public SentencePiece model format.
        model_proto = _fields(read_vocabulary(path, "piece_bpe_32k.model"))
        entries = [_parse_singular_fields(entry) for entry in model_proto[1]]
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model_proto[number])) for number in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries],
            merges_pairs=trainer.get(3, 1) == 2,
            leading_space=bool(normalizer.get(3, True)),
            begin_id=trainer.get(41, 1),
            end_id=trainer.get(42, 2),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )
        unsupported = {
            "no byte fallback": not trainer.get(35),
            "normalisation rules": normalizer.get(2) or normalizer.get(4, True),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(model.kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"Unsupported SentencePiece model: it has {', '.join(reasons)}."
            )
        return model

    def ids(self, piece_type: PieceType = PieceType.NORMAL) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.kinds[i] == piece_type
        }

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece can span, such as before a space or a comma.

        Returns the pre-tokens, which are mostly words, and each text's offsets into them.
        """
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.leading_space:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefix, texts, "")
        data, bounds = from_binary(texts)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return split_texts(data, bounds, self._never_joined.take(byte_pairs))

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of byte pairs that are never adjacent within a piece or a UTF-8 character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, self.ids()):
            for pair in zip(piece_bytes, piece_bytes[1:]):
                can_split[pair] = False
        return can_split


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _fields(message).items()}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
