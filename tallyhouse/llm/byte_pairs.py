"""Byte-level BPE encoding from a ``tokenizers`` file, with token ids cached per distinct word."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import from_binary, from_lists
from tallyhouse.llm.vocabularies import read_vocabulary
from tallyhouse.llm.words import WordCache, split_texts

_WORDS_PER_CALL = 4096
_SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*\Z""")
_LINE_END = re.compile(r"[\n。！？]\Z")

_BLANK, _MARK, _ALPHANUMERIC = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \t\r\n")] = _BLANK
_BYTE_KINDS[list(string.punctuation.encode())] = _MARK
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


class BytePairEncoder:
    """Encodes Arrow columns with a byte-level BPE tokenizer, which is built once per worker."""

    def __init__(self, path: str | None = None) -> None:
        self._definition = read_vocabulary(path, "byte_bpe_50k.json").decode()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "Only byte-level tokenizers that split text at spaces are supported."
            )
        self._added = [token["content"].encode() for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, without adding special tokens."""
        data, byte_offsets = from_binary(texts)
        split_mask = _find_pre_token_starts(data)
        content = data.tobytes()
        # The tokenizer extracts added tokens before pre-tokenization, so they must not be split.
        for token in self._added:
            for match in re.finditer(re.escape(token), content):
                split_mask[match.start() + 1 : match.end() + len(token)] = False
        words, word_offsets = split_texts(data, byte_offsets, split_mask)
        ids, id_offsets = from_lists(self._cache(words))
        return ids, id_offsets[word_offsets]

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset in ``ids`` of each complete sentence or line."""
        ends_line, ends_sentence, starts_word = self._roles
        is_boundary = ends_line[ids]
        candidates = np.flatnonzero(ends_sentence[ids[:-1]])
        is_boundary[candidates[starts_word[ids[candidates + 1]]]] = True
        return np.flatnonzero(is_boundary) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    @cached_property
    def _roles(self) -> np.ndarray:
        tokens = (
            self._tokenizer.decode([i]) for i in range(self._tokenizer.get_vocab_size())
        )
        flags = [
            (_LINE_END.search(t), _SENTENCE_END.search(t), t.startswith(" "))
            for t in tokens
        ]
        return np.array(flags, bool).T.copy()


def _find_pre_token_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a new pre-token regardless of the wider context.

    Splitting at these bytes preserves the token ids. More split points mean fewer distinct
    segments to encode.
    """
    kinds = _BYTE_KINDS.take(data)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    two_byte_end = np.roll((data >= 0xC3) & (data <= 0xDF), 1)
    whitespace_start = (kinds == _BLANK) & np.roll((kinds >= _MARK) | two_byte_end, 1)
    punctuation_start = (kinds == _MARK) & np.roll(kinds == _ALPHANUMERIC, 1)
    line_start = (kinds == _ALPHANUMERIC) & np.roll(
        whitespace_start & (data == 0x0A), 1
    )
    return whitespace_start | punctuation_start | line_start
