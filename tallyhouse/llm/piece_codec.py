"""SentencePiece BPE encoding and decoding, using vectorised merge rounds over flat arrays.

The distinct words of a batch are stored in one symbol array. Each round finds every word's
best-ranked adjacent pair, merges the leftmost such pair in all words at once and compacts the
array. Words with no mergeable pairs skip later rounds. Output matches the SentencePiece library.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import from_binary, from_lists, sizes_to_offsets, to_lists
from tallyhouse.llm.tasks import rebatch_by_size, sanitise_text, with_computed_columns
from tallyhouse.llm.vocabularies import TOKENIZER_BATCH_BYTES, PieceType, PieceModel
from tallyhouse.llm.words import WordCache

_NO_PAIR = 1 << 30
_NUM_CODE_POINTS = 0x110000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, optionally with BOS and EOS ids.

    Rows are encoded independently, including duplicates. Null or empty text produces only the
    requested BOS and EOS ids.
    """
    model = PieceModel.load(model_path)
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": codec.value.encode(texts, begin, end)}

    columns = {"ids": "array<int>"}
    return with_computed_columns(
        docs, sanitise_text(), encode_batch, columns, TOKENIZER_BATCH_BYTES
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null list decodes to an empty string. Control ids produce no text, null or out-of-vocabulary
    ids produce the model's unknown-token text, and each invalid UTF-8 byte becomes U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(
        PieceCodec(PieceModel.load(model_path))
    )

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": codec.value.decode(ids)}

    return with_computed_columns(df, F.col("ids"), decode_batch, {"decoded": "string"})


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` so they use one Python worker instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(PieceModel.load(model_path))
    )

    def round_trip_batch(texts: pa.Array) -> dict:
        ids = codec.value.encode(texts, end=True)
        batches = rebatch_by_size([pa.record_batch({"ids": ids})], "ids")
        decoded = pa.concat_arrays(
            [codec.value.decode(batch["ids"]) for batch in batches]
        )
        return {"ids": ids, "decoded": decoded}

    columns = {"ids": "array<int>", "decoded": "string"}
    return with_computed_columns(
        docs, sanitise_text(), round_trip_batch, columns, TOKENIZER_BATCH_BYTES
    )


class PieceCodec:
    """BPE encoder and decoder for Arrow columns. Lookup tables are built lazily, once per worker.

    A symbol is a piece id or, for an out-of-vocabulary (OOV) character, the vocabulary size plus
    its code point. Each round applies one merge per word. The rare words still unfinished after
    ``max_rounds`` fall back to a heap, which applies the remaining merges in the same order.
    """

    def __init__(self, model: PieceModel, max_rounds: int = 256) -> None:
        if not model.merges_pairs:
            raise ValueError("The SentencePiece model is not a BPE model.")
        self._model, self._max_rounds = model, max_rounds
        self._size = len(model.pieces)

    def encode(
        self, texts: pa.Array, begin: bool = False, end: bool = False
    ) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = self._model.pre_tokens(texts)
        ids, id_offsets = from_lists(self._cache(words))
        offsets = id_offsets[word_offsets]
        shift = np.arange(len(texts) + 1)
        if begin:
            ids = np.insert(ids, offsets[:-1], self._model.begin_id)
            offsets = offsets + shift
        if end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets = offsets + shift
        return to_lists(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = from_lists(id_lists)
        unknown_id = self._model.kinds.index(PieceType.UNKNOWN)
        ids = np.where((ids >= 0) & (ids < self._size), ids, unknown_id).astype(
            np.int32
        )
        data, bounds = from_binary(self._surfaces.take(ids))
        raw_bytes = data.tobytes()
        # Control ids produce no bytes, but they still terminate a byte-fallback sequence.
        controls = np.flatnonzero(bounds[1:] == bounds[:-1])
        control_offsets = np.searchsorted(controls, offsets)
        first_visible_indices = (
            np.searchsorted(bounds, bounds[offsets[:-1]], side="right") - 1
        )

        texts = []
        for row, first_index in enumerate(first_visible_indices):
            start = bounds[offsets[row]]
            end = bounds[offsets[row + 1]]
            splits = [
                start,
                *bounds[controls[control_offsets[row] : control_offsets[row + 1]]],
                end,
            ]
            text = "".join(
                _decode_utf8(raw_bytes[low:high])
                for low, high in zip(splits, splits[1:])
            )
            has_dummy_prefix = (
                text
                and self._model.leading_space
                and self._model.pieces[ids[first_index]][0] == " "
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = from_binary(words)[0].tobytes().decode()
        symbols = self._symbol_of[
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ].astype(np.int64)
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        merged = self._merge_rounds(symbols, offsets)
        has_symbol = merged >= 0
        return self._with_byte_fallback(
            merged[has_symbol], sizes_to_offsets(has_symbol)[offsets]
        )

    def _merge_rounds(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each fully merged symbol at the index of its first character, and -1 elsewhere."""
        result = np.full(len(symbols), -1)
        char_indices = np.arange(len(symbols))
        sizes = np.diff(offsets)
        ranks, merged_ids = self._pairs(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _NO_PAIR

        for _ in range(self._max_rounds):
            if not len(sizes):
                break
            starts = sizes_to_offsets(sizes)[:-1]
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_pairs >> 32 < _NO_PAIR
            pos = best_pairs[can_merge] & 0xFFFFFFFF

            is_active = np.repeat(can_merge, sizes)
            result[char_indices[~is_active]] = symbols[~is_active]
            symbols[pos], ranks[pos], is_active[pos + 1] = (
                merged_ids[pos],
                _NO_PAIR,
                False,
            )
            left = pos[pos > starts[can_merge]]
            ranks[left - 1], merged_ids[left - 1] = self._pairs(
                symbols[left - 1], symbols[left]
            )
            right = pos[pos + 2 < (starts + sizes)[can_merge]]
            ranks[right], merged_ids[right] = self._pairs(
                symbols[right], symbols[right + 2]
            )

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            char_indices = char_indices[active]
            sizes = sizes[can_merge] - 1
            ranks = ranks[active]
            merged_ids = merged_ids[active]

        bounds = sizes_to_offsets(sizes)
        for start, end in zip(bounds, bounds[1:]):
            result[char_indices[start:end]] = self._merge_from_heap(
                symbols[start:end].tolist()
            )
        return result

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        merges, size = self._merges, len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def lookup_merge(pos: int) -> tuple[int, int] | None:
            in_bounds = pos >= 0 and next_pos[pos] < size
            return (
                merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if in_bounds
                else None
            )

        def push_candidate(pos: int) -> None:
            if merge := lookup_merge(pos):
                heapq.heappush(heap, merge[0] << 32 | pos)

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if (merge := lookup_merge(pos)) and merge[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = merge[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        is_oov = symbols >= self._size
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[is_oov] - self._size).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[np.repeat(is_oov, widths)] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return to_lists(ids, sizes_to_offsets(widths)[offsets])

    def _pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged piece id for each pair of symbols."""
        index, ranks, merged_ids = self._merge_table
        positions = index.get_indexer(left << 32 | right)
        return ranks[positions], merged_ids[positions]

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        """Map each mergeable pair to its rank and merged piece id. Equal scores share a rank."""
        ids = self._model.ids()
        symbols = {char: self._size + ord(char) for char in set("".join(ids))} | ids
        ranks = np.unique(np.negative(self._model.scores), return_inverse=True)[
            1
        ].tolist()
        return {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (ranks[merged_id], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }

    @cached_property
    def _merge_table(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        ranks, merged_ids = np.array([*self._merges.values(), (_NO_PAIR, -1)]).T
        return pd.Index(list(self._merges)), ranks, merged_ids

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        symbols = np.arange(self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32)
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in self._model.ids().items()
            if len(piece) == 1
        }
        symbols[list(char_ids)] = list(char_ids.values())
        return symbols

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        ids = self._model.ids(PieceType.BYTE)
        return np.array([ids[f"<0x{value:02X}>"] for value in range(256)])

    @cached_property
    def _surfaces(self) -> pa.Array:
        special_texts = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self._model.unknown_text,
        }
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if kind == PieceType.BYTE
                else special_texts.get(kind, piece).encode()
            )
            for piece, kind in zip(self._model.pieces, self._model.kinds)
        )


def _decode_utf8(raw_bytes: bytes) -> str:
    try:
        return raw_bytes.decode()
    except UnicodeDecodeError:
        return raw_bytes.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
