"""SentencePiece encoding by backtracking (van Antwerpen and Neubeck, 2024), and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, re-encoded
from its characters, yields the same two pieces. The encoder therefore needs no merge queue. It
takes the longest piece that an Aho-Corasick automaton matches at the current position, falls back
to shorter ones until one is compatible with the previous piece, and backtracks if none is. A
bitset of failed positions keeps the running time linear in the length of the text.

All operations are narrow transformations, so there is no shuffle.
"""

import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.piece_model import PieceType, parse_piece_model
from skyledger.llm.texts import (
    built_once,
    map_in_chunks,
    limit_arrow_batch_size,
    broadcast_tokenizer,
    utf8_text,
)

MEMO_ENTRIES = 170_000
_MAX_CACHED_WORD_CHARS = 64
_SPACE_MARKER = "▁"
_ID_DTYPE = np.dtype("<i4")
# The surrogateescape handler decodes each invalid UTF-8 byte as one of these lone surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of the full ``text`` wrapped in the BOS and EOS ids.

    A null or empty text yields only BOS and EOS. Out-of-vocabulary characters use byte fallback,
    and strings such as ``<s>`` inside a text are encoded as ordinary characters.
    """
    get_codec = _make_codec_loader(docs, model_path)
    return docs.withColumn(
        "ids", map_in_chunks(utf8_text(), "array<int>", lambda: get_codec().encode)
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null lists and null ids yield no text; invalid ids raise."""
    get_codec = _make_codec_loader(encoded, model_path)
    text = map_in_chunks(
        F.col("ids").cast("array<int>"), "string", lambda: get_codec().decode
    )
    return encoded.withColumn("decoded", text)


def round_trip_pieces(
    docs: DataFrame, model_path: str, packed: bool = False
) -> DataFrame:
    """Apply ``encode_pieces`` and then ``decode_pieces`` in a single Python UDF.

    Args:
        packed: Return ``ids`` as packed little-endian int32 bytes, the layout trainers memory-map.
    """
    get_codec = _make_codec_loader(docs, model_path)
    schema = f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    result = map_in_chunks(
        utf8_text(), schema, lambda: partial(get_codec().round_trip, packed=packed)
    )
    return docs.withColumn("ids", result).withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


def _make_codec_loader(df: DataFrame, model_path: str) -> Callable[[], "PieceCodec"]:
    limit_arrow_batch_size(df.sparkSession)
    model_broadcast = broadcast_tokenizer(df.sparkSession, model_path)
    parse_piece_model(model_broadcast.value)
    return partial(built_once, model_broadcast, PieceCodec)


class _GenerationalCache(dict):
    """Memoizes a function for short keys, using two generations of bounded size.

    Entries that are not accessed for a full generation are evicted.
    """

    def __init__(self, compute: Callable):
        self._compute, self._older = compute, {}

    def __missing__(self, key):
        if (value := self._older.pop(key, None)) is None:
            value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self._older = self.copy()
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_CHARS:
            self[key] = value
        return value


class PieceCodec:
    """Encodes and decodes Arrow arrays. Stored pieces use plain spaces instead of space markers."""

    def __init__(self, model_file: bytes):
        model = parse_piece_model(model_file)
        self._prefix = " " if model.dummy_prefix else ""
        self._begin_id = model.begin_id
        self._begin = _pack_id(model.begin_id)
        self._end = _pack_id(model.end_id)
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, (text, score, kind) in enumerate(model.pieces):
            if kind == PieceType.NORMAL:
                piece = text.replace(_SPACE_MARKER, " ")
                self._scores[piece], self._ids[piece] = score, _pack_id(piece_id)
                surfaces.append(piece.encode())
            elif kind == PieceType.BYTE:
                self._byte_ids[byte := int(text[1:-1], 16)] = _pack_id(piece_id)
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    model.unknown_surface if kind == PieceType.UNKNOWN else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._kinds = np.array([kind for _, _, kind in model.pieces], np.uint8)

        # Match in reverse so the automaton reports pieces by their start position.
        self._automaton = ahocorasick.Automaton()
        for piece in self._scores:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._shorter = _GenerationalCache(self._longest_proper_prefix)
        self._compatible = _GenerationalCache(self._survive_merging)
        self._encoded = _GenerationalCache(self._backtrack)
        self._words = _build_word_pattern(self._scores).findall

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as lists of piece ids."""
        return _unpack_id_lists([self._encode_text(text) for text in texts.to_pylist()])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids into texts.

        Control ids produce no text, but the bytes on either side of one must never combine into a
        character. Each list is therefore decoded in runs that start at its control ids.
        """
        ids = id_lists.flatten().fill_null(self._begin_id)
        kinds = np.append(self._kinds[ids.to_numpy()], PieceType.CONTROL)
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()]
        )
        run_offsets = np.union1d(offsets, np.flatnonzero(kinds == PieceType.CONTROL))
        runs = pa.ListArray.from_arrays(
            pa.array(run_offsets, pa.int32()), self._surfaces.take(ids)
        )
        decoded = list(map(_decode_utf8, pc.binary_join(runs, b"").to_pylist()))

        texts = []
        for (start, end), run_range in zip(
            pairwise(offsets), pairwise(np.searchsorted(run_offsets, offsets))
        ):
            first_kind = next(
                (kind for kind in kinds[start:end] if kind != PieceType.CONTROL), None
            )
            text = "".join(decoded[slice(*run_range)])
            texts.append(
                text.removeprefix(self._prefix)
                if first_kind == PieceType.NORMAL
                else text
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array, packed: bool) -> pa.StructArray:
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        id_lists = _unpack_id_lists(encoded)
        ids = pa.array(encoded, pa.binary()) if packed else id_lists
        return pa.StructArray.from_arrays(
            [ids, self.decode(id_lists)], ["ids", "decoded"]
        )

    def _encode_text(self, text: bytes) -> bytes:
        normalized = (
            self._prefix + _decode_utf8(text).replace(_SPACE_MARKER, " ")
            if text
            else ""
        )
        encoded_words = map(self._encoded.__getitem__, self._words(normalized))
        return b"".join([self._begin, *encoded_words, self._end])

    def _backtrack(self, word: str) -> bytes:
        """Return the packed ids of the unique segmentation of ``word`` into compatible pieces."""
        last_index = len(word) - 1
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        longest_prefix = self._shorter
        compatible = self._compatible
        failed = bytearray(len(word) // 8 + 1)
        stack, start = [""], 0
        piece = longest_matches.get(last_index) or word[0]
        while True:
            end = start + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and compatible[stack[-1], piece]:
                stack.append(piece)
                if end > last_index:
                    break
                start, piece = end, longest_matches.get(last_index - end) or word[end]
                continue
            while len(piece) == 1:
                failed[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            piece = longest_prefix[piece]
        return b"".join(
            [self._ids.get(piece) or self._as_bytes(piece) for piece in stack[1:]]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _longest_proper_prefix(self, piece: str) -> str:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges (highest score, then leftmost) reproduce the two pieces."""
        symbols = list("".join(pair))
        while merges := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(zip(symbols, symbols[1:]))
            if left + right in self._scores
        ]:
            _, index = min(merges)
            symbols[index] += symbols.pop(index + 1)
        return symbols == [piece for piece in pair if piece]


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits text into words that can be encoded separately.

    No piece spans a word boundary. Boundaries fall before spaces and around punctuation. Any
    character that shares a piece with punctuation is also treated as punctuation.
    """
    char_sets = [set(piece.lstrip(" ")) for piece in pieces]
    if any(" " in chars for chars in char_sets):
        return re.compile("(?s).+")
    punctuation, expanded = set(), set(".,\n")
    while expanded != punctuation:
        punctuation, expanded = expanded, expanded.union(
            *(chars for chars in char_sets if not expanded.isdisjoint(chars))
        )
    escaped = re.escape("".join(sorted(punctuation)))
    return re.compile(f" *+[^ {escaped}]++| *+[{escaped}]++| +")


def _pack_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(_ID_DTYPE.itemsize, "little")


def _unpack_id_lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, encoded)]) // _ID_DTYPE.itemsize
    values = np.frombuffer(b"".join(encoded), _ID_DTYPE)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _decode_utf8(utf8: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return utf8.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
