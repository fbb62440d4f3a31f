"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Field numbers and enum values from the public ``sentencepiece_model.proto``.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Model settings and (text, score, type) pieces in id order. Higher scores merge first."""

    pieces: list[tuple[str, float, int]]
    begin_id: int
    end_id: int
    unknown_surface: bytes
    dummy_prefix: bool


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a lossless BPE model. Other models raise ``ValueError`` to avoid incorrect encoding."""
    fields = list(_fields(content))
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for number, value in fields
        if number == _PIECE
    ]
    begin_id = trainer.get(_BEGIN_ID, 1)
    end_id = trainer.get(_END_ID, 2)
    unsupported = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "no begin or end id": max(begin_id, end_id) >= len(pieces),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "trimmed spaces": normalizer.get(_TRIM_SPACES, True),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "custom pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & {kind for _, _, kind in pieces},
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"Unsupported SentencePiece model: it has {', '.join(violations)}"
        )
    surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    return PieceModel(
        pieces, begin_id, end_id, surface, bool(normalizer.get(_DUMMY_PREFIX, True))
    )


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return fields[_TEXT].decode(), score, fields.get(_KIND, PieceType.NORMAL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as ints, others as bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value |= (message[pos] & 127) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
