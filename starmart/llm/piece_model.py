"""Read a SentencePiece ``.model`` file, a protocol buffer containing the vocabulary and settings."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding and decoding."""

    pieces: list[Piece]
    is_bpe: bool
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_surface: str


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model with byte fallback and no character map, or raise ``ValueError``."""
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    pieces = [
        Piece(
            entry[1].decode(),
            *struct.unpack("<f", entry.get(2, bytes(4))),
            entry.get(3, NORMAL),
        )
        for entry in entries
    ]
    trainer_spec, normalizer_spec = (
        dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    unsupported = {
        "a word or character model": trainer_spec.get(3, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer_spec.get(35),
        "spaces as suffixes": trainer_spec.get(24),
        "a character map": normalizer_spec.get(2),
        "unescaped spaces": not normalizer_spec.get(5, True),
        "user-defined or unused pieces": any(
            p.kind in (USER_DEFINED, UNUSED) for p in pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"{path} is not supported: {', '.join(found)}")
    return PieceModel(
        pieces,
        is_bpe=trainer_spec.get(3) == _BPE,
        adds_leading_space=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
