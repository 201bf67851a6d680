"""Vocabulary parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "▁".encode()
UNKNOWN_SURFACE = " ⁇ ".encode()


@dataclass(frozen=True)
class PieceModel:
    """The type, score and surface form (decoded bytes) of each piece, indexed by piece id."""

    surfaces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    prefix: bytes

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a lossless unigram or BPE model, which must have byte fallback and no normalisation."""
        fields = list(_iter_protobuf_fields(model_bytes))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        kinds = tuple(piece.get(PIECE_KIND, NORMAL) for piece in pieces)
        error_conditions = {
            "is neither unigram nor BPE": trainer.get(MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "lacks byte pieces": kinds.count(BYTE) != 256,
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "puts spaces after words": trainer.get(SPACE_AS_SUFFIX),
            "normalises texts": normalizer.get(CHARACTER_MAP)
            or normalizer.get(SQUEEZE_SPACES, True),
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"unsupported model: it {' and '.join(errors)}")
        return cls(
            surfaces=tuple(
                _get_surface_bytes(piece[PIECE_TEXT], kind)
                for piece, kind in zip(pieces, kinds)
            ),
            scores=tuple(
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ),
            kinds=kinds,
            is_bpe=trainer.get(MODEL_TYPE) == BPE,
            prefix=b" " if normalizer.get(DUMMY_PREFIX, True) else b"",
        )

    def ids_by_surface(self, kind: int) -> dict[bytes, int]:
        return {
            self.surfaces[piece_id]: piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }


def _get_surface_bytes(text: bytes, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    return {
        NORMAL: text.replace(SPACE_MARK, b" "),
        UNKNOWN: UNKNOWN_SURFACE,
        CONTROL: b"",
    }[kind]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model file")
