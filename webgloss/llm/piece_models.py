"""Parse the pieces, scores and normalisation rules from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np


class PieceType(IntEnum):
    """Piece types, with the enum values used in the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    type: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites: dict[str, str]
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_surface: str


# Protobuf field numbers, enum values and wire types used by the model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


def parse_model(content: bytes) -> PieceModel:
    """Parse a ``.model`` file, rejecting word or character models and non-default space markers."""
    fields = _parse_protobuf_fields(content)
    trainer_spec = dict(_parse_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    normaliser_spec = dict(_parse_protobuf_fields(dict(fields).get(_NORMALISER, b"")))
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
        _ESCAPE_SPACES, True
    ):
        raise ValueError("only models that mark the space before a word are supported")
    return PieceModel(
        pieces=[
            _parse_piece(dict(_parse_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ],
        is_bpe=model_type == _BPE,
        rewrites=_parse_normalisation_rules(normaliser_spec.get(_CHARACTER_MAP, b"")),
        adds_leading_space=bool(normaliser_spec.get(_ADD_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normaliser_spec.get(_REMOVE_EXTRA_SPACES, True)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_TYPE, PieceType.NORMAL))
    )


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    fields, position = [], 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_SIZES:
            value = _FIXED_SIZES[wire_type]
        else:
            value, position = _read_varint(message, position)
        if wire_type != _VARINT:
            value, position = message[position : position + value], position + value
        fields.append((field_number, value))
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, position = 0, start
    while True:
        value |= (message[position] & 0x7F) << 7 * (position - start)
        position += 1
        if message[position - 1] < 0x80:
            return value, position


def _parse_normalisation_rules(character_map: bytes) -> dict[str, str]:
    """Parse a character map: a double-array trie of source strings, then their replacements."""
    if not character_map:
        return {}
    (trie_size,) = struct.unpack_from("<I", character_map)
    units = np.frombuffer(character_map, "<u4", trie_size // 4, offset=4).tolist()
    replacements = character_map[4 + trie_size :]

    # A unit is either a replacement offset (top bit set) or an arc. From the lowest bits up, an arc
    # stores its label byte, a flag marking the end of a source string, and the offset to its children.
    arcs_by_node = defaultdict(list)
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            arcs_by_node[index ^ unit & 0xFF].append(index)

    rules, stack = {}, [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        node = index ^ (unit >> 10) << (8 if unit & 0x200 else 0)
        if unit & 0x100:
            start = units[node] & 0x7FFFFFFF
            rules[source.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (arc, source + bytes([units[arc] & 0xFF])) for arc in arcs_by_node[node]
        ]
    return rules
