"""Lookup tables for a SentencePiece BPE model, parsed from its ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from markledger.llm.arrays import RaggedArray, differs_from_previous, is_utf8_start_byte
from markledger.llm.merge_rounds import MergeTable

# The marker SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field number of a protobuf message with its value, an integer or raw bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


class PieceModel:
    """Lookup arrays for encoding and decoding.

    Supports only BPE models with byte fallback and no text normalisation, as commonly used by
    decoder language models. Other models raise ``ValueError`` to avoid incorrect encodings.
    """

    def __init__(self, model_bytes: bytes) -> None:
        try:
            model_fields = list(_fields(model_bytes))
            trainer, normalizer, denormalizer = (
                dict(_fields(dict(model_fields).get(field_number, b"")))
                for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
            )
            pieces = [
                dict(_fields(value))
                for field_number, value in model_fields
                if field_number == _PIECE
            ]
            texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        except (LookupError, TypeError, UnicodeDecodeError) as error:
            raise ValueError("this is not a SentencePiece model") from error
        piece_types = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        vocabulary = {
            texts[i]: i for i in np.flatnonzero(piece_types == _NORMAL).tolist()
        }
        byte_pieces = {
            int(texts[i][1:-1], 16): i for i in np.flatnonzero(piece_types == _BYTE)
        }

        requirements = {
            "BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": len(byte_pieces) == 256,
            "no user-defined or unused pieces": set(piece_types)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "no character mapping": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "all spaces kept and marked": not normalizer.get(_SQUEEZE_SPACES, True)
            and normalizer.get(_MARK_SPACES, True),
            "spaces only at the start of a piece": not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in text.lstrip(" ") for text in vocabulary),
            "a piece for each character of a piece": set("".join(vocabulary))
            <= vocabulary.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must have: {'; '.join(unmet)}")

        self.size = len(pieces)
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.is_control = piece_types == _CONTROL
        self.starts_with_space = np.array([text[:1] == " " for text in texts]) & (
            piece_types == _NORMAL
        )
        self.byte_ids = np.array([byte_pieces[byte] for byte in range(256)], np.int32)
        self.character_ids = np.full(0x110000, -1, np.int32)
        for text in filter(lambda text: len(text) == 1, vocabulary):
            self.character_ids[ord(text)] = vocabulary[text]

        # Whether two bytes can be adjacent within a piece or within a single UTF-8 character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, ~is_utf8_start_byte(np.arange(256))] = True
        vocabulary_bytes = RaggedArray.of_bytes(pa.array(list(vocabulary)))
        inner_positions = np.flatnonzero(
            ~differs_from_previous(vocabulary_bytes.owners())
        )
        self.joins[
            vocabulary_bytes.values[inner_positions - 1],
            vocabulary_bytes.values[inner_positions],
        ] = True

        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        self.merges = MergeTable(
            _products(vocabulary), ranks=np.unique(-scores, return_inverse=True)[1]
        )

        special_surfaces = {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        }
        surfaces = [
            special_surfaces.get(piece_type, text.encode())
            for text, piece_type in zip(texts, piece_types.tolist())
        ]
        for byte, piece_id in byte_pieces.items():
            surfaces[piece_id] = bytes([byte])
        self.surfaces = RaggedArray.of_bytes(pa.array(surfaces))


def _products(vocabulary: dict[str, int]) -> dict[tuple[int, int], int]:
    """Map each pair of piece ids to the id of their concatenation, if that is also a piece."""
    return {
        (vocabulary[text[:split]], vocabulary[text[split:]]): piece_id
        for text, piece_id in vocabulary.items()
        for split in range(1, len(text))
        if text[:split] in vocabulary and text[split:] in vocabulary
    }
