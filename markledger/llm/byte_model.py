"""Byte-level BPE tables and pre-tokenization, loaded from a ``tokenizers`` or rank file."""

from __future__ import annotations

import json
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from markledger.llm.arrays import (
    RaggedArray,
    WordSequences,
    differs_from_previous,
    follows,
    is_utf8_start_byte,
)
from markledger.llm.pair_index import RankedMerges, merge_by_index
from markledger.llm.rank_files import derive_merge_rules, read_ranks

# Tokenizer files map these bytes to themselves, and all others, in order, to U+0100 and up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CHAR_CLASS_PROBES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


@cache
def _get_char_class(code_point: int) -> int:
    """Classify a code point by probing ``tokenizers``, since classes vary by Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, probe in _CHAR_CLASS_PROBES.items()
        if len(split(probe + chr(code_point))) == 1
    )
    return next(matches, _SPACE)


def _classes(code_points: np.ndarray) -> np.ndarray:
    distinct = np.flatnonzero(np.bincount(code_points))
    table = np.zeros(distinct.max(initial=0) + 1, np.uint8)
    table[distinct] = [_get_char_class(code_point) for code_point in distinct.tolist()]
    return table.take(code_points)


def _find_word_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a word, given those that start a text.

    A word is a contraction, a run of one character class with an optional leading space, or a run
    of whitespace. When whitespace precedes another word, its last character is split off.
    """
    char_classes = _classes(code_points)
    is_whitespace = char_classes == _SPACE
    is_word_start = (
        differs_from_previous(char_classes)
        & ~follows(~is_whitespace, code_points == ord(" "))
        | is_text_start
    )
    is_word_start[:-1] |= (follows(~is_whitespace, is_whitespace) & ~is_text_start)[1:]

    is_word_start = np.append(is_word_start, True)
    is_text_start = np.append(is_text_start, True)
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return is_word_start[:-1]


def _find_unmet_requirements(definition: dict) -> list[str]:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition["added_tokens"]
    requirements = {
        "plain BPE": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "no normalizer": definition["normalizer"] is None,
        "the byte-level split": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"],
        "the byte-level decoder": (definition["decoder"] or {}).get("type")
        == "ByteLevel",
        "a token for every byte": all(
            character in model["vocab"] for character in _CHAR_TO_BYTE
        ),
        "added tokens that match as written": len(
            {token["normalized"] for token in added_tokens}
        )
        < 2
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    return [requirement for requirement, is_met in requirements.items() if not is_met]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= {*token}
        else token.encode()
    )


class _TokenizerTables(NamedTuple):
    """The id-to-bytes and byte-to-id mappings, the merge rules, and the ids of added tokens."""

    surfaces: dict[int, bytes]
    byte_ids: list[int]
    rules: list[tuple[int, int, int]]
    added: dict[bytes, int]


def _tables_from_definition(content: bytes, match_special: bool) -> _TokenizerTables:
    try:
        definition = json.loads(content)
        unmet = _find_unmet_requirements(definition)
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError("this is not a tokenizer file") from error
    if unmet:
        raise ValueError(f"the tokenizer must have: {'; '.join(unmet)}")
    vocab = definition["model"]["vocab"]
    merges = definition["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    added_tokens = definition["added_tokens"]
    full_vocab = vocab | {token["content"]: token["id"] for token in added_tokens}
    tokens_to_match = (
        token for token in added_tokens if match_special or not token["special"]
    )
    return _TokenizerTables(
        surfaces={
            token_id: _token_to_bytes(token) for token, token_id in full_vocab.items()
        },
        byte_ids=[
            vocab[token] for token in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ],
        rules=[(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
        added={token["content"].encode(): token["id"] for token in tokens_to_match},
    )


def _tables_from_ranks(content: bytes) -> _TokenizerTables:
    try:
        vocab = read_ranks(content)
        byte_ids = [vocab[bytes([byte])] for byte in range(256)]
    except (LookupError, ValueError) as error:
        raise ValueError("this is not a tokenizer file") from error
    rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in derive_merge_rules(vocab)]
    return _TokenizerTables(
        {token_id: token for token, token_id in vocab.items()},
        byte_ids,
        rules,
        added={},
    )


class ByteBpeModel:
    """A byte-level BPE model compatible with ``tokenizers``. Other tokenizer types are rejected.

    Rank files do not specify a pre-tokenizer, so the standard byte-level one is assumed.
    If ``match_special`` is false, special tokens in the input are treated as ordinary text.
    """

    def __init__(self, content: bytes, match_special: bool = True) -> None:
        is_json = content.lstrip().startswith(b"{")
        tables = (
            _tables_from_definition(content, match_special)
            if is_json
            else _tables_from_ranks(content)
        )
        self._merges = RankedMerges(tables.rules)
        self._byte_ids = np.array(tables.byte_ids, np.int32)

        added_tokens = sorted(tables.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, added_tokens)) or b"(?!)"
        )
        self._added = pa.array(added_tokens, pa.large_binary())
        self._added_ids = np.array(
            [tables.added[token] for token in added_tokens], np.int32
        )

        # The last entry is an empty sentinel for out-of-vocabulary ids.
        token_bytes = [
            tables.surfaces.get(token_id, b"")
            for token_id in range(max(tables.surfaces) + 2)
        ]
        self._surfaces = RaggedArray.of_bytes(pa.array(token_bytes))

    def split(self, texts: pa.Array) -> WordSequences:
        """Split texts into words. An added token is one word, and splitting restarts after it."""
        raw = RaggedArray.of_bytes(texts)
        data = raw.values.tobytes()
        offsets = raw.offsets.tolist()
        added_spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in self._added_pattern.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            [*offsets, *(offset for span in added_spans for offset in span)]
        ] = True
        is_boundary = is_boundary[:-1]
        is_char_start = is_utf8_start_byte(raw.values)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<i4")
        is_boundary[is_char_start] = _find_word_starts(
            code_points, is_boundary[is_char_start]
        )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return WordSequences.cut_at(raw, is_boundary)

    def merge(self, words: pa.Array) -> RaggedArray:
        """Apply the BPE merges and return the token ids of each word."""
        raw = RaggedArray.of_bytes(words)
        added_indices = pc.index_in(words, self._added)
        is_plain = added_indices.is_null().to_numpy(zero_copy_only=False)
        symbols = self._byte_ids[raw.values]
        keep_mask = np.repeat(is_plain, raw.lengths)
        added_starts = raw.offsets[:-1][~is_plain]
        symbols[added_starts], keep_mask[added_starts] = (
            self._added_ids[added_indices.drop_null().to_numpy()],
            True,
        )
        return merge_by_index(
            RaggedArray(symbols, raw.offsets).where(keep_mask), self._merges
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each sequence of token ids to text."""
        unknown_id = len(self._surfaces.lengths) - 1
        safe_ids = np.where(
            (ids.values < 0) | (ids.values > unknown_id), unknown_id, ids.values
        )
        text_bytes = RaggedArray(safe_ids, ids.offsets).spell(self._surfaces)
        return [str(data, "utf-8", "replace") for data in text_bytes.sequences()]
