"""Vectorized BPE encoding of alphabetic words, using the merges from a ``tokenizers`` file.

The library normalizes and pre-tokenizes each word individually, which costs far more than the
merges. For purely alphabetic words both steps work character by character, so each letter's
symbols are precomputed once with the library and then looked up for whole arrays of words.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from markledger.llm.arrays import RaggedArray, offsets_of
from markledger.llm.merge_rounds import MergeTable, merge_words

# Covers Latin, Greek, Cyrillic, Armenian, Hebrew and Arabic. No two letters in this range compose
# under Unicode normalization.
_NUM_CODE_POINTS = 0x900
# BPE model options under which the merges alone do not determine a word's token ids.
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _map_chars_to_symbols(
    tokenizer: Tokenizer, characters: str, context: str
) -> dict[str, str]:
    """Map characters to their symbols, skipping any that change in ``context`` or split it."""
    symbols_by_char = {
        character: "".join(_pre_tokenize(tokenizer, character))
        for character in characters
    }
    return {
        character: symbols
        for character, symbols in symbols_by_char.items()
        if _pre_tokenize(tokenizer, context.format(character))
        == [context.format(symbols)]
    }


class PlainWordEncoder:
    """Encoder for alphabetic words with at most one leading whitespace character.

    Produces the same token ids as the ``tokenizers`` library.

    Raises:
        ValueError: if the tokenizer is not supported.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        has_unsupported_options = any(map(model.get, _UNSUPPORTED_OPTIONS))
        if (
            model["type"] != "BPE"
            or has_unsupported_options
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError("not a plain byte-pair model over split words")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""

        merged_ids = {
            (vocab[left], vocab[right]): vocab[left + right]
            for left, right in model["merges"]
        }
        if len(set(merged_ids.values())) < len(model["merges"]):
            raise ValueError("several merges have the same product")
        ranks = np.zeros(max(vocab.values()) + 1, np.int64)
        ranks[list(merged_ids.values())] = np.arange(len(merged_ids))
        self._merges = MergeTable(merged_ids, ranks)

        characters = "".join(map(chr, range(_NUM_CODE_POINTS)))
        letters = _map_chars_to_symbols(
            tokenizer, "".join(filter(str.isalpha, characters)), "a{}a"
        )
        prefixes = _map_chars_to_symbols(tokenizer, " \t\n", "{}a")
        if not letters or not all(letters.values()):
            raise ValueError("letters are not spelled one by one")
        self._pattern = f"^(?:{'|'.join(prefixes)})?[{''.join(letters)}]+$"

        # The lookup table has two rows per code point: its non-final and its word-final symbols.
        symbols_by_char = letters | prefixes
        non_final = [symbols_by_char.get(character, "") for character in characters]
        word_final = [
            symbols and [*symbols[:-1], symbols[-1] + suffix] for symbols in non_final
        ]
        rows = pa.array(
            [list(map(vocab.get, row)) for row in non_final + word_final],
            pa.list_(pa.int32()),
        )
        if rows.flatten().null_count:
            raise ValueError("the vocabulary lacks some letters")
        self._symbols = RaggedArray.of_lists(rows)

    def accepts(self, words: pa.Array) -> pa.Array:
        return pc.match_substring_regex(words, self._pattern)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed 32-bit token ids of each word. All words must pass ``accepts``."""
        joined = RaggedArray.of_bytes(words).values.tobytes().decode()
        row_indices = np.frombuffer(joined.encode("utf-32-le"), "<i4").copy()
        offsets = offsets_of(pc.utf8_length(words).to_numpy())
        row_indices[offsets[1:] - 1] += _NUM_CODE_POINTS
        return merge_words(
            RaggedArray(row_indices, offsets).spell(self._symbols), self._merges
        ).to_binary()
