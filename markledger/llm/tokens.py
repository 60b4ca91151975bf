"""Token ids from a ``tokenizers`` file, tokenizing each distinct word only once per batch."""

from __future__ import annotations

import string
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from markledger.llm.arrays import (
    RaggedArray,
    WordSequences,
    follows,
    is_space,
    offsets_of,
)
from markledger.llm.plain_words import PlainWordEncoder
from markledger.llm.workers import iter_chunk_slices

_BYTES_PER_CALL = 1 << 14

_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Contexts in which tokenizers are known to encode a word differently than in isolation.
_PROBE_TEXT = (
    "It's  12.5%, e.g. (New York)!\n\n\tdon't x_y=1;\r\nend. \n a-b <c> café, of the  "
)


class WordwiseTokenizer:
    """Produces the ids of ``Tokenizer.encode`` without added special tokens, truncation or padding.

    Texts are split where whitespace begins and where punctuation follows a letter or digit, which
    are boundaries for common pre-tokenizers. Splitting is disabled if it changes the result on a
    probe text, and for any text that contains a special token. Alphabetic words use vectorized
    merges where the model allows it; all other words fall back to the library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_words = None
        with suppress(ValueError):
            self._plain_words = PlainWordEncoder(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._cuts_words = not any(token.normalized for token in added_tokens)
        probe = pa.array([_PROBE_TEXT])
        self._cuts_words &= self.encode(probe).to_binary().equals(self._tokenize(probe))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word in isolation. Unlike a batch call, this starts no threads."""
        packed = [pa.array([], pa.large_binary())]
        for chunk_slice in iter_chunk_slices(words, _BYTES_PER_CALL):
            texts = (
                words[chunk_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            ids = RaggedArray(np.array(encoding.ids, np.uint32), offsets_of(lengths))
            packed.append(ids.to_binary())
        return pa.concat_arrays(packed)

    def _ids_of_words(self, vocabulary: pa.Array) -> RaggedArray:
        words = vocabulary.cast(pa.large_string())
        if self._plain_words and self._cuts_words:
            is_plain = self._plain_words.accepts(words)
            plain_indices = pc.indices_nonzero(is_plain)
            other_indices = pc.indices_nonzero(pc.invert(is_plain))
            parts = self._plain_words.encode(words.take(plain_indices)), self._tokenize(
                words.take(other_indices)
            )
            original_order = pc.sort_indices(
                pa.concat_arrays([plain_indices, other_indices])
            )
            packed = pa.concat_arrays(parts).take(original_order)
        else:
            packed = self._tokenize(words)
        ids = RaggedArray.of_bytes(packed)
        return RaggedArray(ids.values.view(np.uint32), ids.offsets // 4)

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        space_mask = is_space(text_bytes.values)
        is_boundary = follows(space_mask, ~space_mask)
        is_boundary |= follows(
            _IS_PUNCTUATION[text_bytes.values], _IS_ALPHANUMERIC[text_bytes.values]
        )
        for text, boundaries in zip(
            text_bytes.sequences(),
            RaggedArray(is_boundary, text_bytes.offsets).sequences(),
        ):
            if not self._cuts_words or any(
                map(text.tobytes().__contains__, self._added)
            ):
                boundaries[:] = False
        words = WordSequences.cut_at(text_bytes, is_boundary)
        return words.texts.spell(self._ids_of_words(words.vocabulary))


@lru_cache(maxsize=1)
def tokenizer_of_worker(definition: bytes) -> WordwiseTokenizer:
    """Return a tokenizer cached per worker process, so that later tasks do not rebuild it."""
    return WordwiseTokenizer(definition.decode())
