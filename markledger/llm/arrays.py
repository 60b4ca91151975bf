"""Ragged arrays: many short sequences in one flat array, for vectorized work on text batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def alternate_in_runs(continues_run: np.ndarray) -> np.ndarray:
    """Return a mask of every other item in each run, starting with the run's first item."""
    indices = np.arange(len(continues_run))
    return (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) % 2 == 0


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def follows(mask: np.ndarray, previous_mask: np.ndarray) -> np.ndarray:
    """Return a mask that is true where ``mask[i]`` and ``previous_mask[i - 1]`` are both true."""
    result = np.zeros(len(mask), bool)
    np.logical_and(mask[1:], previous_mask[:-1], out=result[1:])
    return result


class RaggedArray(NamedTuple):
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets`` start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), offsets_of(lengths))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each sequence."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sequences(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def count_each(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each sequence."""
        counts = np.zeros(len(self.offsets) - 1, np.int64)
        non_empty = self.lengths > 0
        counts[non_empty] = np.add.reduceat(
            mask, self.offsets[:-1][non_empty], dtype=np.int32
        )
        return counts

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each sequence to the values selected by ``mask``."""
        return RaggedArray(self.values[mask], offsets_of(self.count_each(mask)))

    def spell(self, lookup_table: RaggedArray) -> RaggedArray:
        """Expand each value ``v`` into sequence ``v`` of ``lookup_table``."""
        expanded = RaggedArray.of_bytes(lookup_table.to_binary().take(self.values))
        offsets = expanded.offsets[self.offsets] // lookup_table.values.itemsize
        return RaggedArray(expanded.values.view(lookup_table.values.dtype), offsets)


class WordSequences(NamedTuple):
    """Texts as dictionary-encoded words, so each distinct word is processed once per batch."""

    texts: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSequences:
        """Split texts on ASCII whitespace, dropping empty words."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        word_ids = RaggedArray(
            words.indices.to_numpy(), split.offsets.to_numpy().astype(np.int64)
        )
        empty_id = words.dictionary.index("").as_py()
        return cls(word_ids.where(word_ids.values != empty_id), words.dictionary)

    @classmethod
    def cut_at(cls, texts: RaggedArray, is_word_start: np.ndarray) -> WordSequences:
        """Split ``texts`` before each byte flagged in ``is_word_start``, keeping every byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        word_ids = RaggedArray(
            words.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        return cls(word_ids, words.dictionary)
