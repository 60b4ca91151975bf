"""Content-defined chunking of text using a gear rolling hash.

The hash at each byte is ``(hash << 2) + gear[byte]`` in 32 bits, so it depends only on the last 16
bytes. In each sliding window of word starts, the one with the minimum hash is a chunk boundary, so
an edit moves only nearby boundaries. Unlike testing the hash against a mask, this also bounds the
number of words per chunk, without forced boundaries that depend on where the chunk started.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from markledger.llm.arrays import (
    RaggedArray,
    differs_from_previous,
    follows,
    is_space,
    offsets_of,
)

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_GEAR_SHIFT = 2
_HASH_WINDOW_BYTES = 32 // _GEAR_SHIFT
# Scripts from U+3000 up are mostly written without spaces, so each character counts as a word.
_FIRST_UNSPACED_BYTE = 0xE3
# Two odd multipliers, used to derive two independent hashes from a sequence of chunk digests.
_CHAIN_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


class Chunks(NamedTuple):
    """The text index, byte range within that text, word count and digest of each chunk."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


class Passages(NamedTuple):
    """The text index, byte range within that text and 96-bit digest of each run of chunks."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray
    check: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte, doubling the window size on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            _GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


def _find_window_minima(
    hashes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each window contained in a single text."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    min_keys = keys[:n_windows].copy()
    for offset in range(1, window_size):
        np.minimum(min_keys, keys[offset : offset + n_windows], out=min_keys)
    return (
        min_keys[text_indices[:n_windows] == text_indices[window_size - 1 :]]
        & 0x7FFFFFFF
    )


def chunk_texts(texts: pa.Array, max_words: int) -> Chunks:
    """Split each text, from its first word to its end, into chunks of 1 to ``max_words`` words."""
    # Left-pad with spaces so that a text's hashes do not depend on the preceding text.
    data, offsets = RaggedArray.of_bytes(
        pc.binary_replace_slice(texts, 0, 0, " " * _HASH_WINDOW_BYTES)
    )
    is_whitespace = is_space(data)
    word_starts = np.flatnonzero(
        follows(~is_whitespace, is_whitespace) | (data >= _FIRST_UNSPACED_BYTE)
    )
    words = RaggedArray(word_starts, np.searchsorted(word_starts, offsets))
    word_to_text = words.owners()

    is_boundary = np.zeros(len(word_starts) + 1, bool)
    is_boundary[words.offsets] = True
    is_boundary[
        _find_window_minima(gear_hashes(data)[word_starts], word_to_text, max_words)
    ] = True
    boundaries = np.flatnonzero(is_boundary)

    text_indices = word_to_text[boundaries[:-1]]
    start = word_starts[boundaries[:-1]]
    end = np.minimum(
        np.append(word_starts, len(data))[boundaries[1:]], offsets[text_indices + 1]
    )
    chunk_bytes = map(
        data.tobytes().__getitem__, map(slice, start.tolist(), end.tolist())
    )
    digest = np.fromiter(map(xxhash.xxh3_64_intdigest, chunk_bytes), np.uint64).view(
        np.int64
    )
    text_starts = offsets[text_indices] + _HASH_WINDOW_BYTES
    return Chunks(
        text_indices,
        start - text_starts,
        end - text_starts,
        np.diff(boundaries),
        digest,
    )


def chain_chunks(chunks: Chunks, min_words: int) -> Passages:
    """Return the shortest chunk runs of at least ``min_words`` words, as passages.

    One run is considered starting at each chunk, plus one ending at the end of each text.
    """
    word_offsets = offsets_of(chunks.words)
    tail_ends = np.flatnonzero(np.roll(differs_from_previous(chunks.text), -1))
    tail_starts = (
        np.searchsorted(
            word_offsets, word_offsets[tail_ends + 1] - min_words, side="right"
        )
        - 1
    )
    run_ends = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
    is_new = run_ends[tail_starts] != tail_ends
    first = np.concatenate([np.arange(len(run_ends)), tail_starts[is_new]])
    last = np.concatenate([run_ends, tail_ends[is_new]])
    # Runs that overflow either end of the batch hit the -1 sentinel, which matches no text.
    text_indices = np.append(chunks.text, -1)
    is_same_text = text_indices[first] == text_indices[last]
    first = first[is_same_text]
    last = last[is_same_text]

    hashes = np.zeros((2, len(first)), np.uint64)
    active, step = np.arange(len(first)), 0
    while len(active):
        chunk_digests = chunks.digest[first[active] + step].view(np.uint64)
        mixed = (hashes[:, active] + chunk_digests) * _CHAIN_MULTIPLIERS
        hashes[:, active] = mixed ^ mixed >> np.uint64(32)
        active = active[first[active] + step < last[active]]
        step = step + 1
    digest = hashes[0].view(np.int64)
    checksum = hashes[1].astype(np.int32)
    return Passages(
        chunks.text[first], chunks.start[first], chunks.end[last], digest, checksum
    )
