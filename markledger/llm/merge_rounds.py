"""Vectorised byte-pair encoding (BPE) merges, applied to many words at once in rounds.

A word needs about one round per symbol, so long words are split into blocks that are merged
independently. Each split point is then validated and repaired if necessary. Validation relies on
this property: a symbol sequence is a word's correct encoding if and only if every adjacent pair is
unchanged when re-merged from its original symbols. This holds because the first merge to cross a
boundary would also occur with those two neighbours in isolation.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from markledger.llm.arrays import (
    RaggedArray,
    differs_from_previous,
    alternate_in_runs,
    offsets_of,
    expand_ranges,
)

# The maximum piece length in common models, so runs of a repeated symbol align with the blocks.
BLOCK_SYMBOLS = 16

_NO_SYMBOL = -1


class MergeTable:
    """Maps symbol pairs to their merged symbols. Lower-ranked merges are applied first."""

    def __init__(
        self, merged_by_pair: Mapping[tuple[int, int], int], ranks: np.ndarray
    ) -> None:
        # Both arrays end with a "no merge" sentinel, which is selected by index -1.
        self.ranks = np.append(ranks, np.iinfo(np.int32).max).astype(np.int32)
        self._products = np.array([*merged_by_pair.values(), _NO_SYMBOL], np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merged_by_pair], dtype=np.int64
        )

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._products[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def _select_batch_merges(
    positions: np.ndarray,
    symbols: np.ndarray,
    merged_ids: np.ndarray,
    word_offsets: np.ndarray,
    table: MergeTable,
) -> np.ndarray:
    """Select the ``positions`` of each word's best-ranked pairs that can merge in a single round.

    Takes non-overlapping pairs from left to right, up to and including the first merge whose
    result forms a pair of equal or better rank with a neighbour.
    """
    positions = positions[alternate_in_runs(np.diff(positions, prepend=-2) == 1)]
    word_idx = np.searchsorted(word_offsets, positions, side="right") - 1
    merged = merged_ids[positions]
    rank = table.ranks[merged_ids[positions]]
    left = np.where(
        np.diff(positions, prepend=-3) == 2, np.roll(merged, 1), symbols[positions - 1]
    )
    right = symbols.take(positions + 2, mode="clip")
    ends_batch = (positions > word_offsets[word_idx]) & (
        table.ranks[table.products(left, merged)] <= rank
    )
    ends_batch |= (positions + 2 < word_offsets[word_idx + 1]) & (
        table.ranks[table.products(merged, right)] <= rank
    )
    batch_idx = np.cumsum(ends_batch) - ends_batch
    return positions[
        batch_idx
        == np.maximum.accumulate(
            np.where(differs_from_previous(word_idx), batch_idx, 0)
        )
    ]


def _merge_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return each final symbol at its start position in the input, and ``_NO_SYMBOL`` elsewhere.

    Each round merges the best-ranked pair of every word, choosing the leftmost on ties. If any
    word is long, tied pairs are merged in the same round wherever that cannot change the result.
    Consumed symbols and finished words are then dropped from the working arrays.
    """
    result = np.full(len(symbols), _NO_SYMBOL, np.int32)
    symbols, input_positions = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
    merged_ids = table.products(symbols, np.roll(symbols, -1))
    merged_ids[np.cumsum(lengths) - 1] = _NO_SYMBOL
    priority = table.ranks.astype(np.int64) << 32
    while len(lengths):
        word_offsets = offsets_of(lengths)
        keys = priority[merged_ids] | np.arange(len(symbols))
        best_positions = np.minimum.reduceat(keys, word_offsets[:-1]) & 0xFFFFFFFF
        has_merge = merged_ids[best_positions] != _NO_SYMBOL
        keep_mask = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~keep_mask)
        result[input_positions[finished]] = symbols[finished]

        positions = best_positions[has_merge]
        word_idx = np.flatnonzero(has_merge)
        if lengths.max() > 2 * BLOCK_SYMBOLS:
            tied = np.flatnonzero(
                keep_mask
                & (keys >> 32 == np.repeat(keys[best_positions] >> 32, lengths))
            )
            positions = _select_batch_merges(
                tied, symbols, merged_ids, word_offsets, table
            )
            word_idx = np.searchsorted(word_offsets, positions, side="right") - 1
        symbols[positions], merged_ids[positions], keep_mask[positions + 1] = (
            merged_ids[positions],
            _NO_SYMBOL,
            False,
        )
        left_pairs = positions[positions > word_offsets[word_idx]] - 1
        right_pairs = positions[positions + 2 < word_offsets[word_idx + 1]]
        merged_ids[left_pairs] = table.products(
            symbols[left_pairs], symbols[left_pairs + 1]
        )
        merged_ids[right_pairs] = table.products(
            symbols[right_pairs], symbols[right_pairs + 2]
        )

        remaining = np.flatnonzero(keep_mask)
        symbols = symbols[remaining]
        merged_ids = merged_ids[remaining]
        input_positions = input_positions[remaining]
        lengths = (lengths - np.bincount(word_idx, minlength=len(lengths)))[has_merge]
    return result


def _merge_distinct(segments: RaggedArray, table: MergeTable) -> np.ndarray:
    """Like ``_merge_in_rounds``, but deduplicate the segments so each is merged only once."""
    encoded = segments.to_binary().dictionary_encode()
    distinct = RaggedArray.of_bytes(encoded.dictionary)
    offsets = distinct.offsets // segments.values.itemsize
    merged = _merge_in_rounds(
        distinct.values.view(segments.values.dtype), np.diff(offsets), table
    )
    segment_ids = RaggedArray(encoded.indices.to_numpy(), np.array([0, len(encoded)]))
    return segment_ids.spell(RaggedArray(merged, offsets)).values.copy()


class _DraftMerge:
    """A provisional merge result that is correct except possibly at split points within words."""

    def __init__(
        self, words: RaggedArray, splits: np.ndarray, table: MergeTable
    ) -> None:
        self._words, self._table = words, table
        block_offsets = np.sort(np.concatenate([words.offsets, splits]), kind="stable")
        self.final = _merge_distinct(RaggedArray(words.values, block_offsets), table)

    def wrong(self, splits: np.ndarray) -> np.ndarray:
        """Return the invalid split points, whose two adjacent symbols change when re-merged."""
        starts, ends = self._around(splits, 1)
        merged = self._merge_anew(starts, ends)
        return splits[
            merged[offsets_of(ends - starts)[:-1] + splits - starts] == _NO_SYMBOL
        ]

    def mend(self, splits: np.ndarray, radius: int) -> np.ndarray:
        """Re-merge ``radius`` symbols on each side of each split point; return the new splits."""
        starts, ends = self._around(splits, radius)
        is_disjoint = np.append(True, starts[1:] >= ends[:-1])
        starts = starts[is_disjoint]
        ends = ends[np.roll(is_disjoint, -1)]
        boundaries = np.union1d(starts, ends)
        boundaries = boundaries[
            self._words.offsets[np.searchsorted(self._words.offsets, boundaries)]
            != boundaries
        ]
        previous_spans = self._around(boundaries, 1)
        self.final[expand_ranges(starts, ends - starts)] = self._merge_anew(
            starts, ends
        )
        return boundaries[
            np.any(np.not_equal(previous_spans, self._around(boundaries, 1)), axis=0)
        ]

    def _around(self, splits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of ``radius`` merged symbols around each split, clipped to its word."""
        symbol_starts = np.flatnonzero(np.append(self.final != _NO_SYMBOL, True))
        symbol_idx = np.searchsorted(symbol_starts, splits)
        next_word_idx = np.searchsorted(self._words.offsets, splits)
        starts, ends = (
            symbol_starts.take(symbol_idx + step, mode="clip")
            for step in (-radius, radius)
        )
        offsets = self._words.offsets
        return np.maximum(starts, offsets[next_word_idx - 1]), np.minimum(
            ends, offsets[next_word_idx]
        )

    def _merge_anew(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        symbols = self._words.values[expand_ranges(starts, ends - starts)]
        return _merge_distinct(
            RaggedArray(symbols, offsets_of(ends - starts)), self._table
        )


def merge_words(words: RaggedArray, table: MergeTable) -> RaggedArray:
    """Apply the merges in ``table`` within each word until none remain. Words must be non-empty."""
    n_splits = np.where(
        words.lengths > 2 * BLOCK_SYMBOLS, (words.lengths - 1) // BLOCK_SYMBOLS, 0
    )
    block_idx = expand_ranges(np.ones_like(n_splits), n_splits)
    splits = np.repeat(words.offsets[:-1], n_splits) + block_idx * BLOCK_SYMBOLS
    draft = _DraftMerge(words, splits, table)
    radius = 1
    while len(splits) and len(splits := draft.wrong(splits)):
        splits = draft.mend(splits, radius)
        radius = 2 * radius
    return RaggedArray(draft.final, words.offsets).where(draft.final != _NO_SYMBOL)
