"""Byte-pair encoding (BPE) merges using an inverted index from each pair to its positions.

A tokenizer's merges are ranked so that none depends on the output of a later one. Applying each
rank globally, in ascending order, is therefore equivalent to encoding each word separately. Only
ranks that occur are visited, and a merge touches only its positions and their neighbours, so the
cost scales with the total number of symbols rather than with the length of any word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from markledger.llm.arrays import RaggedArray, differs_from_previous, alternate_in_runs

# Marks symbols consumed by a merge, and acts as the sentinel beyond both ends of every word.
_REMOVED = -1


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class RankedMerges:
    """Merge rules ``(left, right, merged)`` over symbol ids, in the order they are applied.

    Raises:
        ValueError: if a pair is duplicated, or a rule depends on the output of a later one.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.rules = list(rules)
        rank_by_merged_id = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(self.rules)
        }
        for rank, (left, right, _) in enumerate(self.rules):
            if (
                max(rank_by_merged_id.get(left, -1), rank_by_merged_id.get(right, -1))
                >= rank
            ):
                raise ValueError(f"merge {rank} needs the product of a later one")
        left, right, _ = np.array(self.rules, np.int32).reshape(-1, 3).T
        keys, ranks = np.unique(_pack_pair_keys(left, right), return_index=True)
        if len(keys) < len(self.rules):
            raise ValueError("a pair is listed twice")
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = ranks.astype(np.min_scalar_type(len(ranks)))

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pack_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]


class _PairIndex:
    """Positions of all mergeable pairs, keyed by merge rank. Entries may be stale."""

    def __init__(self, merges: RankedMerges) -> None:
        self._merges = merges
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        has_rule, ranks = self._merges.find(left, right)
        order = ranks.argsort(kind="stable")
        positions = positions[has_rule][order]
        ranks = ranks[order]
        run_starts = differs_from_previous(ranks).nonzero()[0]
        spans = pairwise([*run_starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), spans, strict=True):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._active, rank)
            self._places[rank].append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop each rank and its positions, lowest first, including ranks added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._places.pop(rank))


def merge_by_index(words: RaggedArray, merges: RankedMerges) -> RaggedArray:
    """Apply ``merges`` within each word, leftmost first on overlap. Words must be non-empty."""
    sentinel_pos = len(words.values)
    symbols = np.append(words.values, _REMOVED).astype(np.int32)
    all_positions = np.arange(sentinel_pos + 1, dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    prev_pos[words.offsets], next_pos[words.offsets - 1] = sentinel_pos, sentinel_pos

    index = _PairIndex(merges)
    index.add(all_positions, symbols, symbols[next_pos])
    for rank, positions in index.in_rank_order():
        left, right, merged_id = merges.rules[rank]
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = np.unique(positions)
            positions = positions[
                alternate_in_runs(prev_pos[positions] == np.roll(positions, 1))
            ]
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions], next_pos[positions] = (
            merged_id,
            _REMOVED,
            next_pos[right_positions],
        )
        prev_pos[next_pos[positions]] = positions
        affected = np.concatenate([prev_pos[positions], positions])
        index.add(affected, symbols[affected], symbols[next_pos[affected]])
    return RaggedArray(symbols[:-1], words.offsets).where(symbols[:-1] != _REMOVED)
