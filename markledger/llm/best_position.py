"""Top-k document retrieval using the Best Position Algorithm (Akbarinia et al., VLDB 2007).

Each term has a posting list sorted by descending impact. A document found in one list is looked up
in all the others, and its positions there are also marked as seen. A list's *best position* is the
end of its contiguous prefix of seen positions. This can be far beyond the last position read, so
the next direct access skips ahead to it. The impacts just after the best positions also give a
tighter upper bound on the score of any unseen document than the last impacts read would.
"""

from __future__ import annotations

import numpy as np

from markledger.llm.arrays import RaggedArray, offsets_of, expand_ranges

# Impacts are below 2 ** 40, so a term id can be packed into the high bits of the sort key.
_IMPACT_BITS = 40
# Number of direct accesses in the first round of a search. It doubles with each round.
_INITIAL_ACCESSES = 64

HIT_DTYPE = np.dtype([("score", np.int64), ("unnamed", bool), ("doc_id", np.int64)])


class TopKHits:
    """The running top ``k`` hits, ordered by descending score, then ascending id, nulls last."""

    def __init__(self, k: int) -> None:
        self._k, self.hits = k, np.empty(0, HIT_DTYPE)

    @property
    def least_score(self) -> int:
        """The minimum score a document needs to be a candidate for the top ``k``."""
        return int(self.hits["score"][-1]) if len(self.hits) == self._k else 1

    def offer(self, hits: np.ndarray) -> None:
        candidates = hits[hits["score"] >= self.least_score]
        if len(candidates):
            merged = np.concatenate([self.hits, candidates])
            order = np.lexsort((merged["doc_id"], merged["unnamed"], -merged["score"]))
            self.hits = merged[order[: self._k]]


class ImpactLists:
    """Impact-ordered posting lists for one shard, from each document's ``terms`` and ``impacts``.

    Term ids are below ``n_terms``, and ``docs`` has one ``HIT_DTYPE`` record per document.
    """

    def __init__(
        self, docs: np.ndarray, terms: RaggedArray, impacts: np.ndarray, n_terms: int
    ) -> None:
        order = np.argsort((terms.values.astype(np.int64) << _IMPACT_BITS) - impacts)
        self._offsets = offsets_of(np.bincount(terms.values, minlength=n_terms))
        self._doc_at = terms.owners()[order]
        self._impact_at = impacts[order]
        self._positions = np.empty(len(order), np.int32)
        self._positions[order] = np.arange(len(order))
        self._docs = docs
        self._terms = terms
        self._lengths = terms.lengths

    def search(self, query: np.ndarray, top_k: TopKHits) -> int:
        """Update ``top_k`` with every candidate, and return the number of documents scored.

        The search stops only when the upper bound is strictly below the k-th score, because an
        unseen document with an equal score could win the tie with a lower id.
        """
        in_query = np.zeros(len(self._offsets) - 1, bool)
        seen = np.zeros(len(self._doc_at), bool)
        in_query[query] = True
        cursors = self._offsets[query]
        ends = self._offsets[query + 1]
        access_budget, n_scored = _INITIAL_ACCESSES, 0
        while True:
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
            bounds = self._impact_at[cursors]
            if bounds.sum() < top_k.least_score:
                return n_scored
            # Allocate accesses to each list in proportion to its share of the upper bound.
            quotas = np.ceil(bounds * (access_budget / bounds.sum())).astype(np.int64)
            accessed = expand_ranges(cursors, np.minimum(quotas, ends - cursors))
            docs = np.unique(self._doc_at[accessed[~seen[accessed]]])
            top_k.offer(self._look_up(docs, in_query, seen))
            ranges = zip(cursors.tolist(), ends.tolist(), strict=True)
            cursors = np.array(
                [_first_unseen_position(seen, start, end) for start, end in ranges]
            )
            access_budget = 2 * access_budget
            n_scored = n_scored + len(docs)

    def _look_up(
        self, docs: np.ndarray, in_query: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score ``docs`` and mark their positions in the query's posting lists as ``seen``."""
        entries = expand_ranges(self._terms.offsets[docs], self._lengths[docs])
        matches = entries[in_query[self._terms.values[entries]]]
        positions = self._positions[matches]
        seen[positions] = True
        hits = self._docs[docs]
        match_starts = matches.searchsorted(self._terms.offsets[docs])
        hits["score"] = np.add.reduceat(self._impact_at[positions], match_starts)
        return hits


def _first_unseen_position(seen: np.ndarray, start: int, end: int) -> int:
    """Return the position just after a list's best position, or ``end`` if all are seen."""
    first = start + int(seen[start:end].argmin())
    return end if seen[first] else first
