"""Parsing of ``tiktoken`` byte-level vocabularies, with one base64 token and its rank per line.

The format has no explicit merge rules: any two adjacent parts merge if they concatenate to a token.
However, a token's bytes merge the same way inside a word as in isolation, so only one pair ever
produces it. That pair is the token's merge rule, which the pair index can apply like any other.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to rank. The rank is also the token id.

    Raises:
        ValueError: if a line is malformed, or the tokens do not have unique, non-negative ranks.
    """
    lines = [line.split() for line in content.splitlines() if line.strip()]
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if len({*ranks.values()}) < len(lines) or min(ranks.values(), default=-1) < 0:
        raise ValueError("every token must have one rank of its own, from 0")
    return ranks


def _apply_lower_rank_merges(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply all lower-rank merges to a token's bytes and return the remaining parts."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def derive_merge_rules(ranks: Mapping[bytes, int]) -> list[list[bytes]]:
    """Return the merge pair for each multi-byte token, in rank order.

    Raises:
        ValueError: if a token is not reachable through lower-rank merges.
    """
    rules = [
        _apply_lower_rank_merges(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    for parts in rules:
        if len(parts) > 2:
            raise ValueError(f"no merges lead to token {ranks[b''.join(parts)]}")
    return rules
