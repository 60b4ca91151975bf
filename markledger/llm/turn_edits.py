"""Edit lattice for repairing conversation roles: optional system, then alternating user and assistant.

A node is a position between two rows plus the last speaker. Rows are encoded as a *pattern* with one
letter each: ``s``, ``u``, ``a`` or ``o`` for system, user, assistant or any other role, uppercase if
the text is truncated, and ``x`` for a row that must be deleted. ``$`` ends the conversation.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from markledger.llm.auction import Arc, AuctionSolver, Layer, compose_layers

OTHER, UNWANTED, END = "o", "x", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"

# The state is the last speaker. NOBODY is both the initial and the final state.
NOBODY, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; ``truncated`` is added per truncated row not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        are_non_negative_ints = all(
            isinstance(cost, int) and cost >= 0 for cost in astuple(self)
        )
        if not are_non_negative_ints or self.insert < 1:
            raise ValueError(
                "costs must be whole numbers from 0, and that of an insertion from 1"
            )


class Edit(NamedTuple):
    """One edit. ``row`` is zero-based, or None for an insertion. ``role`` is the assigned role, if any."""

    edit: str
    row: int | None
    role: str | None
    cost: int


def _next_state(state: int) -> int:
    return _ASSISTANT if state == _USER else _USER


def _insertion_edit(state: int, costs: EditCosts) -> Edit:
    return Edit(INSERT, None, _ROLES[_next_state(state)], costs.insert)


def _row_transitions(
    letter: str, state: int, costs: EditCosts
) -> list[tuple[int, Edit]]:
    """Return the (target state, edit) options for using a row as the next turn."""
    penalty = costs.truncated if letter.isupper() else 0
    speaker = _next_state(state)
    state_by_letter = {_ROLES[speaker][0]: speaker} | (
        {"s": _SYSTEM} if state == NOBODY else {}
    )
    role_change = (speaker, Edit(REROLE, 0, _ROLES[speaker], costs.rerole + penalty))
    if letter.lower() not in state_by_letter:
        return [role_change]
    return [
        (state_by_letter[letter.lower()], Edit(KEEP, 0, None, penalty)),
        role_change,
    ]


@cache
def _arc_edits(
    letter: str, state: int, costs: EditCosts
) -> list[tuple[int, list[Edit]]]:
    """Return the target state and edits of each arc that consumes one row, in ASCII order of edits.

    An insertion shares an arc with the row that follows it. Two consecutive insertions before a row
    are never optimal, and an insertion before a deletion costs the same after it, which sorts first.
    """
    if letter == END:
        insertion_states = {_SYSTEM: (_SYSTEM, _USER), _USER: (_USER,)}.get(state, ())
        return [
            (
                NOBODY,
                [_insertion_edit(prev_state, costs) for prev_state in insertion_states],
            )
        ]
    arcs = [(state, [Edit(DELETE, 0, None, costs.delete)])]
    if letter != UNWANTED:
        insertion = _insertion_edit(state, costs)
        arcs += [
            (target, [insertion, edit])
            for target, edit in _row_transitions(letter, _next_state(state), costs)
        ]
        arcs += [
            (target, [edit]) for target, edit in _row_transitions(letter, state, costs)
        ]
    return arcs


@cache
def _build_layer(letter: str, costs: EditCosts) -> Layer:
    return [
        [
            Arc(target, sum(edit.cost for edit in edits))
            for target, edits in _arc_edits(letter, state, costs)
        ]
        for state in _STATES
    ]


@lru_cache(maxsize=1 << 12)
def pattern_bridge(pattern: str, costs: EditCosts) -> Layer:
    """Compose the rows of ``pattern`` into a single layer of a coarser lattice."""
    return compose_layers([_build_layer(letter, costs) for letter in pattern])


@lru_cache(maxsize=1 << 14)
def cheapest_edits(pattern: str, start: int, goal: int, costs: EditCosts) -> list[Edit]:
    """Return the minimum-cost edits from state ``start`` to ``goal``, breaking ties by ASCII order."""
    path = AuctionSolver(
        [_build_layer(letter, costs) for letter in pattern], goal
    ).choices_from(start)
    return [
        edit if edit.row is None else edit._replace(row=row)
        for row, (letter, (state, arc_index)) in enumerate(
            zip(pattern, path, strict=True)
        )
        for edit in _arc_edits(letter, state, costs)[arc_index][1]
    ]
