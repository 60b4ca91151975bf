"""Tests for conversation repair. All chat turns are synthetic and their defects are deliberate."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from markledger.llm.auction import Arc, AuctionSolver, compose_layers
from markledger.llm.conversations import ConversationRepair
from markledger.llm.turn_edits import END, NOBODY, EditCosts, cheapest_edits
from markledger.storage import land
from tests.llm.support import to_multiset, physical_plan, generate_text

CONFLICTING_COLUMNS = (
    "conversation",
    "block",
    "last",
    "rows",
    "edits",
    "start",
    "position",
    "odd.name",
)
SPEAKERS = ("user", "assistant")
EDGE_CASE_TEXTS = ["ok.\n ", " \t", None]


def make_turns(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return land(
        turns_df.repartition(3).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
        ),
        "turns",
    )


def brute_force_min_cost_edits(rows, costs=EditCosts()):
    """Find the cheapest repair of ``(role, text, fault)`` rows, breaking ties lexicographically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, turns
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        candidates = [(costs.insert, "I", 0, [(new_role, "")]) for new_role in SPEAKERS]
        for role, text, fault in rows[position : position + 1]:
            candidates.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                candidates.append((penalty, "K", 1, [(role, text)]))
                candidates += [
                    (costs.rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in SPEAKERS
                ]
        for edit_cost, edit, step, new_turns in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + step,
                    (*turns, *new_turns),
                ),
            )


def expected_repairs(rows):
    """Yield the expected report and repaired turns for each conversation, computed without Spark."""
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(key=lambda row: (str(row[0]), row[1] is not None, row[1], *row[2:]))
    for conv_id, conv_rows in groupby(normalized, key=lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*conv_rows)
        messages, faults = list(zip(roles, texts)), []
        for i, text in enumerate(texts):
            last_char = "".join(re.findall(r"[^\x20\x09-\x0D]", text)[-1:])
            flags = (not last_char, messages[i] in messages[:i], last_char not in ".!?")
            has_fault = dict(zip(("blank", "duplicate", "truncated"), flags))
            faults.append(next(filter(has_fault.get, has_fault), None))
        cost, edit_script, turns = brute_force_min_cost_edits(
            list(zip(roles, texts, faults))
        )
        distinct_numbers = set(turn_numbers) - {None}
        report = (
            conv_id,
            (
                min(
                    max(distinct_numbers)
                    - min(distinct_numbers)
                    + 1
                    - len(distinct_numbers),
                    2**63 - 1,
                )
                if distinct_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)),
            cost,
            edit_script,
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
        )
        yield report, [(conv_id, i, *turn) for i, turn in enumerate(turns)]


def generate_malformed_rows(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    return [
        (
            conv_id,
            rng.choice([n, n, n, n, n + 1, 2 * n, None]),
            rng.choice(roles),
            rng.choice(
                [f"{rng.randrange(3 * length)}{rng.choice('...!?,')}"] * 9
                + EDGE_CASE_TEXTS
            ),
        )
        for conv_id, length in enumerate(lengths)
        for n in range(length)
    ]


def test_auction_finds_lexicographically_first_shortest_path():
    rng = random.Random(12)
    for _ in range(300):
        layers = [
            [
                [Arc(rng.randrange(3), rng.randrange(4)) for _ in range(2)]
                for _ in range(3)
            ]
            for _ in range(rng.randint(2, 6))
        ]
        paths = [(math.inf, ())]
        for choices in product(range(2), repeat=len(layers)):
            state = total = 0
            for layer, choice in zip(layers, choices):
                state, total = (
                    layer[state][choice].target,
                    total + layer[state][choice].cost,
                )
            paths += [(total, choices)] * (state == 1)
        cost, choices = min(paths)
        solver = AuctionSolver(layers, goal=1)
        assert solver.cost_from(0) == cost
        if choices:
            shortest_path = solver.choices_from(0)
            assert tuple(arc for _, arc in shortest_path) == choices
            mid = len(layers) // 2
            composed_solver = AuctionSolver(
                [compose_layers(layers[:mid]), compose_layers(layers[mid:])], goal=1
            )
            assert composed_solver.choices_from(0)[1][0] == shortest_path[mid][0]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(4, 9, insert=1, truncated=0)])
def test_all_short_patterns_match_brute_force(costs):
    for pattern in (
        pattern for n in range(5) for pattern in product("suaoUAx", repeat=n)
    ):
        faults = (
            "blank" if c == "x" else "truncated" if c.isupper() else None
            for c in pattern
        )
        rows = [(letter.lower(), "", fault) for letter, fault in zip(pattern, faults)]
        edits = cheapest_edits("".join(pattern) + END, NOBODY, NOBODY, costs)
        actual = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
        assert actual == brute_force_min_cost_edits(rows, costs)[:2], pattern


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi!\n"),
        (7, 5, "user", " "),
        (7, 6, "assistant", "And then"),
        (7, 7, "user", "Bye."),
    ]
    repair = ConversationRepair(
        make_turns(spark, rows), EditCosts(rerole=2, delete=4, insert=3)
    )
    assert [row[2:] for row in repair.edits().orderBy("order").collect()] == [
        ("K", 0, None, 0, "system", "Be brief."),
        ("K", 0, None, 1, "user", "Hello?"),
        ("D", 4, "duplicate", 1, "user", "Hello?"),
        ("I", 3, None, None, "assistant", ""),
        ("K", 0, None, 2, "user", "Hi!\n"),
        ("D", 4, "blank", 5, "user", " "),
        ("D", 4, "truncated", 6, "assistant", "And then"),
        ("R", 2, None, 7, "assistant", "Bye."),
    ]
    # KKDRDDKI has the same cost but loses the tie-break on ASCII order.
    assert repair.report().first()[:-1] == (7, 2, 1, 1, 1, 3, 17, "KKDIKDDR")


def test_short_and_long_conversations_match_brute_force(spark):
    rows = generate_malformed_rows(
        1, [n % 12 + 1 for n in range(150)] + [16, 17, 64, 61]
    )
    repair = ConversationRepair(make_turns(spark, rows), block_rows=4)
    expected_reports, expected_turns = zip(*expected_repairs(rows))
    assert to_multiset(repair.report()) == to_multiset(expected_reports)
    assert to_multiset(repair.turns()) == to_multiset(
        turn for conv_turns in expected_turns for turn in conv_turns
    )
    assert repair._long_blocks.agg(F.max(F.size("rows"))).first()[0] == 4


def test_short_conversation_text_is_not_sent_to_python_udf(spark):
    rows = generate_malformed_rows(2, range(1, 12))
    report_df = ConversationRepair(make_turns(spark, rows)).report()
    (udf_node,) = re.findall(r"(?:EvalPython|MapInArrow) .*", physical_plan(report_df))
    assert udf_node.startswith(
        "EvalPython [apply(concat_ws(, zip_with("
    ), "only the pattern is sent"
    assert to_multiset(report_df) == to_multiset(
        expected for expected, _ in expected_repairs(rows)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 3, "user", "Who?"),
        (None, None, "system", "Obey."),
        (1, -(2**63), "user", generate_text("long", 200_000) + "?"),
        (1, 2**63 - 1, "assistant", "😀\x00!"),
        (2, None, "user", "No turn."),
        (3, 0, "system", "Alone."),
        *[(4, 0, "user", "Again.")] * 40,
        *[(None, n, "assistant", f"{n}.") for n in range(4, 40)],
    ]
    report_df = ConversationRepair(make_turns(spark, rows)).report()
    assert to_multiset(report_df) == to_multiset(
        expected for expected, _ in expected_repairs(rows)
    )


def test_handles_empty_input(spark):
    repair = ConversationRepair(make_turns(spark, []))
    assert repair.report().collect() == repair.turns().collect() == []


def test_rejects_invalid_costs():
    for costs in ({"insert": 0}, {"delete": -1}, {"rerole": 0.5}):
        with pytest.raises(ValueError):
            EditCosts(**costs)
