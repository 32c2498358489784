"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace

from rowproof.llm import edit_search
from rowproof.llm.conversation_repair import (
    deleted_turns,
    repair_conversations,
    repair_digests,
    repair_summary,
    repaired_turns,
)
from rowproof.llm.edit_search import FINISHED, START, EditSearch
from tests.llm.plain_repair import find_turn_violations, repair
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
)

# The columns after the four inputs deliberately collide with the operator's internal column names.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, run string, repeated string, conversation string"


def create_turns_df(spark, rows: list[tuple]):
    return create_df(
        spark, SCHEMA, *[(*row, "x", "y", None) for row in rows]
    ).repartition(3)


def generate_random_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(f"{conv_id} {count}")
    rows = []
    for turn in range(count):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 9
            + ["user", "system", "tool", "User", "agent", None]
        )
        text = rng.choice(
            [f"Line {turn}."] * 6
            + [f"cut {turn}", "Again!", "Why? \n", "", "\x0b ", " ", None]
        )
        rows += [
            (conv_id, rng.choice([turn] * 9 + [None, turn - 1]), role, text)
        ] * rng.choice([0, 2] + [1] * 9)
    return rows


ROWS = [
    *(
        row
        for conv_id in range(150)
        for row in generate_random_turns(conv_id, conv_id % 13)
    ),
    *generate_random_turns(None, 30),
    *generate_random_turns(500, 400),
    *[(501, 7, "user", "One row, many times.")] * 90,
    *[(502, turn, None, None) for turn in range(20)],
    (503, 0, "user", "Very long. " * 50_000),
]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [(conv_id, *repair(turns)) for conv_id, turns in conversations.items()]


def enumerate_repairs(signature: str, max_insertions: int, prev_role: str = ""):
    """Yield (cost, audit, role initials) for every edit sequence with valid transitions, up to ``max_insertions``."""
    steps = [(3, "I", role, signature) for role in "ua" if max_insertions]
    if not signature:
        yield 0, "", ""
    else:
        code = signature[0]
        penalty = 3 * signature[0].isupper()
        steps.append((4, "D", "", signature[1:]))
        if code != "x":
            steps += [
                (penalty, "K", code.lower(), signature[1:]),
                *((3 + penalty, "R", r, signature[1:]) for r in "ua"),
            ]
    for cost, edit, role, suffix in steps:
        if not role or not prev_role or prev_role + role in ("su", "ua", "au"):
            for suffix_cost, audit, roles in enumerate_repairs(
                suffix, max_insertions - (edit == "I"), role or prev_role
            ):
                yield cost + suffix_cost, edit + audit, role + roles


def test_edit_search_matches_brute_force():
    for signature in (
        "".join(codes)
        for size in range(4)
        for codes in product("suaoSUAx", repeat=size)
    ):
        candidates = enumerate_repairs(signature, len(signature) + 1)
        assert EditSearch(signature).cheapest() == min(
            candidate[:2]
            for candidate in candidates
            if re.fullmatch("(s?(ua)+)?", candidate[2])
        )


def test_chunked_search_matches_full_search():
    rng = random.Random(0)
    for _ in range(300):
        chunks = [
            "".join(rng.choices("uuuaaasoUASx", k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 6))
        ]
        states = edit_search.route(
            list(map(edit_search.crossings, chunks)), START, FINISHED
        )
        chunk_repairs = [
            EditSearch(chunk, goal).cheapest(entry)
            for chunk, (entry, goal) in zip(chunks, pairwise(states))
        ]
        costs, audits = zip(*chunk_repairs)
        assert (sum(costs), "".join(audits)) == EditSearch("".join(chunks)).cheapest()


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (3, "user", "Well?"),
    ]
    rows.append((4, "assistant", "So"))
    repairs = repair_conversations(create_turns_df(spark, [(1, *row) for row in rows]))
    assert collect_sorted_rows(repair_summary(repairs)) == [(1, 1, 0, 1, 1, 2, 10)]
    assert collect_sorted_rows(
        repaired_turns(repairs), "position", "turn", "role", "text", "edit"
    ) == [
        (0, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hi!", "K"),
        (2, None, "assistant", "", "I"),
        (3, 3, "user", "Well?", "K"),
        (4, 4, "assistant", "So", "K"),
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"whole_turns": 8, "run_turns": 3, "fan_in": 50}],
    ids=["whole", "cut"],
)
def test_edge_case_repairs_match_reference_implementation(spark, sizes):
    repairs = repair_conversations(create_turns_df(spark, ROWS), **sizes)
    assert_same_rows(
        collect_sorted_rows(repair_digests(repairs)), expected_digests(ROWS)
    )
    max_chunk_size = repairs.agg(F.max(length(replace("audit", lit("I"))))).first()[0]
    assert max_chunk_size <= sizes.get("whole_turns", 512)


@pytest.mark.parametrize(
    "sizes", [{}, {"whole_turns": 8, "run_turns": 3}], ids=["whole", "cut"]
)
def test_deleted_turns_are_listed_with_reasons(spark, sizes):
    expected = []
    for conv_id, *_, audit, _ in expected_digests(ROWS):
        turns = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in ROWS
            if row_conv_id == conv_id
        ]
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        annotated_turns = zip(
            turns, find_turn_violations(turns), audit.replace("I", ""), strict=True
        )
        expected += [
            (conv_id, *turn, violation or "misplaced")
            for turn, violation, edit in annotated_turns
            if edit == "D"
        ]
    assert {row[-1] for row in expected} == {
        "blank",
        "duplicate",
        "truncated",
        "misplaced",
    }
    assert_same_rows(
        collect_sorted_rows(
            deleted_turns(repair_conversations(create_turns_df(spark, ROWS), **sizes))
        ),
        expected,
    )


def test_supports_string_ids_and_shuffles_short_conversations_once(spark):
    turns = create_df(
        spark,
        "chat string, n int, who string, said string",
        ("c-1", 0, "assistant", "Yes."),
    )
    digests = repair_digests(repair_conversations(turns, "chat", "n", "who", "said"))
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                physical_plan(repair_conversations(turns, *turns.columns)),
                re.M,
            )
        )
        == 1
    )
    assert collect_sorted_rows(digests, "conv_id", "cost", "audit") == [
        ("c-1", 3, "IK")
    ]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(create_turns_df(spark, []))
    assert repair_digests(repairs).isEmpty() and repaired_turns(repairs).isEmpty()
