"""Pure-Python reference implementation of conversation repair, using dynamic programming over whole conversations."""

from __future__ import annotations

import hashlib
from itertools import pairwise

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_turn_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        stripped = text.rstrip(_WHITE_SPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def _find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum-cost (cost, audit, lines), solving each suffix backwards for every preceding role."""

    def prepend_turn(
        prev_role: str, role: str, text: str, cost: int, edit: str, suffix_repairs: dict
    ) -> list[tuple]:
        if (
            not role
            or role[0] not in _ALLOWED_NEXT_ROLES[prev_role]
            or role[0] not in suffix_repairs
        ):
            return []
        suffix_cost, audit, lines = suffix_repairs[role[0]]
        return [(cost + suffix_cost, edit + audit, (f"{role}:{text}", *lines))]

    def with_insertions(best: dict) -> dict:
        for prev_role in list(_ALLOWED_NEXT_ROLES) * 2:
            candidates = [
                candidate
                for role in ("user", "assistant")
                for candidate in prepend_turn(prev_role, role, "", 3, "I", best)
            ]
            if candidates:
                best[prev_role] = min(*candidates, best.get(prev_role, candidates[0]))
        return best

    suffix_repairs = with_insertions({"": (0, "", ()), "a": (0, "", ())})
    for (_, role, text), violation in reversed(
        list(zip(turns, find_turn_violations(turns)))
    ):
        best, penalty = {}, 3 * (violation == "truncated")
        for prev_role, (suffix_cost, audit, lines) in suffix_repairs.items():
            candidates = [(4 + suffix_cost, "D" + audit, lines)]
            if violation in (None, "truncated"):
                candidates += prepend_turn(
                    prev_role, role, text, penalty, "K", suffix_repairs
                )
                candidates += [
                    candidate
                    for new_role in ("user", "assistant")
                    for candidate in prepend_turn(
                        prev_role, new_role, text, 3 + penalty, "R", suffix_repairs
                    )
                ]
            best[prev_role] = min(candidates)
        suffix_repairs = with_insertions(best)
    return suffix_repairs[""]


def repair(rows: list[tuple]) -> tuple:
    """Repair (turn, role, text) rows; return gap, violation and invalid transition counts, cost, audit and digest."""
    turns = [(turn, role or "", text or "") for turn, role, text in rows]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    violations = find_turn_violations(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(turns)
    )
    cost, audit, lines = _find_min_cost_repair(turns)
    violation_counts = map(violations.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *violation_counts,
        invalid_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
