"""Iterative-deepening A* search for the minimum-cost edits that give a run of turns a valid role order.

A valid conversation's role initials match ``(s?(ua)+)?``, which a four-state automaton accepts. The search operates
on a run's *signature*, one character per turn: the role initial ``s``, ``u`` or ``a``, or ``o`` for any other role;
the uppercase form for a truncated turn; and ``x`` for a turn that must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

# Automaton states. The last run of a conversation has the goal FINISHED, which any accepting state satisfies.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
GOALS = (*STATES, FINISHED)
UNUSABLE = "x"

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3
INFINITE_COST = 2**60

# For each entry state of a run, the reachable (goal, cost) pairs, in ASCII order of their audits.
Transitions = Sequence[Sequence[tuple[int, int]]]


def _cost_lower_bounds(signature: str) -> list[int]:
    """Return, for each position, a lower bound on the cost of repairing the remaining turns.

    The bound is the unavoidable cost of unusable and truncated turns, plus one edit for each pair in a maximum set of
    disjoint adjacent pairs with conflicting roles.
    """
    fixed_cost = 0
    conflict_cost = 0
    prev_conflict_cost = 0
    next_code = None
    bounds = [0]
    for code in reversed(signature):
        if code == UNUSABLE:
            fixed_cost += DELETE_COST
        else:
            fixed_cost += TRUNCATED_COST * code.isupper()
            repair_cost = 0
            if next_code and (code + next_code).lower() not in ("su", "ua", "au"):
                net_delete_cost = DELETE_COST - TRUNCATED_COST * (
                    code.isupper() or next_code.isupper()
                )
                repair_cost = min(INSERT_COST, REROLE_COST, net_delete_cost)
            conflict_cost, prev_conflict_cost, next_code = (
                max(conflict_cost, repair_cost + prev_conflict_cost),
                conflict_cost,
                code,
            )
        bounds.append(fixed_cost + conflict_cost)
    return bounds[::-1]


class EditSearch:
    """IDA* search over one run for one goal. The transposition table is reused across entry states."""

    def __init__(self, signature: str, goal: int = FINISHED):
        self._signature, self._goal = signature, goal
        self._accepting = (START, AFTER_ASSISTANT) if goal == FINISHED else (goal,)
        # Transposition table: the smallest budget not yet ruled out for each position and state.
        self._needed = [
            [
                INFINITE_COST if state > goal and goal < AFTER_USER else lower_bound
                for state in STATES
            ]
            for lower_bound in _cost_lower_bounds(signature)
        ]

    def _edits(self, position: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Yield (edit initial, cost, next position, next state) for each possible edit, in ASCII order.

        An inserted turn belongs to the run of the next turn, so only the last run may end with an insertion.
        """
        expected_role, next_state = (
            ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
        )
        code = self._signature[position : position + 1]
        if code:
            yield "D", DELETE_COST, position + 1, state
        if code or self._goal == FINISHED:
            yield "I", INSERT_COST, position, next_state
        if code and code != UNUSABLE:
            penalty = TRUNCATED_COST * code.isupper()
            if code.lower() == expected_role:
                yield "K", penalty, position + 1, next_state
            elif code.lower() == "s" and state == START:
                yield "K", penalty, position + 1, AFTER_SYSTEM
            if code.lower() != expected_role:
                yield "R", REROLE_COST + penalty, position + 1, next_state

    def _first_path(self, entry: int, bound: int) -> str | None:
        """Search depth-first for the first accepting path within ``bound``, raising the lower bounds of failed states."""
        lower_bounds = self._needed
        path = [("", bound, 0, entry)]
        while path:
            _, budget, position, state = path[-1]
            if position == len(self._signature) and state in self._accepting:
                return "".join(step[0] for step in path)
            min_cost = INFINITE_COST
            for edit, cost, next_position, next_state in self._edits(position, state):
                min_cost = min(min_cost, cost + lower_bounds[next_position][next_state])
                if min_cost <= budget:
                    path.append((edit, budget - cost, next_position, next_state))
                    break
            else:
                lower_bounds[position][state] = min_cost
                path.pop()
        return None

    def cheapest(self, entry: int = START) -> tuple[int, str] | None:
        """Return the minimum cost and its audit, breaking ties by ASCII order, or None if the goal is unreachable."""
        # Any reachable goal can be reached with at most two insertions plus deleting every turn.
        max_cost = 2 * INSERT_COST + DELETE_COST * len(self._signature)
        while (bound := self._needed[0][entry]) <= max_cost:
            if (audit := self._first_path(entry, bound)) is not None:
                return bound, audit
        return None


def crossings(signature: str) -> Transitions:
    """Compute a run's state transitions and their costs, which suffice to combine it with the other runs."""
    searches = {goal: EditSearch(signature, goal) for goal in GOALS}
    transitions = []
    for entry in STATES:
        reachable = [
            (best[1], goal, best[0])
            for goal, search in searches.items()
            if (best := search.cheapest(entry))
        ]
        transitions.append([(goal, cost) for _, goal, cost in sorted(reachable)])
    return transitions


def _compose_transitions(first: Transitions, second: Transitions) -> Transitions:
    """Compose two runs' transitions.

    The audits of a non-final run are prefix-free, so combined audits sort by the first run, then by the second.
    """
    transitions = []
    for entry in STATES:
        min_costs: dict[int, int] = {}
        for mid_state, first_cost in first[entry]:
            for goal, second_cost in second[mid_state] if mid_state != FINISHED else ():
                if first_cost + second_cost < min_costs.get(goal, INFINITE_COST):
                    min_costs.pop(goal, None)
                    min_costs[goal] = first_cost + second_cost
        transitions.append(list(min_costs.items()))
    return transitions


def _suffix_transitions(runs: Sequence[Transitions]) -> list[Transitions]:
    return list(
        accumulate(
            reversed(runs), lambda suffix, run: _compose_transitions(run, suffix)
        )
    )[::-1]


def chained(runs: Sequence[Transitions]) -> Transitions:
    """Compose the transitions of consecutive runs into those of a single run."""
    return _suffix_transitions(runs)[0]


def route(runs: Sequence[Transitions], entry: int, goal: int) -> list[int]:
    """Return each run's entry state on the optimal path from ``entry`` to ``goal``, followed by the goal."""
    states = [entry]
    for run, suffix in zip(runs, _suffix_transitions(runs)[1:]):
        remaining_cost = {
            state: dict(suffix[state]).get(goal, INFINITE_COST) for state in STATES
        }
        states.append(
            min(
                run[states[-1]],
                key=lambda edge: edge[1] + remaining_cost.get(edge[0], INFINITE_COST),
            )[0]
        )
    return [*states, goal]
