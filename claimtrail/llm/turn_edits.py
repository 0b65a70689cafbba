"""Compute the minimum-cost edits that make a conversation well formed, one turn at a time.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant pairs. This is
modelled as a four-state automaton. A dynamic programming pass runs from the last turn to the first and tracks the
remaining cost from each state. Each turn stores one byte of *backpointers*: the best edit in each state. Following them
from the first turn breaks ties at the earliest edit, giving the lexicographically smallest minimum-cost edit script.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from typing import NamedTuple

# Edit operations, in tie-breaking order.
EDITS = DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_STATES = START, _PROMPTED, _ASKED, _ANSWERED = range(4)
_COMPLETE = (START, _ANSWERED)
# Maps (current state, first letter of the turn's role) to the next state.
_TRANSITIONS = {
    (START, "s"): _PROMPTED,
    (START, "u"): _ASKED,
    (_PROMPTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
# Valid pairs of consecutive roles, by first letter.
LEGAL_PAIRS = frozenset({"su", "ua", "au"})
_POINTER_BITS = 2
_CACHE_SIZE = 2**14


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free, but a `truncated` turn incurs a penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost can be negative, and inserting cannot be free")


class Edit(NamedTuple):
    """A single edit: its operation code, assigned role (if any), cost and resulting state."""

    letter: str
    role: str | None
    cost: int
    state: int


def _candidate_edits(
    state: int, initial: str, fault: str | None, costs: EditCosts
) -> Iterator[Edit]:
    """Yield the edits allowed in `state` for a turn with the given role `initial` and `fault`."""
    expected_role = "assistant" if state == _ASKED else "user"
    yield Edit(DELETE, None, costs.delete, state)
    yield Edit(
        INSERT, expected_role, costs.insert, _TRANSITIONS[state, expected_role[0]]
    )
    if fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if fault == TRUNCATED else 0
        if (state, initial) in _TRANSITIONS:
            yield Edit(KEEP, None, penalty, _TRANSITIONS[state, initial])
        yield Edit(
            REROLE,
            expected_role,
            costs.rerole + penalty,
            _TRANSITIONS[state, expected_role[0]],
        )


@lru_cache(_CACHE_SIZE)
def closing_edits(state: int, costs: EditCosts) -> tuple[Edit, ...]:
    """Return the insertions needed to complete a conversation that ends in `state`."""
    if state in _COMPLETE:
        return ()
    insertion = next(
        edit
        for edit in _candidate_edits(state, "", None, costs)
        if edit.letter == INSERT
    )
    return insertion, *closing_edits(insertion.state, costs)


@lru_cache(_CACHE_SIZE)
def closing_costs(costs: EditCosts) -> tuple[int, ...]:
    """Return the cost of completing the conversation from each state when no turns remain."""
    return tuple(
        sum(edit.cost for edit in closing_edits(state, costs)) for state in _STATES
    )


@lru_cache(_CACHE_SIZE)
def step_back(
    after: tuple[int, ...], initial: str, fault: str | None, costs: EditCosts
) -> tuple[tuple[int, ...], int]:
    """Return the remaining costs before a turn and its backpointers, given the remaining costs `after` it.

    Only the cost differences between states matter. These take few distinct values, so nearly every call is a cache hit.
    """
    best = [(float("inf"), "")] * len(_STATES)
    # An insertion changes state without consuming the turn, and an optimal chain of insertions never revisits a state.
    for state in [*_STATES] * len(_STATES):
        best[state] = min(
            (
                edit.cost
                + (best[edit.state][0] if edit.letter == INSERT else after[edit.state]),
                edit.letter,
            )
            for edit in _candidate_edits(state, initial, fault, costs)
        )
    pointers = sum(
        EDITS.index(op) << _POINTER_BITS * state for state, (_, op) in enumerate(best)
    )
    return tuple(cost - min(best)[0] for cost, _ in best), pointers


@lru_cache(_CACHE_SIZE)
def follow(
    state: int, pointers: int, initial: str, fault: str | None, costs: EditCosts
) -> tuple[Edit, ...]:
    """Follow a turn's backpointers from `state`, returning any preceding insertions and then the turn's own edit."""
    op = EDITS[(pointers >> _POINTER_BITS * state) % len(EDITS)]
    edit = next(
        edit
        for edit in _candidate_edits(state, initial, fault, costs)
        if edit.letter == op
    )
    return (
        (edit, *follow(edit.state, pointers, initial, fault, costs))
        if op == INSERT
        else (edit,)
    )
