"""Cheapest edits that give a conversation its proper order of roles.

A proper conversation has an optional system turn, then user and assistant turns in pairs, or no
turn at all.  While reading it, a conversation is in one of four states: ``0`` nothing yet, ``1``
after the system turn, ``2`` after a user turn, ``3`` after an assistant turn.
"""

from __future__ import annotations

from math import inf

import numpy as np

DELETE, INSERT, REROLE, LEFT_TRUNCATED = 2, 5, 1, 5
INITIALS = "sua"
#: The state after a turn of the role that is due.
DUE = (2, 2, 3, 2)
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: Cost of ending in each state.
END = (0, 2 * INSERT, INSERT, 0)
#: A turn's kind is twice the place of its initial in :data:`INITIALS` (3: none of them), plus one if it is truncated.
MUST_GO = 8


def remembered(function):
    """Call ``function`` once for each set of arguments.  Unlike ``functools.cache``, Spark can
    ship the result to a worker with its code."""
    known = {}

    def call(*key):
        if key not in known:
            known[key] = function(*key)
        return known[key]

    return call


@remembered
def edits(after: tuple, kind: int) -> tuple[tuple, list]:
    """Costs of the four states before a turn, given those ``after`` it, and the edits of the turn
    itself as ``(letter, cost, next state)`` for every state."""
    options = [[("D", DELETE, state)] for state in range(4)]
    if kind != MUST_GO:
        extra = LEFT_TRUNCATED * (kind % 2)
        for state in range(4):
            if (kept := KEPT.get((INITIALS[kind // 2:][:1], state))) is not None:
                options[state].append(("K", extra, kept))
            options[state].append(("R", REROLE + extra, DUE[state]))
    costs = [min(cost + after[then] for _, cost, then in own) for own in options]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs), options


@remembered
def before(after: tuple, kind: int) -> tuple[tuple, int]:
    """Costs before a turn, less their smallest, and that smallest cost."""
    costs, _ = edits(after, kind)
    least = min(costs)
    return tuple(c - least for c in costs), least


@remembered
def traced(after: tuple, kind: int, state: int) -> tuple[str, int, int]:
    """``(letters, cost, next state)`` of the cheapest way past a turn, the ASCII-least if several
    cost the same.  Letters are those of inserted turns and then the turn's own."""
    costs, options = edits(after, kind)
    letters, spent = "", 0
    while True:
        choices = [(letter, cost, then) for letter, cost, then in options[state] if cost + after[then] == costs[state]]
        if INSERT + costs[DUE[state]] == costs[state]:
            choices.append(("I", INSERT, DUE[state]))
        letter, cost, state = min(choices)
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, spent, state


def costs_after(kinds: list[int], end: tuple) -> tuple[list[tuple], tuple, int]:
    """Costs after every turn, those before the first, and the constant left out of the latter."""
    after, constant = [end] * len(kinds), 0
    for i in range(len(kinds) - 1, -1, -1):
        after[i] = end
        end, least = before(end, kinds[i])
        constant += least
    return after, end, constant


def speculative_costs(kinds: list[int]) -> np.ndarray:
    """Costs before a chunk's first turn (rows), had the chunk to end in each state (columns)."""
    columns = []
    for state in range(4):
        _, start, constant = costs_after(kinds, tuple(0 if i == state else inf for i in range(4)))
        columns.append(np.array(start) + constant)
    return np.stack(columns, axis=1)


def settle(costs: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """The true costs before each chunk, up to a constant.

    ``costs`` has the speculative costs of the chunks in order, and ``goes_on`` says whether a
    chunk's first conversation lasts beyond it.  Once the columns of a chunk differ only by
    constants, what follows no longer matters.  The others take in the costs of the chunk
    where their reach ends, which doubles the reach in each pass.
    """
    costs, reach = costs.copy(), np.where(goes_on, np.arange(len(costs)) + 1, -1)
    while True:
        least = costs.min(axis=1, keepdims=True)
        same = (costs - least == (costs - least)[:, :, :1]).all(axis=(1, 2))
        rest = np.flatnonzero((reach >= 0) & ~same)
        if not len(rest):
            return (costs - least)[:, :, 0]
        then = reach[rest]
        costs[rest] = (costs[rest][:, :, :, None] + costs[then][:, None, :, :]).min(axis=2)
        reach[rest] = reach[then]
