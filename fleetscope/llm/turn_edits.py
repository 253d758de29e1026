"""The cheapest edits that make a sequence of turns an orderly conversation.

Orderly: nothing at all, or pairs of user and assistant, with a system turn in
front or not. A conversation is then in one of four states, and edits lead from
state to state. Costs add up along the way, so a run of turns is summed up by
the least cost between every two states, however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence

START, RULED, ASKED, ANSWERED = range(4)
#: Where a turn leads from each state, by the initial of its role.
NEXT = {"s": {START: RULED}, "u": {START: ASKED, RULED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}, "x": {}}
#: The role that an inserted or renamed turn takes in each state.
EXPECTED = ("user", "user", "assistant", "user")
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: What is missing behind the last turn, from each state: how many insertions.
CLOSING = (0, 2, 1, 0)

FAULTS = ("fine", "blank", "duplicate", "truncated")
#: For each state, the states that can follow with their cost and the edits that lead there.
Step = dict[int, dict[int, tuple]]


def after(state: int) -> int:
    """The state behind an inserted or renamed turn."""
    return NEXT[EXPECTED[state][0]][state]


def turn_step(initial: str, fault: str) -> Step:
    """What one turn can do: up to two insertions, then the turn kept, renamed or deleted."""
    step: Step = {}
    for first in range(4):
        found: dict[int, tuple] = {}
        state, cost, edits = first, 0, ""
        for _ in range(3):
            options = [(state, DELETE_COST, "D")]
            if fault not in ("blank", "duplicate"):
                flaw = TRUNCATED_COST if fault == "truncated" else 0
                options.append((after(state), REROLE_COST + flaw, "R"))
                if state in NEXT[initial]:
                    options.append((NEXT[initial][state], flaw, "K"))
            for target, more, edit in options:
                found[target] = min(found.get(target, (99, "")), (cost + more, edits + edit))
            state, cost, edits = after(state), cost + INSERT_COST, edits + "I"
        step[first] = found
    return step


#: One letter for each initial and fault, so that a run of turns is a short text.
CODES = {chr(65 + 4 * i + k): (initial, fault) for i, initial in enumerate("suax") for k, fault in enumerate(FAULTS)}
TURN_STEPS = {code: turn_step(*kind) for code, kind in CODES.items()}


def forward(steps: Sequence[Step], first: int) -> dict[int, tuple[int, int]]:
    """For every state that the steps lead to: the least cost, and the rank of its edits in ASCII order.

    Equally cheap ways are told apart by the earlier rank, then by the last edits.
    No edits are kept: those to two states first differ where their ranks do.
    """
    reached = {first: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for target, (more, edits) in step[state].items():
                way = (cost + more, rank, edits)
                if target not in best or way < best[target]:
                    best[target] = way
        order = sorted(way[1:] for way in best.values())
        reached = {target: (way[0], order.index(way[1:])) for target, way in best.items()}
    return reached


def backward(steps: Sequence[Step], last: int) -> dict[int, int]:
    """The least cost from every state to ``last`` through the steps."""
    left = {last: 0}
    for step in reversed(steps):
        costs = {s: [more + left[t] for t, (more, _) in ways.items() if t in left] for s, ways in step.items()}
        left = {s: min(c) for s, c in costs.items() if c}
    return left


def crossings(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """The states before, between and after the steps, on the cheapest way; the ASCII-least edits win ties.

    Hirschberg's method: costs from the front and from the back meet in the middle,
    the best crossing there is fixed, and both halves are solved alike. Only
    four costs a side are held at any time.
    """
    states = [first] * len(steps) + [last]
    open_runs = [(0, len(steps))]
    while open_runs:
        lo, hi = open_runs.pop()
        if hi - lo < 2:
            continue
        middle = (lo + hi) // 2
        front, back = forward(steps[lo:middle], states[lo]), backward(steps[middle:hi], states[hi])
        states[middle] = min(front.keys() & back.keys(), key=lambda s: (front[s][0] + back[s], front[s][1]))
        open_runs += [(lo, middle), (middle, hi)]
    return states


def summed_up(steps: Sequence[Step]) -> Step:
    """A run of steps as one step, with ranks in place of edits."""
    return {first: forward(steps, first) for first in range(4)}


def best_end(step: Step) -> int:
    """The state in which a whole conversation best ends, with what is then missing counted."""
    ends = step[START]
    return min(ends, key=lambda s: (ends[s][0] + CLOSING[s] * INSERT_COST, ends[s][1]))
