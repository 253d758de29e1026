"""Conversation repair against exhaustive search, and whole reports against a plain loop. All turns are made up."""

import random
import re
from hashlib import sha256

import pytest

from fleetscope.llm import conversations as C
from fleetscope.llm import turn_edits as E

SCHEMA = "conv_id long, turn long, role string, text string"
LETTER = {kind: code for code, kind in E.CODES.items()}


def cheapest(turns):
    """Cost and edits of (initial, fault) turns, by trying every way with up to two insertions in each gap."""
    best = (99, "")

    def go(i, roles, cost, edits):
        nonlocal best
        if cost > best[0]:
            return
        for gap in ("", "u", "a", "ua", "au"):
            more, before, spent = roles + gap, edits + "I" * len(gap), cost + 2 * len(gap)
            if i == len(turns):
                if re.fullmatch("(s?(ua)+)?", more):
                    best = min(best, (spent, before))
                continue
            initial, fault = turns[i]
            go(i + 1, more, spent + 3, before + "D")
            if fault not in ("blank", "duplicate"):
                flaw = fault == "truncated"
                go(i + 1, more + initial, spent + flaw, before + "K")
                for role in "ua":
                    go(i + 1, more + role, spent + 2 + flaw, before + "R")

    go(0, "", 0, "")
    return best


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_cheapest_and_first(seed):
    draw = random.Random(seed)
    turns = [(draw.choice("suuaax"), draw.choice(("fine",) * 4 + E.FAULTS)) for _ in range(seed % 5)]
    cost, edits = C._solved("".join(LETTER[t] for t in turns), None, None, None)
    assert (cost, "".join(letters for _, letters in edits)) == cheapest(turns)


def plain_report(rows):
    """The report of one conversation, with whole audits kept for every state."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    ways, seen, counts, initials = {"": (0, "", ())}, set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []

    def with_insertions():
        for _ in range(3):
            for last, (cost, edits, out) in list(ways.items()):
                for role in ("user", "assistant"):
                    if role[0] in follows[last]:
                        ways[role[0]] = min(ways.get(role[0], (10**9,)), (cost + 2, edits + "I", (*out, f"{role}:")))

    for _, _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        initials.append(role[:1])
        if fault:
            counts[fault] += 1
        with_insertions()
        before, ways = ways, {}
        for last, (cost, edits, out) in before.items():
            options = [(last, 3, "D", ())]
            if fault not in ("blank", "duplicate"):
                flaw = fault == "truncated"
                options += [(role[:1], flaw, "K", (f"{role}:{text}",))] if role and role[0] in follows[last] else []
                options += [(r[0], 2 + flaw, "R", (f"{r}:{text}",)) for r in ("user", "assistant") if r[0] in follows[last]]
            for state, more, edit, line in options:
                ways[state] = min(ways.get(state, (10**9,)), (cost + more, edits + edit, out + line))
    with_insertions()
    cost, edits, out = min(ways[s] for s in ("", "a") if s in ways)
    turns = {r[1] for r in rows if r[1] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *counts.values(), illegal, cost, edits, sha256("\n".join(out).encode()).hexdigest())


def made_up_turns():
    """Short conversations with every fault, one of 700 turns, a null id, null turns, repeated rows and a very long text."""
    draw, rows = random.Random(3), []
    for conv in [*range(40), None]:
        for turn in range(700 if conv == 7 else draw.randint(1, 8)):
            role = draw.choice(("user", "assistant", "user", "assistant", "system", "tool", None))
            text = draw.choice((f"Is it {turn}?", f"It is {turn}.", "Yes.", "cut off", " \n", None, "ends. \t"))
            rows += [(conv, draw.choice((turn, turn, turn + 3, None)), role, text)] * draw.choice((1, 1, 1, 2))
    return rows + [(50, 0, "user", "long " * 60_000), (50, 1, "assistant", "Ünïcode 😀!")]


@pytest.mark.parametrize(("piece_bits", "joined"), [(8, 4096), (2, 4096), (2, 6)])
def test_reports_equal_a_plain_loop(spark, monkeypatch, piece_bits, joined):
    """Small pieces make one conversation as long, in pieces, as a huge one."""
    monkeypatch.setattr(C, "PIECE_BITS", piece_bits)
    monkeypatch.setattr(C, "JOINED_PIECES", joined)
    rows = made_up_turns()
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' AS piece", "'own' AS codes", "1 AS _id", "2 AS cost")
    expected = {conv: plain_report([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert {r[0]: tuple(r[1:]) for r in C.repair_report(frame).collect()} == expected


def test_repaired_turns_alternate(spark):
    assert C.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    for row in C.repaired(spark.createDataFrame(made_up_turns(), SCHEMA).where("conv_id < 7")).groupBy("conv_id").agg(
        {"turns": "collect_list"}
    ).collect():
        if len(row[1]) == 1:
            roles = "".join(t.role[0] for t in row[1][0] if t.edit != "D")
            assert re.fullmatch("(s?(ua)+)?", roles)
