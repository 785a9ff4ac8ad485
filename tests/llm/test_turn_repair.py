"""Conversation repair against a search that keeps whole repaired conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from telecast.llm import turn_repair
from telecast.llm.turn_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, edits int, fault string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                for r in FOLLOWS[state].replace("s", ""):
                    best[r] = min(best.get(r, (10**9,)), (cost + 5, audit + "I", [*out, NAMES[r] + ":"]))
        return best

    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in with_inserts(best).items():
            ways = [(state, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                ways += [(role[0], (cost, audit + "K", [*out, f"{role}:{text}"]))] if role and role[0] in FOLLOWS[state] else []
                ways += [(r, (cost + 1, audit + "R", [*out, f"{NAMES[r]}:{text}"])) for r in FOLLOWS[state].replace("s", "")]
            for r, way in ways:
                after[r] = min(after.get(r, (10**9,)), way)
        best = after
    cost, audit, out = min(way for state, way in with_inserts(best).items() if state in ("", "a"))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(conversations, longest, seed):
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?", "and so", "", " \n", None, "Ends. \t"]
    rows = []
    for conv in [None, *range(conversations)]:
        for turn in range(draw.randint(1, longest)):
            role = ["user", "assistant"][turn % 2] if draw.random() < 0.6 else draw.choice(roles)
            text = f"Turn {draw.randrange(50)}." if draw.random() < 0.6 else draw.choice(texts)
            rows += [(conv, None if draw.random() < 0.05 else turn + draw.choice([0, 0, 3]), role, text)] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


def reported(spark, rows):
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    return {r[0]: tuple(r[1:]) for r in repair_report(repair_turns(frame)).collect()}


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_equals_a_plain_search_whatever_the_segments(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)
    rows = made_up(120, 14, bits)
    want = {conv: plain_repair([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert reported(spark, rows) == want


def test_one_very_long_conversation(spark):
    rows = [(1, t, r, x) for _, t, r, x in made_up(400, 12, 5)]
    rows = [(1, i, r, x) for i, (_, _, r, x) in enumerate(rows)]
    assert reported(spark, rows) == {1: plain_repair([r[1:] for r in rows])}


def test_edits_by_turn(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "What is it?"), (1, 3, "user", "")]
    got = repair_turns(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).orderBy("row")
    assert [(r["fault"], r["edits"], r["roles"]) for r in got.collect()] == [(None, "K", "s"), (None, "R", "u"), (None, "K", "a"), ("blank", "D", "")]


def test_missing_turns_are_inserted_where_that_is_cheapest(monkeypatch):
    steps = [turn_repair.STEPS["a", None]]
    assert turn_repair.EDITS["a", None]["", "a"] == (5, "IK", "ua")
    assert turn_repair.states_after(steps, 0, turn_repair.only(3)) == [3]


def test_no_rows(spark):
    assert reported(spark, []) == {}
