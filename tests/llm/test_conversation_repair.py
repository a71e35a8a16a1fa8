"""Repair of conversations against a search through all edits. The chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

from bazaar.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, first long"
SOUND, TRUNCATED, BAD = range(3)


def cheapest(turns):
    """(cost, audit) over all ways to edit ``turns``, pairs of a role's initial and a kind."""
    best = (4 * len(turns), "D" * len(turns))

    def go(at, roles, cost, audit, added):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if added < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, audit + "I", added + 1)
        if at < len(turns):
            role, kind = turns[at]
            go(at + 1, roles, cost + 4, audit + "D", 0)
            if kind != BAD:
                go(at + 1, roles + role, cost + 3 * kind, audit + "K", 0)
                for other in "ua":
                    go(at + 1, roles + other, cost + 3 * kind + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def solved(turns):
    letters = "".join("abcdefghijkl"["sua-".index(role) + 4 * kind] for role, kind in turns)
    edits, cost = repair.repaired_turns(letters)
    return cost, re.sub("[ua]", "I", "".join(edits).translate(str.maketrans("UA", "RR")))


def test_edits_are_the_cheapest_and_of_those_the_least():
    draw, kinds = random.Random(3), list(itertools.product("sua-", range(3)))
    cases = [c for n in (1, 2) for c in itertools.product(kinds, repeat=n)] + [draw.choices(kinds[:9], k=draw.randint(3, 6)) for _ in range(150)]
    for turns in cases:
        assert solved(turns) == cheapest(turns), turns


def test_long_conversations_are_solved_like_short_ones():
    pair = [("u", SOUND), ("a", SOUND)]
    assert solved([("s", SOUND), *pair * 30_000, ("u", SOUND)]) == (3, "K" * 60_002 + "I")
    assert solved([*pair * 100, ("u", BAD), *pair * 100]) == (4, "K" * 200 + "D" + "K" * 200)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello.", 0), (1, 1, "user", "Hello.", 0), (1, 3, "assistant", "Hi", 0),
        (2, 5, "assistant", "Yes!", 0), (2, None, "user", "Really?", 0),
        (3, 0, "user", " \t\n", 0), (3, 1, None, None, 0), (3, 1, "tool", "", 0),
        (None, 0, "user", "Nobody's turn.", 0),
    ]
    turns, found = repair.repair(spark.createDataFrame([(*r[:4], "mine", r[4]) for r in rows], SCHEMA))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 3, 0, 0, 2, 12, "DDD"), None: (0, 0, 0, 0, 0, 3, "KI")}
    lines = {}
    for r in turns.orderBy("conv_id", "number", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {None: ["user:Nobody's turn.", "assistant:"], 1: ["system:Be kind.", "user:Hello.", "assistant:Hi"], 2: ["user:Really?", "assistant:Yes!"]}
    assert {r.conv_id: r.sha256 for r in repair.digests(turns).collect()} == {
        conv: hashlib.sha256("\n".join(x).encode()).hexdigest() for conv, x in lines.items()}


def test_conversation_over_many_blocks_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", 7)
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None, None) for i in range(100) if i != 50]
    turns, found = repair.repair(spark.createDataFrame(rows, SCHEMA))
    row = found.first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 3, "K" * 50 + "IK" + "K" * 48)
    assert [r.text for r in turns.orderBy("number", "place").collect()] == [f"Turn {i}." if i != 50 else "" for i in range(100)]
    turns, found = repair.repair(spark.createDataFrame([], SCHEMA))
    assert turns.count() == found.count() == repair.digests(turns).count() == 0
