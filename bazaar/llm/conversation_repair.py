"""Repair of the structure of conversations: which turns to keep, rewrite, delete or add.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. What has been written so far is therefore in one of four states, and every edit leads
from one to another. The cheapest edits are found by divide and conquer: costs from the front and costs
from the back meet in the middle, the best crossing state splits the conversation, and both halves are
solved in the same way. No table of all turns and states is ever kept.

A conversation may be of any length. Turns are numbered across the whole table, and every step works on
blocks of consecutive numbers. Only one letter for each turn comes together in one place, as many as the
list of edits that is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.ordering import with_global_position
from bazaar.session import cut_lineage

#: What each edit costs; a turn that breaks off costs EXTRA more unless it is deleted.
REROLE, DELETE, INSERT, EXTRA = 3, 4, 3, 3
#: Turns whose letters one task puts in order at once.
BLOCK = 4096
_SPACE = r"\x20\x09-\x0D"

# States: nothing written, a system turn, a user's turn, an assistant's turn. The next turn can only be
# a user's or an assistant's, whichever the state asks for; a system turn only comes first.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_ROLES = "sua-"
# One letter for each turn: a to d are sound turns of the roles above, e to h break off, i to l must go.
_LETTERS = "abcdefghijkl"
_NEVER = float("inf")
# Edits: K keeps, D deletes, U and A make it a user's or an assistant's turn, u and a add an empty one before it.
_AUDIT = str.maketrans("UAua", "RRII")


def _moves(letter: str) -> list[list[tuple[int, str, str, int]]]:
    """For each state, the edits that take in a turn: (cost, audit letters, edits, next state).

    At most one turn is worth adding before a turn, and none before one that is deleted.
    """
    kind, role = divmod(_LETTERS.index(letter), 4)
    found = []
    for state in range(4):
        here = [(DELETE, "D", "D", state)]
        for added in ("", _NEXT[state][0]) if kind < 2 else ():
            start = _NEXT[state][1] if added else state
            cost = INSERT * len(added) + EXTRA * kind
            due, after = _NEXT[start]
            if _ROLES[role] == due:
                here.append((cost, "I" * len(added) + "K", added + "K", after))
            elif _ROLES[role] == "s" and start == 0:
                here.append((cost, "I" * len(added) + "K", added + "K", 1))
            here.append((cost + REROLE, "I" * len(added) + "R", added + due.upper(), after))
        found.append(here)
    return found


_MOVES = {letter: _moves(letter) for letter in _LETTERS}
#: Turns that must still be added at the end, by state.
_ENDING = ["", "ua", "a", ""]


@cache
def _after(reached: tuple, turn: str) -> tuple:
    """One step of ``_forward``. Costs count from the least one, so few different vectors occur and each step is worked out once."""
    best = [(_NEVER, 0, "")] * 4
    for (cost, place), moves in zip(reached, _MOVES[turn]):
        if cost < _NEVER:
            for more, audit, _, after in moves:
                best[after] = min(best[after], (cost + more, place, audit))
    order = sorted((place, audit) for cost, place, audit in best if cost < _NEVER)
    least = min(best)[0]
    return tuple((cost - least, order.index((place, audit)) if cost < _NEVER else 0) for cost, place, audit in best)


def _forward(turns: str, start: int) -> tuple:
    """For each state after ``turns``: its cost above the least one, and the place of its edits in the order of audits."""
    reached = tuple((0 if state == start else _NEVER, 0) for state in range(4))
    for turn in turns:
        reached = _after(reached, turn)
    return reached


@cache
def _before(ending: tuple, turn: str) -> tuple[float, tuple]:
    costs = [min(more + ending[after] for more, _, _, after in moves) for moves in _MOVES[turn]]
    return min(costs), tuple(cost - min(costs) for cost in costs)


def _backward(turns: str, ending: tuple) -> tuple[float, tuple]:
    """The least cost to the end, where each state costs ``ending``, and for each state before ``turns`` the cost above it."""
    least = 0
    for turn in reversed(turns):
        more, ending = _before(ending, turn)
        least += more
    return least, ending


def _solve(turns: str, start: int, ending: tuple) -> tuple[list[str], int]:
    """The edits of each turn and the state they end in."""
    edits, halves = [], [(0, len(turns), ending)]
    while halves:  # a stack, not recursion, so that length has no limit
        low, high, ending = halves.pop()
        if high - low == 1:
            _, _, edit, start = min((more + ending[after], audit, edit, after) for more, audit, edit, after in _MOVES[turns[low]][start])
            edits.append(edit)
            continue
        middle = (low + high) // 2
        front, (_, back) = _forward(turns[low:middle], start), _backward(turns[middle:high], ending)
        crossing = min(range(4), key=lambda state: (front[state][0] + back[state], front[state][1]))
        halves += [(middle, high, ending), (low, middle, tuple(0 if state == crossing else _NEVER for state in range(4)))]
    return edits, start


def _repaired(turns: str) -> tuple[list[str], int]:
    ending = tuple(INSERT * len(added) for added in _ENDING)
    edits, state = _solve(turns, 0, ending)
    least, above = _backward(turns, ending)
    return [*edits[:-1], edits[-1] + _ENDING[state]], int(least + above[0])


_remembered = lru_cache(maxsize=100_000)(_repaired)  # most conversations are short, and many have the same letters


def repaired_turns(turns: str) -> tuple[list[str], int]:
    """The cheapest edits of each of ``turns`` (one letter each, one at least) and their cost; of equal costs, the least audit."""
    return (_remembered if len(turns) <= 64 else _repaired)(turns)


class Repair(NamedTuple):
    """``turns``: the repaired conversations; ``conversations``: one row each with faults, cost and audit."""

    turns: DataFrame
    conversations: DataFrame


def _judged(rows: DataFrame) -> DataFrame:
    """Turns with their number in the whole table, their first fault and their letter."""
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    numbered = with_global_position(rows, order, "number").withColumn("digest", F.md5("text"))
    firsts = (numbered.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
              .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("number") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    return (numbered.join(firsts, same, "left").withColumn("fault", fault)
            .withColumn("letter", F.substring(F.lit(_LETTERS), role + kind, F.lit(1)))
            .select("number", "conv_id", "turn", "role", "text", "fault", "letter"))


def _solved(conversations: pd.Series) -> pd.DataFrame:
    """Solve conversations, each given as its blocks of letters; the edits come back in the same blocks."""
    found = []
    for blocks in conversations:
        turns = "".join(blocks)
        edits, cost = repaired_turns(turns)
        roles = [_ROLES[_LETTERS.index(turn) % 4] for turn in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        ends = list(accumulate(map(len, blocks)))
        found.append((illegal, cost, "".join(edits).translate(_AUDIT), [edits[end - len(b):end] for b, end in zip(blocks, ends)]))
    return pd.DataFrame(found, columns=["illegal", "cost", "audit", "edits"])


def repair(conversations: DataFrame) -> Repair:
    """Repair conversations given as (conv_id, turn, role, text); other columns are ignored.

    A conversation's turns are taken by turn, nulls first, then by role and text. A null role or text
    counts as one space, and rows without a conv_id are one conversation. A turn's first fault counts:
    blank, duplicate (role and text came before) or truncated (doesn't end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns are deleted. Roles are told by their first letter; any other role than
    system, user and assistant is rewritten or deleted.

    ``turns`` has conv_id, number, place (both together give the order), role and text. ``conversations``
    has conv_id, gaps (turn numbers that are missing), blank, duplicate, truncated, illegal (neighbours whose
    roles may not follow each other), cost, and audit: K, R, D or I for each turn kept, given another role,
    deleted or inserted. Both are empty for an empty table.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    judged = _judged(conversations.select("conv_id", F.col("turn").cast("long"), space("role"), space("text")))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("number", "letter"))), lambda t: t["letter"])
    blocks = judged.groupBy("conv_id", F.floor(F.col("number") / BLOCK).alias("block")).agg(
        F.min("number").alias("start"), F.array_join(in_order, "").alias("letters"), count("blank"), count("duplicate"), count("truncated"))
    whole = blocks.groupBy("conv_id").agg(
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("start", "letters"))).alias("blocks"))
    solve = F.pandas_udf(_solved, "illegal long, cost long, audit string, edits array<array<string>>")
    solved = cut_lineage(whole.select("*", solve(F.col("blocks.letters")).alias("found")))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = judged.groupBy(F.col("conv_id").alias("_conv")).agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    summary = solved.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    return Repair(_rewritten(judged, solved), summary)


def _rewritten(judged: DataFrame, solved: DataFrame) -> DataFrame:
    """Carry out the edits on the turns."""
    edits = (solved.select(F.explode(F.arrays_zip(F.col("blocks.start").alias("start"), F.col("found.edits").alias("edits"))).alias("block"))
             .select("block.start", F.posexplode("block.edits").alias("place", "edits"))
             .select((F.col("start") + F.col("place")).alias("number"), "edits"))
    added = lambda edit: edit.isin("u", "a")
    role = lambda edit: F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
    written = F.transform(F.split("edits", ""), lambda edit: F.struct(
        edit.alias("edit"), role(edit).alias("role"), F.when(added(edit), "").otherwise(F.col("text")).alias("text")))
    return (judged.join(edits, "number").select("conv_id", "number", F.posexplode(F.filter(written, lambda t: t["edit"] != "D")).alias("place", "t"))
            .select("conv_id", "number", "place", "t.role", "t.text"))


def _digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash sorted lines; of the conversation being read, only the state of its hash is held."""
    current, digest = None, None
    for frame in frames:
        done = []
        for conv, line in zip(frame["conv"], frame["line"]):
            if conv != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["conv", "sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of repaired ``turns``, written ``role:text`` and joined by line breaks.

    A hash takes its text in order, so one task reads a whole conversation, but it never holds it.
    Conversations without turns have no row.
    """
    conv = F.to_json(F.struct("conv_id"))  # also tells apart a null
    lines = (turns.select(conv.alias("conv"), "number", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv").sortWithinPartitions("conv", "number", "place"))
    found = lines.select("conv", "line").mapInPandas(_digested, "conv string, sha256 string")
    return found.select(F.from_json("conv", turns.select("conv_id").schema)["conv_id"].alias("conv_id"), "sha256")
