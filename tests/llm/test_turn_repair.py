"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from shardpress.llm import turn_repair
from shardpress.llm.turn_repair import COSTS, cheapest_edits

TURNS = "conv_id long, turn int, role string, text string, digest string, symbol int"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def next_speaker(initials):
    return "a" if initials.endswith("u") else "u"


def search(symbols, initials="", cost=0, audit="", limit=10**9):
    """The least (cost, edits), trying every edit of every turn, with at most two turns inserted at once."""
    if cost > limit:
        return limit + 1, ""
    found = []
    if not symbols and re.fullmatch("(s?(ua)+)?", initials):
        found.append((cost, audit))
    if not audit.endswith("II"):
        found.append(search(symbols, initials + next_speaker(initials), cost + 3, audit + "I", limit))
    if symbols:
        symbol, rest = symbols[0], symbols[1:]
        found.append(search(rest, initials, cost + 4, audit + "D", limit))
        if symbol != "x":
            extra, role = 3 * symbol.isupper(), symbol.lower()
            if role == next_speaker(initials) or role == "s" and not initials:
                found.append(search(rest, initials + role, cost + extra, audit + "K", limit))
            found.append(search(rest, initials + next_speaker(initials), cost + extra + 3, audit + "R", limit))
    return min(found, default=(limit + 1, ""))


def test_edits_are_the_cheapest_and_first(spark):
    for length in range(4):
        for symbols in map("".join, product("suaoSUAOx", repeat=length)):
            assert cheapest_edits(symbols) == search(symbols, limit=4 * length)[1], symbols


def test_long_runs():
    """A run's cost is that of the same turns taken one by one."""
    for symbols in ("u" * 1000, "s" + "a" * 333, "x" * 77 + "U" * 5 + "ua" * 40, "o" * 64):
        costs = turn_repair.ENDING
        for symbol in reversed(symbols):
            costs = turn_repair._before(symbol, 1, costs)
        edits = cheapest_edits(symbols)
        kept = iter(symbols)
        paid = sum(COSTS[e] + (3 if e != "I" and next(kept).isupper() and e != "D" else 0) for e in edits)
        assert paid == costs[turn_repair.START] and len(edits.replace("I", "")) == len(symbols)


def report(spark, conversations):
    rows = [(c, i if isinstance(i, int) else None, role, text, "kept", 7)
            for c, turns in conversations.items() for i, role, text in turns]
    edits = turn_repair.repair_turns(spark.createDataFrame(rows, TURNS))
    return {r.conv_id: r for r in turn_repair.report_repairs(edits).collect()}, edits.collect()


def test_faults_and_repaired_turns(spark):
    # All turns are made up for the test.
    conversations = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (1, "user", "Hi."), (3, "assistant", "so"), (3, "assistant", "so")],
        3: [(4, "assistant", "Yes. \t\n")],
        4: [(0, None, None), ("no number", "user", "\x0b \r"), (9, "tool", "42.")],
        None: [(0, "system", "Be kind."), (1, "user", "Ok?"), (2, "assistant", "Fine.")],
    }
    found, edits = report(spark, conversations)
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 2, 1, 2, 11, "KDKD"), 3: (0, 0, 0, 0, 0, 3, "IK"),
                      4: (8, 2, 0, 0, 2, 12, "DDD"), None: (0, 0, 0, 0, 0, 0, "KKK")}
    for conversation, row in found.items():
        kept = [f"{e.new_role}:{e.text}" for e in edits if e.conv_id == conversation and e.new_role is not None]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert [(e.new_role, e.text) for e in edits if e.conv_id == 3] == [("user", ""), ("assistant", "Yes. \t\n")]


def test_a_very_long_conversation_and_none(spark):
    turns = [(i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(25_000)]
    found, edits = report(spark, {7: turns, 8: [(0, "user", "a.")]})
    assert (found[7].cost, found[7].audit) == (6, "I" + "K" * 25_000 + "I")
    assert len(edits) == 25_002 + len(found[8].audit)
    empty = turn_repair.repair_turns(spark.createDataFrame([], TURNS))
    assert turn_repair.report_repairs(empty).count() == 0
