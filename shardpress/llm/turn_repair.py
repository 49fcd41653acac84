"""Repair of conversation structure by the cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs of a user's and
an assistant's turn. Turns can be kept, given to the other speaker, deleted or inserted, each at
a cost. Blank and repeated turns must be deleted; keeping a truncated one costs extra.

What a turn allows depends only on its symbol, made of its role and fault. So the cost of going
on from each of four states (nothing yet, or the speaker of the last turn) passes a turn through
a small min-plus matrix. Equal symbols in a row share one matrix, and a run of any length is
passed through its powers of two. With all costs known from the end to the start, the edits are
chosen from the start to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
#: The state after a turn of the speaker who is due; only the assistant follows the user.
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
SPEAKERS = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
#: What it costs to end in each state: the turns to insert up to an assistant's.
ENDING = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
MUST_GO = "x"
REMEMBERED_TURNS = 256

EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string()),
                   ("edit", pa.string()), ("new_role", pa.string()), ("text", pa.string())])
EDITS_DDL = "conv_id long, turn long, role string, fault string, edit string, new_role string, text string"
REPORT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("repaired_sha256", pa.string())])
REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")


def _options(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, with their costs and the states they lead to."""
    yield DELETE, COSTS[DELETE], state
    if symbol != MUST_GO:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if (state, symbol.lower()) in KEPT:
            yield KEEP, COSTS[KEEP] + extra, KEPT[state, symbol.lower()]
        yield REROLE, COSTS[REROLE] + extra, DUE[state]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[tuple[float, ...], ...]:
    """Cheapest costs from state to state over two to the ``exponent`` turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in STATES) for c in STATES) for a in STATES)
    costs = [[float("inf")] * len(STATES) for _ in STATES]
    for first in STATES:
        state = first
        for inserted in range(len(STATES)):  # more turns would only lead to the same states again
            for _, cost, after in _options(symbol, state):
                costs[first][after] = min(costs[first][after], inserted * COSTS[INSERT] + cost)
            state = DUE[state]
    return tuple(map(tuple, costs))


def _before(symbol: str, turns: int, after: tuple) -> tuple:
    """Costs of going on from each state before a run, given those after it."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            step = _power(symbol, exponent)
            after = tuple(min(row[state] + after[state] for state in STATES) for row in step)
    return after


def cheapest_edits(symbols: str) -> str:
    """Initials of the cheapest edits in order; of equally cheap ones, the first in ASCII order.

    A symbol is the role's initial (``s``, ``u``, ``a``, or ``o`` for others), in upper case if the
    turn is truncated, or ``x`` if it must go."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    costs = [ENDING]
    for symbol, turns in reversed(runs):
        costs.append(_before(symbol, turns, costs[-1]))
    state, audit, here = START, [], costs.pop()
    for symbol, turns in runs:
        run_end = costs.pop()
        for left in reversed(range(turns)):
            later = _before(symbol, left, run_end)
            edit = INSERT
            while edit == INSERT:
                ways = [(edit, after) for edit, cost, after in _options(symbol, state)
                        if cost + later[after] == here[state]]
                if COSTS[INSERT] + here[DUE[state]] == here[state]:
                    ways.append((INSERT, DUE[state]))
                edit, state = min(ways)
                audit.append(edit)
            here = later
    while ENDING[state]:
        audit.append(INSERT)
        state = DUE[state]
    return "".join(audit)


@lru_cache(maxsize=1 << 16)
def _remembered_edits(symbols: str) -> str:
    return cheapest_edits(symbols)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: the turn it applies to with its ``role`` and first ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or none), the ``edit``'s initial, and what remains: ``new_role``, null
    after a deletion, and ``text``. Rows with an edit of a conversation lie together, in order, in
    one partition. The repaired turns are the rows that have a ``new_role``.

    Turns are ordered by number, nulls first, then by role and a digest of the text. A null text is
    blank, a null role is nobody's, and turns without a ``conv_id`` make up one conversation. An empty
    table gives no rows. The turns of a conversation pass through one task, because its repaired
    text has one order, but as a stream: only a letter per turn is held, as the audit does too.
    """
    ship_package(turns.sparkSession)
    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    faults = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                           F.md5(F.col("text").cast("binary")).alias("digest"),
                           (bare == "").alias("is_blank"), (~F.right(bare, F.lit(1)).isin(*".!?")).alias("is_cut"))
              .repartition("conv_id")
              .withColumn("fault", F.when(F.col("is_blank"), "blank").when(seen, "duplicate")
                          .when(F.col("is_cut"), "truncated")))
    role = F.when(initial.isin(*"sua"), initial).otherwise(F.lit("o"))
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    # A conversation's symbols come first, so that its edits are known when its texts arrive.
    passes = F.explode(F.array(F.struct(symbol.alias("symbol"), F.lit(None).cast("string").alias("text")),
                               F.struct(F.lit(None).cast("string").alias("symbol"), "text"))).alias("pass")
    ordered = (faults.select("conv_id", "turn", "role", "digest", "fault", passes)
               .sortWithinPartitions("conv_id", F.col("pass.symbol").isNull(), "turn", "role", "digest")
               .select("conv_id", "turn", "role", "fault", "pass.symbol", "pass.text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, edits, at, state, last = [], None, 0, START, None

        def inserted(conversation) -> Iterator[tuple]:
            nonlocal at, state
            while at < len(edits) and edits[at] == INSERT:
                at, state = at + 1, DUE[state]
                yield conversation, None, None, None, INSERT, SPEAKERS[state], ""

        for batch in batches:
            rows = []
            for conversation, turn, role, fault, symbol, text in zip(*(c.to_pylist() for c in batch.columns)):
                if symbol is not None:
                    if edits is not None:
                        rows += inserted(last)
                        symbols, edits = [], None
                    symbols.append(symbol)
                    continue
                if edits is None:
                    letters = "".join(symbols)
                    edits = (_remembered_edits if len(letters) <= REMEMBERED_TURNS else cheapest_edits)(letters)
                    at, state, last, symbols = 0, START, conversation, []
                rows += inserted(conversation)
                chosen, at = edits[at], at + 1
                if chosen == KEEP:
                    state, new_role = KEPT[state, role[0]], role
                elif chosen == REROLE:
                    state = DUE[state]
                    new_role = SPEAKERS[state]
                else:
                    new_role = text = None
                rows.append((conversation, turn, role, fault, chosen, new_role, text))
            yield _batch(rows, EDITS)
        if edits is not None:
            yield _batch(list(inserted(last)), EDITS)

    return ordered.mapInArrow(edit, EDITS_DDL)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Report:
    """Counts over the edits of one conversation, added in order."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.cost = 0
        self.before, self.audit, self.digest, self.is_empty = None, [], hashlib.sha256(), True

    def add(self, turn, role, fault, edit, new_role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
            initial = (role or "")[:1]
            if self.before is not None and self.before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = initial
        if new_role is not None:
            self.digest.update(f"{'' if self.is_empty else chr(10)}{new_role}:{text}".encode())
            self.is_empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: missing turn numbers (``gaps``), faults by kind,
    neighbouring turns whose roles do not follow each other (``illegal``), the edits' ``cost`` and
    initials (``audit``), and the SHA-256 of the repaired turns, ``role:text`` each, joined by LF.

    Reads the edits in the order and partitions in which ``repair_turns`` returned them."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Report(conversation)
                current.add(*values)
            yield _batch(done, REPORT)
        if current is not None:
            yield _batch([current.row()], REPORT)

    return edits.mapInArrow(report, REPORT_DDL)
