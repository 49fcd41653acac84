"""Tries and outcomes from the attempt log, against a plain Python reading of the rules."""

from __future__ import annotations

from collections import defaultdict

from shardpress.operators import attempts
from shardpress.sources import tables

OK = "application/octet-stream"


def expected_tries(rows):
    seen = {}
    for r in rows:
        seen[r.attempt_id] = r
    by_name = defaultdict(list)
    for r in seen.values():
        by_name[r.name].append(r)
    out = {}
    for name, items in by_name.items():
        items.sort(key=lambda r: (r.started_at, r.attempt, r.attempt_id))
        tries, current = [], None
        for r in items:
            if r.attempt == 1:
                current = [r]
                tries.append(current)
            elif current is not None:
                current.append(r)
        for no, t in enumerate(tries, start=1):
            counted = [r for r in t if 1 <= r.attempt <= 3]
            accepted = [r for r in counted if r.error is None and r.content_type == OK]
            made = accepted[0].attempt if accepted else max((r.attempt for r in counted),
                                                             default=None)
            first = min(r.started_at for r in t if r.attempt == 1)
            out[(name, no)] = (first, made, bool(accepted))
    return out


def test_try_outcomes(spark, tables_dir):
    log = tables.fetch_log(spark, tables_dir)
    got = {(r.name, r.try_no): (r.first_started_at, r.attempts_made, r.accepted)
           for r in attempts.try_outcomes(log).collect()}
    assert got == expected_tries(log.collect())


def test_acceptance_is_exact(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, None, OK), (2, "a", 2, None, OK + "; charset=binary"),
         (3, "a", 3, "java.io.IOException: reset", OK), (4, "a", 1, None, None),
         (5, "a", 1, None, "Application/Octet-Stream")],
        "attempt_id long, name string, attempt int, error string, content_type string")
    got = {r.attempt_id: (r.accepted, r.reason) for r in attempts.accept_responses(df).collect()}
    assert got == {1: (True, "ok"), 2: (False, "content_type"), 3: (False, "error"),
                   4: (False, "content_type"), 5: (False, "content_type")}
