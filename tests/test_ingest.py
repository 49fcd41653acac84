"""The incremental load: skips, failures, ledger order and reruns."""

from __future__ import annotations

import pytest

from shardpress.operators import listing
from shardpress.plans import ingest
from shardpress.session import scratch_path
from shardpress.sources import store, tables


def _run(spark, tables_dir, ledger_root, store_root, on_error="record"):
    manifest = listing.discover_manifest(tables.index_pages(spark, tables_dir))
    return ingest.ingest(spark, manifest, ledger_root, store_root,
                         ingest.replay_fetch(tables.fetch_log(spark, tables_dir)),
                         ingest.landed_from_table(tables.dump_lines(spark, tables_dir)),
                         max_records=7, on_error=on_error)


def test_load_then_rerun(spark, small):
    ledger_root = scratch_path(spark, "test-ledger")
    ingest.seed_ledger(tables.run_ledger(spark, small), ledger_root)
    store_root = scratch_path(spark, "test-store")
    first = {r.name: r for r in _run(spark, small, ledger_root, store_root).collect()}
    assert first, "something must be pending"
    ok = {n for n, r in first.items() if r.status == "ok"}
    failed = {n for n, r in first.items() if r.status == "failed"}
    assert ok and failed
    parts = {(r.shard_key, r.part_no): r.n_records
             for r in store.written_parts(spark, store_root).collect()}
    for name in ok:
        key = name[:-4]
        n = first[name].n_records
        assert sum(v for (k, _), v in parts.items() if k == key) == n
        assert first[name].n_parts == -(-n // 7)
    for name in failed:
        assert first[name].n_records is None and first[name].n_parts is None
    second = {r.name: r.status for r in _run(spark, small, ledger_root, store_root).collect()}
    assert set(second) == failed
    assert set(second.values()) == {"failed"}


def test_raise_after_recording(spark, small):
    ledger_root = scratch_path(spark, "test-ledger")
    ingest.seed_ledger(tables.run_ledger(spark, small), ledger_root)
    with pytest.raises(ingest.IngestError):
        _run(spark, small, ledger_root, scratch_path(spark, "test-store"), on_error="raise")
    runs = ingest.read_ledger(spark, ledger_root).agg({"run_id": "max"}).first()[0]
    seeded = tables.run_ledger(spark, small).agg({"run_id": "max"}).first()[0]
    assert runs == seeded + 1


def test_error_page_fails(spark):
    lines = spark.createDataFrame(
        [("x.bz2", 0, "<html>"), ("x.bz2", 1, "  <page>"), ("x.bz2", 2, "  </page>"),
         ("y.bz2", 0, "<mediawiki>"), ("y.bz2", 1, "  <page>"), ("y.bz2", 2, "  </page>")],
        "file_name string, line_no long, line string")
    log = spark.createDataFrame(
        [(1, "x.bz2", 1, None, "application/octet-stream"),
         (2, "y.bz2", 1, None, "application/octet-stream")],
        "attempt_id long, name string, attempt int, error string, content_type string")
    manifest = spark.createDataFrame([("x.bz2",), ("y.bz2",), ("../z.bz2",)], "name string")
    got = {r.name: r.status for r in ingest.ingest(
        spark, manifest, scratch_path(spark, "l"), scratch_path(spark, "s"),
        ingest.replay_fetch(log), ingest.landed_from_table(lines), on_error="record").collect()}
    assert got == {"x.bz2": "failed", "y.bz2": "ok", "../z.bz2": "failed"}


def test_ingest_dumps_matches_sql(spark, tables_dir):
    import duckdb

    from shardpress.plans.sql import answer_sql

    sql = answer_sql()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("dump_lines", "index_pages", "fetch_log", "run_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW pending AS {sql['pending_by_ledger']}")
    con.execute(f"CREATE VIEW counts AS {sql['shard_page_counts']}")
    rows = con.execute("""
        WITH fetched AS (
          SELECT DISTINCT name FROM fetch_log
          WHERE error IS NULL AND content_type = 'application/octet-stream' AND attempt BETWEEN 1 AND 3),
        dumps AS (SELECT DISTINCT file_name AS name FROM dump_lines WHERE starts_with(line, '<mediawiki'))
        SELECT p.name, p.shard_key,
               CASE WHEN f.name IS NOT NULL AND d.name IS NOT NULL THEN 'ok' ELSE 'failed' END,
               CASE WHEN f.name IS NOT NULL AND d.name IS NOT NULL THEN coalesce(c.n_complete, 0) END,
               CASE WHEN f.name IS NOT NULL AND d.name IS NOT NULL THEN coalesce(c.n_parts, 0) END
        FROM pending p LEFT JOIN fetched f USING (name) LEFT JOIN dumps d USING (name)
        LEFT JOIN counts c ON c.file_name = p.name""").fetchall()
    got = ingest.ingest_dumps(spark, tables_dir).drop("elapsed_ms")
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_ingest_until_complete_matches_first_good_try(spark, small):
    from shardpress.operators import attempts, landed, ledger

    manifest = listing.discover_manifest(tables.index_pages(spark, small))
    start = {r.name for r in ledger.pending_by_ledger(manifest, tables.run_ledger(spark, small))
             .select("name").collect()}
    dumps = {r.file_name for r in landed.dump_files(tables.dump_lines(spark, small)).collect()}
    outcomes = {}
    for r in attempts.try_outcomes(tables.fetch_log(spark, small)).collect():
        outcomes.setdefault(r.name, {})[r.try_no] = r.accepted
    expected = {}
    for name in start:
        tries = outcomes.get(name, {})
        good = [k for k in sorted(tries) if tries[k] and name in dumps]
        expected[name] = (good[0], "ok") if good else (max(tries, default=0), "failed")
    got = {r.name: (r.runs_needed, r.final_status)
           for r in ingest.ingest_until_complete(spark, small).collect()}
    assert got == expected


def test_ingest_named_shards_matches_sql(spark, tables_dir):
    import duckdb

    from shardpress.plans.sql import answer_sql

    con = duckdb.connect()
    for t in ("dump_lines", "fetch_log", "run_ledger", "shard_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW counts AS {answer_sql()['shard_page_counts']}")
    rows = con.execute(r"""
        WITH names AS (
          SELECT DISTINCT regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
          FROM shard_requests WHERE name IS NOT NULL),
        pending AS (
          SELECT name, left(name, length(name) - 4) AS shard_key FROM names
          WHERE name <> '' AND NOT EXISTS (SELECT 1 FROM run_ledger r
                WHERE r.status = 'ok' AND r.shard_key = left(names.name, length(names.name) - 4))),
        fetched AS (
          SELECT DISTINCT name FROM fetch_log
          WHERE error IS NULL AND content_type = 'application/octet-stream' AND attempt BETWEEN 1 AND 3),
        dumps AS (SELECT DISTINCT file_name AS name FROM dump_lines WHERE starts_with(line, '<mediawiki'))
        SELECT p.name, p.shard_key,
               CASE WHEN f.name IS NOT NULL AND d.name IS NOT NULL AND NOT contains(p.name, '/')
                         AND NOT contains(p.name, '..') THEN 'ok' ELSE 'failed' END AS status
        FROM pending p LEFT JOIN fetched f USING (name) LEFT JOIN dumps d USING (name)""").fetchall()
    got = ingest.ingest_named_shards(spark, tables_dir).select("name", "shard_key", "status")
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
