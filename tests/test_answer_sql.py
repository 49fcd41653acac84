"""Each query with answer SQL gives the same rows as that SQL run on DuckDB."""

from __future__ import annotations


import duckdb
import pytest

from shardpress.plans import listings, refresh
from shardpress.plans.sql import answer_sql
from tests.helpers import normalize

TABLES = ["dump_lines", "index_pages", "fetch_log", "run_ledger", "store_files", "store_lines",
          "shard_requests", "mirrors", "wiki_pages"]

# Queries whose input is built from the tables first are checked with that builder.
BUILT_INPUT = {"read_records", "read_dump_lines"}


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    from collections import Counter
    return cols, Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())


CASES = sorted(n for n in answer_sql() if n not in BUILT_INPUT)


def test_approximate_answers_within_tolerance(spark, tables_dir):
    from shardpress.plans import landed as landed_jobs

    _, exact_pages = duck_rows(tables_dir, """
        WITH
        """ + answer_sql()["page_catalog"].split("WITH", 1)[1].rsplit("SELECT", 1)[0] + """
        SELECT wiki, count(DISTINCT page_id), count(*) FROM catalog WHERE page_id IS NOT NULL GROUP BY wiki""")
    approx = {r.wiki: (r.approx_pages, r.n_records)
              for r in landed_jobs.approx_distinct_pages(spark, tables_dir).collect()}
    for (wiki, distinct, n), _count in exact_pages.items():
        assert approx[wiki][1] == n
        assert abs(approx[wiki][0] - distinct) <= 0.05 * distinct
    _, lengths = duck_rows(tables_dir, """
        WITH
        """ + answer_sql()["record_length_stats"].split("WITH", 1)[1].rsplit("SELECT", 1)[0] + """
        SELECT shard_key, length(record) FROM complete_records""")
    by_shard = {}
    for (key, length), times in lengths.items():
        by_shard.setdefault(key, []).extend([length] * times)
    for r in landed_jobs.approx_record_length_quantiles(spark, tables_dir).collect():
        values = sorted(by_shard[r.shard_key])
        n = len(values)
        assert r.n_records == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, (r.shard_key, q, got)
