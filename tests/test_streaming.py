"""Streaming jobs give the batch answer and resume from their checkpoint."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from shardpress.operators import framing
from shardpress.plans import listings
from shardpress.session import local_path, scratch_path
from shardpress.sources import tables
from shardpress.streaming import jobs
from tests.helpers import assert_same, rows_of


def _split_table(src_dir, name, dest_dir, pieces, order=None):
    """Copy one table into ``pieces`` files, as if it had arrived in several deliveries."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order == ["shuffled"]:
        table = table.take(np.random.default_rng(4).permutation(table.num_rows))
    elif order:
        table = table.sort_by([(c, "ascending") for c in order])
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return folder, paths


@pytest.mark.parametrize("order", [["file_name", "line_no"], ["shuffled"]])
def test_dump_records_resume_in_any_order(spark, tables_dir, order):
    odd, work = tables_dir, local_path(scratch_path(spark, "stream-input"))
    folder, paths = _split_table(odd, "dump_lines", work, 3, order=order)
    held = os.path.join(work, "held.parquet")
    shutil.move(paths[-1], held)
    root, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "cp")
    jobs.stream_dump_records(spark, work, root=root, checkpoint=checkpoint,
                             max_files_per_trigger=1)
    shutil.move(held, paths[-1])
    got = jobs.stream_dump_records(spark, work, root=root, checkpoint=checkpoint,
                                   max_files_per_trigger=1)
    expected = framing.frame_records(tables.dump_lines(spark, odd)).where("complete")
    assert_same(rows_of(got), rows_of(expected.select("file_name", "shard_key", "record")))


def test_ledger_latest_stream_matches_batch(spark, odd):
    work = local_path(scratch_path(spark, "stream-input"))
    _split_table(odd, "run_ledger", work, 4)
    got = jobs.stream_ledger_latest(spark, work)
    expected = listings.ledger_latest(spark, odd).select(*got.columns)
    assert_same(rows_of(got), rows_of(expected))


def test_fetch_outcomes_stream_counts_once(spark, odd):
    work = local_path(scratch_path(spark, "stream-input"))
    _split_table(odd, "fetch_log", work, 3)
    root, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "cp")
    jobs.stream_fetch_outcomes(spark, work, root=root, checkpoint=checkpoint)
    got = jobs.stream_fetch_outcomes(spark, work, root=root, checkpoint=checkpoint)
    from shardpress.plans.sql import answer_sql
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW fetch_log AS SELECT * FROM read_parquet('{odd}/fetch_log.parquet')")
    expected = {r[0]: (r[1], r[2]) for r in con.execute(answer_sql()["stream_fetch_outcomes"]).fetchall()}
    assert {r.name: (r.n_attempts, r.accepted) for r in got.collect()} == expected
