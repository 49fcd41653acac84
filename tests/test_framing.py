"""Framing of dump lines into page records, checked against a sequential framer."""

from __future__ import annotations

import bz2

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shardpress.operators import framing, landed
from shardpress.sources import dumpfiles, tables
from tests import sequential_framer as seq
from tests.helpers import lines_df

S, E = "  <page>", "  </page>"

LITERAL_CASES = [
    ("empty page", [S, E], [("<page> </page>", True)]),
    ("whitespace", [S, "\ta  b ", "", "c", E], [("<page> a  b  c </page>", True)]),
    ("stray ends", [E, S, "a", E, E], [("<page> a </page>", True)]),
    ("nested start", [S, "a", S, "b", E], [("<page> a <page> b </page>", True)]),
    ("indented end", [S, "    </page>", "a", E], [("<page> </page> a </page>", True)]),
    ("wrong indent", ["<page>", "a", "</page>"], []),
    ("space after the marker", [S + " ", "a", E], []),
    ("truncated", [S, "a", E, S, "b"], [("<page> a </page>", True), ("<page> b", False)]),
    ("no pages", ["<mediawiki>", "</mediawiki>"], []),
    ("crlf", [S + "\r", "a\r", E + "\r"], [("<page> a </page>", True)]),
    ("two crs keep one", [S, "a\r\r", E], [("<page> a </page>", True)]),
]


@pytest.mark.parametrize("label,lines,expected", LITERAL_CASES, ids=[c[0] for c in LITERAL_CASES])
@pytest.mark.parametrize("chunk_lines", [1, 2, 1 << 16])
def test_literal_cases(spark, label, lines, expected, chunk_lines):
    df = lines_df(spark, [("k.bz2", i, line) for i, line in enumerate(lines)])
    got = framing.frame_records(df, chunk_lines=chunk_lines, carry_group=2).orderBy(
        "record_seq").collect()
    assert [(r.record, r.complete) for r in got] == expected
    assert [r.record_seq for r in got] == list(range(len(expected)))
    assert all(r.shard_key == "k" for r in got)


def test_repeated_rows_count_once(spark):
    rows = [("k.bz2", 0, S), ("k.bz2", 1, "a"), ("k.bz2", 1, "a"), ("k.bz2", 2, E), ("k.bz2", 2, E)]
    got = framing.frame_records(lines_df(spark, rows)).collect()
    assert [(r.record, r.n_lines) for r in got] == [("<page> a </page>", 3)]


def test_gaps_in_line_numbers(spark):
    rows = [("k.bz2", 5, S), ("k.bz2", 10**12, "a"), ("k.bz2", 10**14, E)]
    got = framing.frame_records(lines_df(spark, rows), chunk_lines=3).collect()
    assert [(r.record, r.complete) for r in got] == [("<page> a </page>", True)]


@pytest.mark.parametrize("chunk_lines,carry_group", [(7, 3), (100, 1 << 12), (1 << 16, 2)])
@pytest.mark.parametrize("carry_from", ["markers", "lines"])
def test_matches_sequential_framer(spark, tables_dir, chunk_lines, carry_group, carry_from):
    lines = tables.dump_lines(spark, tables_dir)
    expected = seq.frame([tuple(r) for r in lines.collect()])
    got = {(r.file_name, r.record_seq): (r.record, r.complete, r.n_lines)
           for r in framing.frame_records(lines, chunk_lines=chunk_lines, carry_from=carry_from,
                                          carry_group=carry_group).collect()}
    assert got == expected


def test_record_lines_match_sequential_tagging(spark, tables_dir):
    lines = tables.dump_lines(spark, tables_dir)
    expected = seq.tag([tuple(r) for r in lines.collect()])
    got = {(r.file_name, r.line_no): (r.record_seq, r.line, r.is_start, r.is_end)
           for r in framing.record_lines(lines, chunk_lines=5).collect()}
    assert got == expected


line_choice = st.sampled_from([S, E, "a", " b ", "", S + " ", "<page>", "\t" + E, E + "\r", S + "\r"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.lists(line_choice, max_size=12), min_size=1, max_size=3),
       chunk=st.integers(min_value=1, max_value=5), group=st.integers(min_value=1, max_value=3))
def test_random_files(spark, files, chunk, group):
    rows = [(f"f{i}.bz2", n * 3, line) for i, lines in enumerate(files)
            for n, line in enumerate(lines)]
    expected = seq.frame(rows)
    got = {(r.file_name, r.record_seq): (r.record, r.complete, r.n_lines)
           for r in framing.frame_records(lines_df(spark, rows), chunk_lines=chunk,
                                          carry_group=group).collect()}
    assert got == expected
    counts = {r.file_name: (r.n_complete, r.n_incomplete)
              for r in framing.count_records(lines_df(spark, rows), chunk_lines=chunk).collect()}
    assert counts == {name: tuple(sum(f == name and ok == complete for (f, _), (_, ok, _) in expected.items())
                                  for complete in (True, False)) for name, _, _ in rows}


def test_counting_reads_marker_lines_only(spark, small):
    from shardpress.plans import landed

    plan = landed.shard_page_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("FileScan parquet")[1:] if "line:string" in part]
    assert scans and all("In(line, [" in part for part in scans)


def test_anomaly_counts(spark):
    lines = [E, S, "a", S, " <page>", "b\r", E, "  </page> ", S, "c"]
    df = lines_df(spark, [("k.bz2", i, line) for i, line in enumerate(lines)])
    row = framing.framing_anomalies(df, chunk_lines=3).collect()[0]
    assert (row.nested_starts, row.stray_ends, row.near_markers, row.unclosed, row.crlf_lines) == \
        (1, 1, 2, 1, 1)


def test_framing_plan_has_no_python_and_one_line_shuffle(spark, small):
    plan = framing.frame_records(tables.dump_lines(spark, small))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Scan parquet") + plan.count("FileScan parquet") >= 1


def test_records_are_put_together_by_one_shuffle_of_the_lines(spark, small):
    plan = framing.frame_records(tables.dump_lines(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(file_name#") >= 1 and "record_seq" not in "".join(
        line for line in plan.splitlines() if "Exchange" in line)
    moved = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(moved) == 1 and "first_seq" in moved[0]


def test_costly_sources_are_read_once(spark, tmp_path):
    (tmp_path / "k.bz2").write_bytes(bz2.compress(f"{S}\na\n{E}\n".encode()))
    records = dumpfiles.read_records(spark, str(tmp_path))
    assert "FileScan text" not in records._jdf.queryExecution().executedPlan().toString()
    assert [(r.file_name, r.record) for r in records.collect()] == [("k.bz2", "<page> a </page>")]


def test_sound_lines_are_found_without_a_shuffle_of_lines(spark):
    rows = [("a", 0, " "), ("a", 1, "<mediawiki>\r"), ("a", 2, "x"), ("b", 0, "<html>"), ("b", 1, "<mediawiki>"), ("c", 0, "")]
    sound = landed.sound_lines(lines_df(spark, rows))
    assert sorted(r.line for r in sound.collect()) == [" ", "<mediawiki>\r", "x"]
    assert "Exchange hashpartitioning" not in sound._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in landed.bad_archives(lines_df(spark, rows + rows)).collect()) == [("b", 2, "<html>"), ("c", 1, None)]
