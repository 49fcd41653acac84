"""Skip rules over store listings, and publishing parts into a store folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.operators import framing, store as store_ops
from shardpress.session import local_path, scratch_path
from shardpress.sources import store
from tests.helpers import lines_df

ROOT = "/data/dumps/store"
T0 = dt.datetime(2026, 3, 2)


def manifest(spark):
    return spark.createDataFrame([("k.bz2", "k", 10)], "name string, shard_key string, size_bytes long")


def listing(spark, paths):
    return spark.createDataFrame(
        [(p, p.rsplit("/", 1)[-1], 1, T0) for p in paths], schemas.STORE_FILES)


def test_skip_rules(spark):
    cases = [
        ([], True, True),
        ([f"{ROOT}/k"], False, False),
        ([f"{ROOT}/k-part-00000", f"{ROOT}/k-part-00001"], False, True),
        ([f"{ROOT}/k.bz2"], True, True),
        ([f"{ROOT}/sub/k"], True, True),
    ]
    for paths, pending_default, pending_exact in cases:
        inv = listing(spark, paths) if paths else spark.createDataFrame([], schemas.STORE_FILES)
        by_default = store_ops.pending_shards(manifest(spark), inv).count() == 1
        exact = store_ops.pending_shards(manifest(spark), inv, exact_names=True).count() == 1
        assert (by_default, exact) == (pending_default, pending_exact), paths


def test_usage_rollup(spark):
    inv = spark.createDataFrame([(f"/s/hello{i}.txt", f"hello{i}.txt", 10, T0) for i in range(3)],
                                schemas.STORE_FILES)
    got = sorted(((r.dir or ""), r.n_files, r.bytes) for r in store_ops.store_usage(inv).collect())
    assert got == [("", 3, 30), ("/s", 3, 30)]


def _records(spark, shard, n, truncated=False):
    lines = []
    for i in range(n):
        lines += ["  <page>", f"    <id>{i}</id>", "  </page>"]
    if truncated:
        lines += ["  <page>", "cut"]
    return lines_df(spark, [(f"{shard}.bz2", i, line) for i, line in enumerate(lines)])


def _files(spark, root, shard):
    return sorted(r.path for r in store.stored_files(spark, root).collect() if r.file_name.split("-part-")[0] == shard)


def test_publish_parts_and_replace_whole_shard(spark):
    root = scratch_path(spark, "test-store")
    recs = framing.frame_records(_records(spark, "a", 5, truncated=True).unionByName(
        _records(spark, "b", 2)))
    store.publish_records(recs, root, max_records=2)
    parts = sorted(tuple(r) for r in store.written_parts(spark, root).collect())
    assert parts == [("a", 0, "a-part-00000", 2), ("a", 1, "a-part-00001", 2),
                     ("a", 2, "a-part-00002", 1), ("b", 0, "b", 2)]
    lines = store.read_store(spark, root).where("shard_key = 'a'").orderBy("part_no", "line_in_part")
    assert [r.record for r in lines.collect()] == [
        f"<page> <id>{i}</id> </page>" for i in range(5)]
    assert len(_files(spark, root, "a")) == 3
    store.publish_records(framing.frame_records(_records(spark, "a", 1)), root, max_records=2)
    assert len(_files(spark, root, "a")) == 1
    assert len(_files(spark, root, "b")) == 1
    parts = sorted(tuple(r) for r in store.written_parts(spark, root).collect())
    assert parts == [("a", 0, "a", 1), ("b", 0, "b", 2)]


def test_record_table_overwrites_only_written_shards(spark):
    root = scratch_path(spark, "test-table")
    both = framing.frame_records(_records(spark, "a", 3).unionByName(_records(spark, "b", 2)))
    store.write_record_table(both, root)
    store.write_record_table(both, root)
    assert store.read_record_table(spark, root).count() == 5
    store.write_record_table(framing.frame_records(_records(spark, "a", 1)), root)
    got = sorted((r.shard_key, r.record_seq) for r in store.read_record_table(spark, root).collect())
    assert got == [("a", 0), ("b", 0), ("b", 1)]


def test_list_store_reads_metadata_only(spark):
    root = local_path(scratch_path(spark, "listing"))
    os.makedirs(os.path.join(root, "sub"))
    for name, body in (("k", b"hellohello"), ("k-part-00001", b"hellohello"), ("_tmp", b"x"),
                       (".k.crc", b"x")):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    with open(os.path.join(root, "sub", "k"), "wb") as fh:
        fh.write(b"hellohello")
    got = sorted((r.file_name, r.length) for r in store.list_store(spark, root).collect())
    assert got == [("k", 10), ("k-part-00001", 10)]
    deep = sorted(r.file_name for r in store.list_store(spark, root, recursive=True).collect())
    assert deep == ["k", "k", "k-part-00001"]
    assert store.list_store(spark, root + "-missing").count() == 0


def test_flatten_lines(spark):
    df = spark.createDataFrame([(["  <page>", "\ta  b ", "", "c", "  </page>"],)],
                               "lines array<string>")
    assert df.select(framing.flatten_lines(F.col("lines"))).first()[0] == "<page> a  b  c </page>"


def test_a_shard_left_without_records_loses_its_old_parts(spark):
    root, table = scratch_path(spark, "test-store"), scratch_path(spark, "test-table")
    before = framing.frame_records(_records(spark, "a", 3).unionByName(_records(spark, "b", 2)))
    now = framing.frame_records(_records(spark, "a", 0, truncated=True))
    for records in (before, now):
        store.publish_records(records, root, max_records=2)
        store.write_record_table(records, table)
    assert [tuple(r) for r in store.written_parts(spark, root).collect()] == [("b", 0, "b", 2)]
    assert {r.shard_key for r in store.read_record_table(spark, table).collect()} == {"b"}


def test_files_of_another_loader_stay_until_their_shard_is_published(spark):
    root = local_path(scratch_path(spark, "test-store"))
    os.makedirs(root)
    for name, body in (("a", b"old\n"), ("a-part-00000", b"old\n"), ("a.bz2", b"BZh"), ("b-part-00001", b""), ("c", b"1\n2\n")):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    listed = lambda: {(r.file_name, r.length, r.n_lines, r.from_load) for r in store.stored_files(spark, root).collect()}
    assert listed() == {("a", 4, 1, False), ("a-part-00000", 4, 1, False), ("a.bz2", 3, None, False),
                        ("b-part-00001", 0, 0, False), ("c", 4, 2, False)}
    store.publish_records(framing.frame_records(_records(spark, "a", 3)), root, max_records=2)
    size = len("<page> <id>0</id> </page>\n")
    kept = {("a.bz2", 3, None, False), ("b-part-00001", 0, 0, False), ("c", 4, 2, False)}
    assert listed() == kept | {("a-part-00000", 2 * size, 2, True), ("a-part-00001", size, 1, True)}
    store.retire_shards(spark.createDataFrame([("a",), ("c",)], "shard_key string"), root)
    assert listed() == kept - {("c", 4, 2, False)}
    replaced = [os.path.basename(r.path) for r in store.replaced_files(spark, root).collect()]
    assert len(replaced) == 5 and {"a", "a-part-00000", "c"} < set(replaced)
    assert store.stored_files(spark, root + "-missing").count() == 0


def test_every_part_is_one_file_in_order(spark):
    root = scratch_path(spark, "test-store")
    lines = _records(spark, "a", 50).unionByName(_records(spark, "b", 1))
    store.publish_records(framing.frame_records(lines), root, max_records=7)
    parts = store.stored_files(spark, root).collect()
    assert sorted(r.n_lines for r in parts) == [1, 1] + [7] * 7
    got = store.read_store(spark, root).where("shard_key = 'a'").orderBy("part_no", "line_in_part").collect()
    assert [r.record for r in got] == [f"<page> <id>{i}</id> </page>" for i in range(50)]
