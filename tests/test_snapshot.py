"""Snapshots read page by page from their files, and the feed of changed pages. All pages are made up."""

from __future__ import annotations

import datetime as dt
from shardpress.operators import pages
from shardpress.sources import snapshot

PAGES = "wiki string, page_id long, title string, rev_id long, record string"


def read_pages(spark, root):
    """Each page's record, read from its place in its part's file."""
    paths = {r.part_name: r.path.removeprefix("file:") for r in snapshot.part_paths(spark, root).collect()}
    contents = {name: open(path, "rb").read() for name, path in paths.items()}
    index = snapshot.page_index(spark, root).collect()
    assert {name: len(data) for name, data in contents.items()} == {
        name: sum(r.n_bytes + 1 for r in index if r.part_name == name) for name in contents}
    return {(r.wiki, r.page_id): (r.part_name, contents[r.part_name][r.byte_offset:r.byte_offset + r.n_bytes].decode())
            for r in index}


def test_pages_are_read_from_their_place(spark, tmp_path):
    root = str(tmp_path / "snapshot")
    rows = [("qa", i * 50_000, f"t{i}", i, f"<page>{'é😀' * (i % 5)}{i}</page>") for i in range(17)]
    rows += [("qb", 3, "b", 1, ""), ("qb", 1, None, None, "first")]
    snapshot.publish_snapshot(spark.createDataFrame(rows, PAGES).repartition(5), root, max_records=7)
    assert read_pages(spark, root) == {
        (wiki, page_id): (f"qa-part-{i // 7:05}" if wiki == "qa" else "qb", record)
        for i, (wiki, page_id, _, _, record) in enumerate(rows)}
    snapshot.publish_snapshot(spark.createDataFrame([("qb", 9, "c", 2, "later")], PAGES), root, max_records=7)
    assert read_pages(spark, root) == {("qb", 9): ("qb", "later")}
    snapshot.publish_snapshot(spark.createDataFrame([], PAGES), root)
    assert read_pages(spark, root) == {}
