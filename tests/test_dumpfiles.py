"""Reading compressed shard files: bounded chunks, whatever the splits and streams of a file."""

from __future__ import annotations

import bz2
import random

import pytest
from pyspark.sql import functions as F

from shardpress.sources import dumpfiles

# Made-up pages of random words; the last one is longer than a chunk.
PAGES = 6_000
LONG_PAGE = 70_000


@pytest.fixture(scope="module")
def shard(tmp_path_factory):
    """A folder with one file of several bzip2 streams, and the text of its pages."""
    rng = random.Random(11)
    bodies = [[f"{rng.getrandbits(64):x}" for _ in range(LONG_PAGE if i == PAGES else 20)] for i in range(PAGES + 1)]
    lines = [line for body in bodies for line in ("  <page>", *body, "  </page>")]
    folder = tmp_path_factory.mktemp("landing")
    with open(folder / "aawiki-latest-pages-articles1.xml-p1p9.bz2", "wb") as file:
        for start in range(0, len(lines), 50_000):
            file.write(bz2.compress("".join(f"{line}\n" for line in lines[start:start + 50_000]).encode()))
    return str(folder), len(lines), [" ".join(["<page>", *body, "</page>"]) for body in bodies]


def test_chunks_do_not_grow_with_their_split(spark, shard):
    folder, n_lines, _ = shard
    sizes = [r["count"] for r in dumpfiles.scan_lines(spark, folder).groupBy("chunk").count().collect()]
    assert sum(sizes) == n_lines and max(sizes) <= 1 << 16


@pytest.mark.parametrize("split", ["128m", "700k"])
def test_pages_are_whole_across_chunks_splits_and_streams(spark, shard, split):
    folder, n_lines, pages = shard
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = dumpfiles.read_records(spark, folder).orderBy("record_seq").collect()
        lines = dumpfiles.read_dump_lines(spark, folder).agg(F.countDistinct("line_no"), F.max("line_no")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.record for r in records] == pages and all(r.complete for r in records)
    assert tuple(lines) == (n_lines, n_lines - 1)
