"""The load from mirror addresses and the refresh of a store, with transports that misbehave."""

from __future__ import annotations

import bz2
import datetime as dt
import os

from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.operators import framing
from shardpress.plans import ingest, mirrors, refresh
from shardpress.session import local_path, scratch_path
from shardpress.sources import store
from shardpress.sources.transport import HttpTransport
from tests.helpers import lines_df

OCTETS = "application/octet-stream"
MIRRORS = "mirror_id long, base_url string, label string, region string, max_parallel int, enabled boolean"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def shard(number):
    return f"qawiki-latest-pages-articles{number}.xml-p{number}p{number}.bz2"


def listing_page(sizes):
    return "".join(f'<a href="{name}">{name[:40]}..&gt;</a> 02-Mar-2026 10:00 {size}\n' for name, size in sizes.items())


def dump(n_pages):
    return ["<mediawiki>", *(line for i in range(n_pages) for line in ("  <page>", f"    <id>{i}</id>", "  </page>")),
            "</mediawiki>"]


class ScriptedMirror:
    """Answers from a script, made up for the test: url to body, and name to a list of replies."""

    def __init__(self, spark, listings, replies, dumps):
        self.spark, self.listings, self.replies, self.dumps, self.asked = spark, listings, replies, dumps, []

    def pages(self, urls):
        rows = []
        for (url,) in urls.collect():
            body = self.listings.get(url)
            rows.append((url, T0, 200, "text/html", body.encode()) if body else (url, T0, 502, None, b"Bad Gateway"))
        return self.spark.createDataFrame(rows, schemas.INDEX_PAGES)

    def shards(self, requests):
        rows = []
        for r in requests.collect():
            self.asked.append((r.name, r.attempt))
            content_type, size, error = self.replies[r.name][r.attempt - 1]
            rows.append((r.name, r.mirror_id, r.attempt, T0, 200, content_type, size, None, error, 5))
        return self.spark.createDataFrame(rows, schemas.ATTEMPTS)

    def lines(self, names):
        wanted = {r.name for r in names.collect()}
        return lines_df(self.spark, [(n, i, line) for n in wanted for i, line in enumerate(self.dumps[n])])


def test_load_with_retries_short_bodies_and_a_failing_listing(spark):
    on, off = "https://on.example/", "https://off.example/"
    sites = spark.createDataFrame([(1, on, "a", None, 2, True), (2, off, "b", None, 2, False)], MIRRORS)
    urls = spark.createDataFrame([(f"{on}qawiki/latest/",), (f"{on}qbwiki/latest/",), (f"{off}qawiki/latest/",)], "url string")
    good, short, never, page = map(shard, (1, 2, 3, 4))
    mirror = ScriptedMirror(
        spark, {f"{on}qawiki/latest/": listing_page({good: 100, short: 200, never: 300, page: 50})},
        {good: [(OCTETS, 100, None)], short: [(OCTETS, 199, None), ("text/html", 200, None), (OCTETS, 200, None)],
         never: [(None, None, "timed out")] * 3, page: [(OCTETS, 50, None)]},
        {good: dump(3), short: dump(0), page: ["<html>"]})
    roots = [scratch_path(spark, name) for name in ("index-pages", "ledger", "store")]
    load = lambda: {r.name: (r.n_requests, r.status, r.n_records) for r in mirrors.load_from_mirrors(
        spark, urls, sites, mirror, *roots, wait_s=0.0).collect()}
    assert load() == {good: (1, "ok", 3), short: (3, "ok", 0), never: (3, "failed", None), page: (1, "failed", None)}
    assert sorted(mirror.asked) == sorted([(good, 1), (short, 1), (short, 2), (short, 3), (never, 1), (never, 2),
                                           (never, 3), (page, 1)])
    kept = spark.read.schema(schemas.INDEX_PAGES).parquet(roots[0]).collect()
    assert sorted((r.url, r.status) for r in kept) == [(f"{on}qawiki/latest/", 200), (f"{on}qbwiki/latest/", 502)]
    assert [tuple(r) for r in store.written_parts(spark, roots[2]).collect()] == [(good[:-4], 0, good[:-4], 3)]
    mirror.asked.clear()
    assert set(load()) == {never, page}  # what is loaded is not asked for again
    assert {name for name, _ in mirror.asked} == {never, page}


def test_load_over_http_code(spark):
    """The live transport, asked for ``file:`` addresses."""
    site = local_path(scratch_path(spark, "site"))
    folder = os.path.join(site, "qawiki", "latest")
    os.makedirs(folder)
    body = bz2.compress("\n".join(dump(4)).encode())
    with open(os.path.join(folder, shard(1)), "wb") as file:
        file.write(body)
    index = os.path.join(site, "index.html")
    with open(index, "w") as file:
        file.write(listing_page({shard(1): len(body), shard(2): 10}))
    transport = HttpTransport(scratch_path(spark, "landing"), slots=2, timeout_s=5, content_types=("text/plain",))
    urls = spark.createDataFrame([(f"file://{index}",), (f"file://{site}/none.html",)], "url string")
    pages = {r.url: r for r in transport.pages(urls).collect()}
    assert pages[f"file://{index}"].status == 200 and pages[f"file://{site}/none.html"].status == 0
    targets = spark.createDataFrame([(shard(n), f"file://{folder}/{shard(n)}", 1, 0) for n in (1, 2)],
                                    "name string, url string, mirror_id long, lane long")
    replies = {r.name: r.error for r in transport.shards(targets).collect()}
    assert replies[shard(1)] is None and replies[shard(2)]
    names = spark.createDataFrame([(shard(1),)], "name string")
    records = framing.frame_records(transport.lines(names)).where("complete")
    assert records.count() == 4


def test_refresh_loads_reloads_and_retires(spark):
    kept, changed, broken, gone, new = names = [shard(n) for n in range(1, 6)]
    ledger_root, store_root = scratch_path(spark, "ledger"), scratch_path(spark, "store")
    first = {name: dump(2) for name in names[:4]}
    mirror = ScriptedMirror(spark, {}, {}, first)
    log = lambda sizes: spark.createDataFrame(
        [(i, name, 1, 1, T0, T0, 200, OCTETS, size, None, 5) for i, (name, size) in enumerate(sizes.items())],
        schemas.FETCH_LOG)
    manifest = lambda sizes, listed: spark.createDataFrame(
        [(name, size, name in listed) for name, size in sizes.items()], "name string, size_bytes long, still_listed boolean")
    sizes = dict.fromkeys(names, 10)
    run = lambda table, fetched: {r.name: (r.action, r.n_records) for r in refresh.refresh(
        spark, table, log(fetched), mirror.lines, ledger_root, store_root).collect()}
    assert run(manifest(sizes, names[:4]), {}) == dict.fromkeys(names[:4], ("load", 2))
    before = {r.file_name: r.path for r in store.stored_files(spark, store_root).collect()}

    mirror.dumps = {changed: dump(5), broken: ["<html>"], new: dump(1)}
    listed = manifest(sizes | {changed: 11, broken: 11}, [kept, changed, broken, new])
    assert run(listed, sizes) == {kept: ("keep", None), changed: ("reload", 5), broken: ("reload", None),
                                  gone: ("retire", None), new: ("load", 1)}
    parts = {r.shard_key: r.n_records for r in store.written_parts(spark, store_root).collect()}
    assert parts == {kept[:-4]: 2, changed[:-4]: 5, broken[:-4]: 2, new[:-4]: 1}
    after = {r.file_name: r.path for r in store.stored_files(spark, store_root).collect()}
    assert {after[n[:-4]] == before[n[:-4]] for n in (kept, broken)} == {True}

    # A shard that is listed again after it was retired is loaded anew.
    mirror.dumps = {gone: dump(3)}
    assert run(manifest(sizes, names), sizes)[gone] == ("load", 3)
    runs = ingest.read_ledger(spark, ledger_root).groupBy("run_id", "name").count()
    assert runs.where(F.col("count") > 1).isEmpty()


def test_runs_that_start_together_get_different_ids(spark):
    root = scratch_path(spark, "ledger")
    empty = ingest.read_ledger(spark, root)
    assert [ingest.claim_run(spark, root, empty) for _ in range(3)] == [1, 2, 3]
