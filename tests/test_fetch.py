"""Downloading shards through the executor-side transport, with file:// mirrors."""

from __future__ import annotations

import bz2
import os

from shardpress.session import local_path, scratch_path
from shardpress.sources import transport


def test_fetch_lands_accepted_files_and_records_attempts(spark):
    mirror = local_path(scratch_path(spark, "mirror"))
    listing_dir = os.path.join(mirror, "qawiki", "latest")
    os.makedirs(listing_dir)
    good = "qawiki-latest-pages-articles1.xml-p1p2.bz2"
    with open(os.path.join(listing_dir, good), "wb") as fh:
        fh.write(bz2.compress(b"<mediawiki>\n</mediawiki>\n"))
    base = f"file://{mirror}/"
    manifest = spark.createDataFrame(
        [(good, f"{base}qawiki/latest/"),
         ("qawiki-latest-pages-articles2.xml-p3p4.bz2", f"{base}qawiki/latest/"),
         ("../escape.bz2", f"{base}qawiki/latest/")],
        "name string, url string")
    mirrors = spark.createDataFrame([(1, base, "local", None, 2, True)],
                                    "mirror_id long, base_url string, label string, region string, "
                                    "max_parallel int, enabled boolean")
    targets = transport.shard_targets(manifest, mirrors)
    landing = local_path(scratch_path(spark, "landing"))
    # urllib labels local .bz2 files text/plain, so that is the accepted type here.
    rows = transport.fetch_shards(targets, landing, max_attempts=2, wait_s=(0.0, 0.0),
                                  timeout_s=5, content_types=("text/plain",), slots=2).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.name, []).append(r)
    assert len(by_name[good]) == 1 and by_name[good][0].error is None
    assert os.path.exists(os.path.join(landing, good))
    assert [r.attempt for r in by_name["qawiki-latest-pages-articles2.xml-p3p4.bz2"]] == [1, 2]
    assert all(r.error for r in by_name["qawiki-latest-pages-articles2.xml-p3p4.bz2"])
    assert "refused" in by_name["../escape.bz2"][0].error
    assert not any(name.endswith(".tmp") for name in os.listdir(landing))


def test_shards_of_disabled_mirrors_are_reported(spark):
    manifest = spark.createDataFrame(
        [("a.bz2", "file:///none/on/qawiki/latest/"), ("b.bz2", "file:///none/off/qawiki/latest/"),
         ("c.bz2", "file:///none/unknown/qawiki/latest/")], "name string, url string")
    mirrors = spark.createDataFrame([(1, "file:///none/on/", 3, True), (2, "file:///none/off/", 50, False)],
                                    "mirror_id long, base_url string, max_parallel int, enabled boolean")
    assert transport.download_slots(mirrors) == 3
    rows = transport.fetch_shards(transport.shard_targets(manifest, mirrors),
                                  local_path(scratch_path(spark, "landing")), max_attempts=2,
                                  wait_s=(0.0, 0.0), slots=3).collect()
    got = sorted((r.name, r.mirror_id, r.attempt, "no enabled mirror" in r.error) for r in rows)
    assert got == [("a.bz2", 1, 1, False), ("a.bz2", 1, 2, False), ("b.bz2", None, 1, True),
                   ("c.bz2", None, 1, True)]


def test_ingest_from_mirrors_end_to_end(spark):
    from pyspark.sql import functions as F

    from shardpress.plans import ingest
    from shardpress.sources import store

    mirror = local_path(scratch_path(spark, "mirror"))
    folder = os.path.join(mirror, "qawiki", "latest")
    os.makedirs(folder)
    pages = "".join(f"  <page>\n    <id>{i}</id>\n  </page>\n" for i in range(5))
    good = "qawiki-latest-pages-articles1.xml-p1p5.bz2"
    with open(os.path.join(folder, good), "wb") as fh:
        fh.write(bz2.compress(f"<mediawiki>\n{pages}</mediawiki>\n".encode()))
    # made up for the test: an HTML error page saved under a shard name
    fake = "qawiki-latest-pages-articles2.xml-p6p9.bz2"
    with open(os.path.join(folder, fake), "wb") as fh:
        fh.write(b"<html><body>502 Bad Gateway</body></html>\n")
    base = f"file://{mirror}/"
    manifest = spark.createDataFrame([(good, f"{base}qawiki/latest/"), (fake, f"{base}qawiki/latest/")],
                                     "name string, url string")
    mirrors = spark.createDataFrame([(1, base, "local", None, 2, True)],
                                    "mirror_id long, base_url string, label string, region string, "
                                    "max_parallel int, enabled boolean")
    landing = local_path(scratch_path(spark, "landing"))
    ledger_root, store_root = scratch_path(spark, "ledger"), scratch_path(spark, "store")
    fetch = ingest.mirror_fetch(manifest, mirrors, landing, max_attempts=2, wait_s=(0.0, 0.0),
                                timeout_s=5, content_types=("text/plain",))
    result = ingest.ingest(spark, manifest, ledger_root, store_root, fetch,
                           ingest.landed_from_files(landing), max_records=2,
                           content_types=("text/plain",), on_error="record")
    got = {r.name: (r.status, r.n_records, r.n_parts) for r in result.collect()}
    assert got == {good: ("ok", 5, 3), fake: ("failed", None, None)}
    parts = store.written_parts(spark, store_root).where(F.col("shard_key") == good[:-4])
    assert sorted(r.n_records for r in parts.collect()) == [1, 2, 2]
    again = ingest.ingest(spark, manifest, ledger_root, store_root, fetch,
                          ingest.landed_from_files(landing), max_records=2,
                          content_types=("text/plain",), on_error="record")
    assert {r.name for r in again.collect()} == {fake}


def test_a_damaged_archive_fails_alone(spark):
    from shardpress.plans import ingest
    from shardpress.sources import store

    landing = local_path(scratch_path(spark, "landing"))
    os.makedirs(landing)
    pages = "".join(f"  <page>\n    <id>{i}</id>\n    <n>{i * 7919 % 10007}</n>\n  </page>\n" for i in range(900))
    whole = bz2.compress(f"<mediawiki>\n{pages}</mediawiki>\n".encode())
    good, cut = "qawiki-latest-pages-articles1.xml-p1p5.bz2", "qawiki-latest-pages-articles2.xml-p6p9.bz2"
    for name, data in ((good, whole), (cut, whole[:len(whole) // 2])):  # cut off for the test
        with open(os.path.join(landing, name), "wb") as file:
            file.write(data)
    manifest = spark.createDataFrame([(good,), (cut,)], "name string")
    log = spark.createDataFrame([(1, good, 1, None, "application/octet-stream"), (2, cut, 1, None, "application/octet-stream")],
                                "attempt_id long, name string, attempt int, error string, content_type string")
    ledger_root, store_root = scratch_path(spark, "ledger"), scratch_path(spark, "store")
    result = ingest.ingest(spark, manifest, ledger_root, store_root, ingest.replay_fetch(log),
                           ingest.landed_from_files(landing), on_error="record")
    assert {r.name: (r.status, r.n_records) for r in result.collect()} == {good: ("ok", 900), cut: ("failed", None)}
    assert ingest.read_ledger(spark, ledger_root).count() == 2
    assert [r.n_records for r in store.written_parts(spark, store_root).collect()] == [900]
