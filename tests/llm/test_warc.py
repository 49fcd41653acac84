"""Pages come back from WARC archives as they went in."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

import pytest

from shardpress.llm import warc
from shardpress.session import local_path, scratch_path

PAGES = "page_id long, url string, html string, payload string, key int"


def pages(spark, rows):
    """Pages with two more columns, named like columns that the operator uses itself."""
    return spark.createDataFrame([(*row, "kept", 7) for row in rows], PAGES)


def records(chunks):
    """(id, payload, digest, type, refers_to) of each record, joined from its chunks."""
    whole = {}
    for row in sorted(chunks, key=lambda r: r.chunk_no):
        assert row.is_intact
        whole.setdefault((row.record_id, row.record_type, row.refers_to, row.target_uri), []).append(row)
    for (record_id, kind, refers_to, _), rows in whole.items():
        assert [r.chunk_no for r in rows] == list(range(len(rows))) and [r.is_last for r in rows].count(True) == 1
        yield record_id, b"".join(r.data or b"" for r in rows), rows[-1].payload_bytes, rows[-1].payload_digest, kind, refers_to


def test_round_trip_of_odd_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    long = "".join(f"<p>{i} é🙂</p>\r\n\r\n" for i in range(3000))
    texts = {5: "same", 3: "same", 9: "same", 1: "", 2: None, 4: "x" * 1000, 6: "y" * 1001, 7: long, 8: "WARC/1.1\r\n\r\n"}
    rows = [(i, None if i == 4 else f"http://host.example/a b\r\nc?q=é&i={i}", t) for i, t in texts.items()]
    root = scratch_path(spark, "archives")
    warc.write_archives(pages(spark, rows), root)
    first = {3: None, 5: "3", 9: "3", 1: None, 2: "1"}
    expected = []
    for i, text in texts.items():
        data = (text or "").encode()
        refers_to = first.get(i)
        expected.append((str(i), b"" if refers_to else data, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if refers_to else "response", refers_to))
    assert sorted(records(warc.read_archives(spark, root).collect())) == sorted(expected)
    lean = warc.read_archives(spark, root, with_data=False)
    assert lean.where("is_last").count() == len(texts) and lean.where("data is not null").count() == 0


def test_small_payloads_are_not_revisited(spark):
    root = scratch_path(spark, "archives")
    warc.write_archives(pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]), root,
                        min_revisit_bytes=3)
    got = {r.record_id: (r.record_type, r.refers_to) for r in warc.read_archives(spark, root).collect()}
    assert got == {"1": ("response", None), "2": ("response", None), "3": ("response", None), "4": ("revisit", "3")}


def test_repeated_rows_and_rows_without_an_id_hold_their_payload(spark):
    root = scratch_path(spark, "archives")
    warc.write_archives(pages(spark, [(1, "u", "ab"), (1, "u", "ab"), (None, "u", "ab"), (2, "u", "ab")]), root)
    got = Counter((r.record_id, r.record_type) for r in warc.read_archives(spark, root).collect())
    assert got == {("1", "response"): 2, (None, "response"): 1, ("2", "revisit"): 1}
    empty = scratch_path(spark, "archives")
    warc.write_archives(pages(spark, []), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_copies_are_found_with_and_without_common_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "COMMON_PAYLOADS", 3)  # only payloads with over a third of all copies
    rows = [(i, "a" if i % 2 else f"b{i // 6}", 2) for i in range(60)]
    got = warc.find_first_copies(spark.createDataFrame(rows, "id long, payload_sha1 string, payload_bytes long"))
    copies = Counter(digest for _, digest, _ in rows)
    first = {digest: min(i for i, d, _ in rows if d == digest) for digest in copies}
    assert {r.id: r.first_id for r in got.collect()} == {
        i: first[digest] if copies[digest] > 1 else None for i, digest, _ in rows}


def test_archives_are_plain_warc_and_changes_are_noticed(spark):
    root = scratch_path(spark, "archives")
    warc.write_archives(pages(spark, [(1, "http://host.example/", "<p>hello</p>")]), root)
    folder = local_path(root)
    name, = (n for n in os.listdir(folder) if n.endswith(".warc.gz"))
    with gzip.open(os.path.join(folder, name)) as archive:
        text = archive.read()
    header, http, payload = text.split(b"\r\n\r\n")[:3]
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and payload == b"<p>hello</p>"
    assert f"Content-Length: {len(http) + 4 + len(payload)}".encode() in header
    with gzip.open(os.path.join(folder, name), "wb") as archive:
        archive.write(text.replace(b"hello", b"jello"))
    assert [r.is_intact for r in warc.read_archives(spark, root).collect()] == [False]
    with gzip.open(os.path.join(folder, name), "wb") as archive:
        archive.write(text[:-10])
    with pytest.raises(Exception, match="ends inside record 1"):
        warc.read_archives(spark, root).collect()
