"""Listing decoding and shard-link extraction on literal lines and bodies."""

from __future__ import annotations

import datetime as dt

import pytest

from shardpress import schemas
from shardpress.operators import listing

SAMPLE = ('<a href="qbwiki-latest-pages-articles1.xml-p000000310p000020500.bz2">'
          'qbwiki-latest-pages-articles1.xml-p000000310p00..&gt;</a> 17-May-2026 14:03'
          '            73019425')
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def listing_rows(spark, lines):
    return spark.createDataFrame(
        [("u", T0, i, line) for i, line in enumerate(lines)],
        "url string, fetched_at timestamp, line_no long, line string")


LINE_CASES = [
    ("none", SAMPLE, 73019425, 73019425),
    ("leading space", " " + SAMPLE, None, 73019425),
    ("trailing space", SAMPLE + " ", None, 73019425),
    ("size 44M", SAMPLE.replace("73019425", "44M"), None, 44),
    ("size dash", SAMPLE.replace("73019425", "-"), None, 14),
    ("dots replaced", SAMPLE.replace(".xml-", "_xml-").replace(".bz2\"", "_bz2\""), 73019425,
     73019425),
    ("rss companion", SAMPLE.replace('.bz2"', '.bz2-rss.xml"'), "no row", "no row"),
    ("multistream", SAMPLE.replace("articles1", "articles-multistream1"), "no row", "no row"),
    ("20 digits", SAMPLE.replace("73019425", "12345678901234567890"), "null", "null"),
]


@pytest.mark.parametrize("label,line,full,search", LINE_CASES, ids=[c[0] for c in LINE_CASES])
def test_line_cases(spark, label, line, full, search):
    df = listing_rows(spark, [line])
    for mode, expected in (("full", full), ("search", search)):
        rows = listing.extract_manifest(df, mode).collect()
        if expected == "no row" or (expected is None and mode == "full"):
            assert rows == [], (mode, rows)
        elif expected == "null":
            assert len(rows) == 1 and rows[0].size_bytes is None
        else:
            assert [r.size_bytes for r in rows] == [expected], mode


def responses(spark, items):
    return spark.createDataFrame(
        [(f"u{i}", T0, status, ct, bytearray(body)) for i, (status, ct, body) in enumerate(items)],
        schemas.INDEX_PAGES)


def test_charsets_and_line_splitting(spark):
    df = responses(spark, [
        (200, None, b"caf\xc3\xa9\nb\r\n"),
        (200, "text/html; charset=ISO-8859-1", b"caf\xe9"),
        (200, 'text/html; charset="windows-1252"', b"\x80 caf\xe9\n"),
        (200, "text/html; CHARSET=UTF-8", b"x\n\n"),
        (200, "text/html; charset=klingon", b"nothing"),
        (502, "text/html", b"bad gateway"),
    ])
    got = sorted((r.url, r.line_no, r.line) for r in listing.listing_lines(df).collect())
    assert got == [("u0", 0, "café"), ("u0", 1, "b"), ("u1", 0, "café"), ("u2", 0, "€ café"),
                   ("u3", 0, "x"), ("u3", 1, "")]


def test_charset_report(spark):
    df = responses(spark, [(200, None, b""), (200, 'text/html; charset="UTF-8"', b""),
                           (502, "text/html", b"")])
    got = sorted(tuple(r) for r in listing.charset_report(df).collect())
    assert got == [("(none)", 200, 1, 1), ("(none)", 502, 1, 1), ("utf-8", 200, 1, 1)]


def test_a_huge_shard_number_leaves_other_wikis_their_gaps(spark):
    names = ["qawiki-latest-pages-articles99999999999.xml-p1p2.bz2", "qbwiki-latest-pages-articles3.xml-p1p2.bz2"]
    rows = listing.shard_numbers(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert {r.wiki: r.missing for r in rows} == {"qawiki": None, "qbwiki": [1, 2]}
