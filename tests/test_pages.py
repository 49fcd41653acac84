"""Page fields read from literal records."""

from __future__ import annotations

import datetime as dt

from shardpress.operators import pages


def catalog_of(spark, record):
    df = spark.createDataFrame([("qawiki-x.xml-p1p9", 0, record, True)],
                               "shard_key string, record_seq long, record string, complete boolean")
    return pages.page_catalog(df).first()


def test_fields_and_entities(spark):
    row = catalog_of(spark, '<page> <title>A &amp;lt; b &amp; c&#39;s &quot;x&quot;</title> <ns>0</ns> '
                            '<id>7</id> <redirect title="B" /> <revision> <id>70</id> '
                            '<timestamp>2026-03-04T05:06:07Z</timestamp> '
                            '<text bytes="12" xml:space="preserve">t</text> </revision> </page>')
    assert row.title == 'A &lt; b & c\'s "x"'
    assert (row.wiki, row.page_id, row.ns, row.rev_id, row.text_bytes, row.is_redirect) == \
        ("qawiki", 7, 0, 70, 12, True)
    assert row.rev_ts == dt.datetime(2026, 3, 4, 5, 6, 7)


def test_missing_and_non_numeric_fields(spark):
    row = catalog_of(spark, "<page> <title></title> <id>x7</id> <revision> </revision> </page>")
    assert row.title == ""
    assert (row.page_id, row.ns, row.rev_id, row.rev_ts, row.text_bytes, row.is_redirect) == \
        (None, None, None, None, None, False)
