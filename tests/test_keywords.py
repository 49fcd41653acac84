"""The words that set pages apart, and how they are counted."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shardpress.operators.keywords import _counted, page_keywords


def test_words_are_counted_within_their_row(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", "é", "b"]), (2, []), (3, None), (4, ["x"])], "id long, words array<string>")
    counted = rows.select("id", F.inline(_counted(F.col("words"))))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [(1, "a", 1), (1, "b", 3), (1, "é", 1), (4, "x", 1)]


def test_keywords(spark):
    pages = spark.createDataFrame([("qa", 1, "Tea tea, and milk"), ("qa", 2, "and bread"), ("qa", 3, None), ("qb", 1, "tea")],
                                  "wiki string, page_id long, text string")
    got = sorted((r.wiki, r.page_id, r.rank, r.word, r.score, r.n_in_page, r.n_pages) for r in page_keywords(pages, 2).collect())
    one, two = round(math.log(3), 6), round(math.log(1.5), 6)
    assert got == [("qa", 1, 1, "tea", round(2 * math.log(3), 6), 2, 1), ("qa", 1, 2, "milk", one, 1, 1),
                   ("qa", 2, 1, "bread", one, 1, 1), ("qa", 2, 2, "and", two, 1, 2), ("qb", 1, 1, "tea", 0.0, 1, 1)]
