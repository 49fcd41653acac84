"""The words that set a page apart from the others of its wiki."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardpress.operators.skew import look_up
from shardpress.session import stored

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _counted(words: Column) -> Column:
    """The different ``words`` of an array, in order, and how often each occurs: word, n_in_page.

    Counting within the row moves no words between tasks."""
    def last_places(ordered: Column) -> Column:
        is_last = lambda i: (i == F.size(ordered)) | (F.get(ordered, i) != F.get(ordered, i - 1))
        return F.filter(F.sequence(F.lit(1), F.size(ordered)), is_last)

    def counts(ordered: Column, last: Column) -> Column:
        return F.transform(last, lambda i, k: F.struct(
            F.get(ordered, i - 1).alias("word"), (i - F.coalesce(F.get(last, k - 1), F.lit(0))).cast("long").alias("n_in_page")))

    # an array of one element names a value, so that it is computed once
    found = F.transform(F.array(F.sort_array(words)), lambda ordered: F.element_at(
        F.transform(F.array(last_places(ordered)), lambda last: counts(ordered, last)), 1))
    return F.when(F.size(words) > 0, F.element_at(found, 1))


def page_keywords(pages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each page (wiki, page_id, text) by weight: wiki, page_id, rank, word, score,
    n_in_page, n_pages.

    A word weighs more the more often the page has it and the fewer pages of the wiki do. Equal
    weights are ordered by the words. Pages without words have no row."""
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower)
    held = stored(pages.select("wiki", "page_id", F.inline(_counted(words))), "page-words")
    sizes = pages.groupBy("wiki").agg(F.count(F.lit(1)).alias("wiki_pages"))
    spread = held.groupBy("wiki", "word").agg(F.count(F.lit(1)).alias("uses")).join(sizes, "wiki")
    weights = stored(spread.select("wiki", "word", "uses", F.col("uses").alias("n_pages"),
                                   F.ln(F.col("wiki_pages") / F.col("uses")).alias("weight")), "word-weights")
    score = F.round(F.col("n_in_page") * F.col("weight"), 6)
    by_score = Window.partitionBy("wiki", "page_id").orderBy(F.col("score").desc(), "word")
    return (look_up(held, weights, ["wiki", "word"], "uses").withColumn("score", score)
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
            .select("wiki", "page_id", "rank", "word", "score", "n_in_page", "n_pages"))
