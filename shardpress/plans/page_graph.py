"""Jobs on the pages of all landed dumps, each in its newest revision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.operators import framing, keywords
from shardpress.operators import page_graph as graph
from shardpress.sources import tables


def _pages(spark: SparkSession, tables_dir: str, content: Column | None = None) -> DataFrame:
    return graph.newest_pages(framing.frame_records(tables.dump_lines(spark, tables_dir)), content)


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pages(spark, tables_dir, graph.page_text(F.col("record")).alias("text"))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rank by the links between its wiki's pages."""
    pages = _texts(spark, tables_dir)
    ranks = graph.page_rank(pages, graph.page_links(pages))
    return ranks.join(pages, ["wiki", "page_id"]).select("wiki", "page_id", "title", "n_in", "page_rank")


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article that each redirect page leads to, or why it leads nowhere."""
    return graph.resolve_redirects(_pages(spark, tables_dir))


def page_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each page apart within its wiki."""
    return keywords.page_keywords(_texts(spark, tables_dir))
