"""Snapshots: one clean copy of each wiki's pages in page order, with an index into the files.

A snapshot is written into a new folder below its root: text parts of one record a line, and a
table with a row per page. The small table ``current`` then names that folder instead of the
earlier one. Readers see the old snapshot or the new one, whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.functions.names import part_name
from shardpress.functions.text import utf8_bytes
from shardpress.operators.landed import parts_needed
from shardpress.operators.ordinals import global_order, rank_within
from shardpress.operators.records import DEFAULT_MAX_RECORDS
from shardpress.session import stored
from shardpress.sources import keyed
from shardpress.sources.remote import list_files

INDEX = ("wiki string, page_id long, title string, rev_id long, part_name string, byte_offset long, "
         "n_bytes long, task int")


def publish_snapshot(pages: DataFrame, root: str, max_records: int = DEFAULT_MAX_RECORDS) -> None:
    """Write ``pages`` (wiki, page_id, title, rev_id, record; a row per page) as the snapshot at ``root``.

    A page's place and offset come from the sizes of the records, before any text moves. No window
    is larger than a part."""
    spark, page = pages.sparkSession, ["wiki", "page_id"]
    pages = stored(pages, "snapshot-pages")
    sizes = pages.select(*page, "title", "rev_id", utf8_bytes(F.col("record")).alias("n_bytes"))
    wikis = stored(pages.groupBy("wiki").agg(F.count(F.lit(1)).alias("n"))
                   .select("wiki", parts_needed(F.col("n"), max_records).alias("n_parts")), "snapshot-wikis")
    first_parts = global_order(wikis, ["wiki"], sums=["n_parts"]).select(
        "wiki", "n_parts", F.col("n_parts_before").cast("long").alias("first_part"))
    before = Window.partitionBy("wiki", "part_no").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    part_no = F.expr(f"place div {int(max_records)}")
    folder = f"{root}/snapshot-{uuid.uuid4().hex}"
    (rank_within(sizes, ["wiki"], "page_id", "place").withColumn("part_no", part_no).join(first_parts, "wiki")
     .select(*page, "title", "rev_id", part_name(F.col("wiki"), F.col("part_no"), F.col("n_parts")).alias("part_name"),
             F.coalesce(F.sum(F.col("n_bytes") + 1).over(before), F.lit(0)).cast("long").alias("byte_offset"),
             "n_bytes", (F.col("first_part") + F.col("part_no")).cast("int").alias("task")).write.parquet(f"{folder}/index"))
    n_parts = wikis.agg(F.sum("n_parts")).first()[0]
    if n_parts:
        places = spark.read.schema(INDEX).parquet(f"{folder}/index").select(*page, "task")
        (pages.select(*page, "record").join(places, page)
         .repartitionById(int(n_parts), "task").sortWithinPartitions("page_id")
         .select("record").write.option("lineSep", "\n").text(f"{folder}/parts"))
    name = spark.range(1).select(F.lit(folder.rpartition("/")[2]).alias("folder"))
    keyed.merge_into(spark, f"{root}/current", name, lambda _, new: new)


def _current(spark: SparkSession, root: str) -> str:
    return f"{root}/{keyed.read_current(spark, f'{root}/current').first().folder}"


def page_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each page lies in its part: wiki, page_id, title, rev_id, part_name, byte_offset, n_bytes."""
    return spark.read.schema(INDEX).parquet(f"{_current(spark, root)}/index").drop("task")


def part_paths(spark: SparkSession, root: str) -> DataFrame:
    """The file of each part of the current snapshot: part_name, path, length."""
    folder = _current(spark, root)
    parts = spark.read.schema(INDEX).parquet(f"{folder}/index").select("part_name", "task").distinct()
    task = F.regexp_extract("file_name", r"\Apart-([0-9]+)-", 1).try_cast("int")
    return parts.join(list_files(spark, f"{folder}/parts").withColumn("task", task), "task").select("part_name", "path", "length")
