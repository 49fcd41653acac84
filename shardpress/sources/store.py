"""The record store: published parts as plain text, and the columnar record table.

A store is a folder. Each run writes its parts into a new folder ``run-<id>`` there, one file a
part, one record a line, LF-terminated UTF-8. A small table, ``_index``, says for every shard which
run's parts are its output now. So a shard's output is replaced whole, and only once all its new
parts are written: readers see the old parts or the new ones, also when the new output is empty.
Files that no shard uses any more are left to the owner of the storage; ``replaced_files`` names
them.

Spark task k of a run writes part k of the run, counted over its shards in order, so the number in
a file's name tells whose part it is. The published name of a part is the bare key for a one-part
shard, else ``<key>-part-NNNNN``. Files with such names that lie in the store's folder itself come
from other loaders. They belong to the store until their shard is published here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.functions.names import part_name, store_key
from shardpress.operators.landed import parts_needed
from shardpress.operators.ordinals import global_order
from shardpress.operators.records import DEFAULT_MAX_RECORDS, assign_parts
from shardpress.session import stored
from shardpress.sources import keyed
from shardpress.sources.remote import list_files
from shardpress.streaming.upsert import read_result

INDEX = "shard_key string, folder string, first_part long, n_parts long"
PLAIN_FILES = "{*[!2],*[!z]2}"  # all names but those of .bz2 copies


def _index(spark: SparkSession, root: str) -> DataFrame:
    return read_result(spark, f"{root}/_index", INDEX)


def _replace_output(shards: DataFrame, root: str) -> None:
    """Make the parts in ``shards`` (columns of ``INDEX``) the output of these shards."""
    if shards.isEmpty():
        return

    def merge(current: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if current is None else current.join(new, "shard_key", "left_anti").unionByName(new)
    keyed.merge_into(shards.sparkSession, f"{root}/_index", shards, merge)


def publish_records(records: DataFrame, root: str, max_records: int = DEFAULT_MAX_RECORDS,
                    page_counts: DataFrame | None = None) -> None:
    """Publish the complete records of framed shards as parts of at most ``max_records`` lines,
    replacing each shard's earlier output. Incomplete records are not published.

    ``page_counts`` has the ``shard_key`` and ``n_complete`` of every shard of this run, also of those
    without any page, whose earlier output goes too. Counts are cheap to take from marker lines;
    without them, the records are framed once more to be counted.

    The counts give every part its place before any text moves. So the text is shuffled once,
    straight to the task that writes its part, and is neither sampled nor kept for a second pass.
    """
    spark = records.sparkSession
    if page_counts is None:
        page_counts = records.groupBy("shard_key").agg(F.count_if("complete").alias("n_complete"))
    sizes = stored(page_counts.select("shard_key", parts_needed(F.col("n_complete"), max_records).alias("n_parts")),
                   "part-counts")  # sorting reads them twice
    folder = f"run-{uuid.uuid4().hex}"
    shards = stored(global_order(sizes, ["shard_key"], sums=["n_parts"]).select(
        "shard_key", F.lit(folder).alias("folder"), F.col("n_parts_before").cast("long").alias("first_part"),
        "n_parts"), "part-places")
    n_parts = shards.agg(F.max(F.col("first_part") + F.col("n_parts"))).first()[0]
    if n_parts:
        part = (F.col("first_part") + F.col("part_no")).cast("int")
        (assign_parts(records, max_records).join(shards.select("shard_key", "first_part"), "shard_key")
         .select(part.alias("part"), "complete_seq", "record")
         .repartitionById(int(n_parts), "part").sortWithinPartitions("complete_seq")
         .select("record").write.option("lineSep", "\n").text(f"{root}/{folder}"))
    _replace_output(shards, root)


def retire_shards(shards: DataFrame, root: str) -> None:
    """Take the output of ``shards`` (shard_key) out of the store."""
    none = F.lit(0).cast("long")
    _replace_output(shards.select("shard_key").distinct().select(
        "shard_key", F.lit(None).cast("string").alias("folder"), none.alias("first_part"), none.alias("n_parts")), root)


def _parts(spark: SparkSession, root: str) -> DataFrame:
    """One row per published part: shard_key, part_no, part_name, and the ``folder`` and ``task`` in
    whose file it lies."""
    part_no = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("part_no")
    return (_index(spark, root).where("n_parts > 0").select("shard_key", "folder", "first_part", "n_parts", part_no)
            .select("shard_key", "part_no", part_name(F.col("shard_key"), F.col("part_no"), F.col("n_parts"))
                    .alias("part_name"), "folder", (F.col("first_part") + F.col("part_no")).alias("task")))


def _task_of(file_name: str):
    return F.regexp_extract(file_name, r"\Apart-([0-9]+)-", 1).try_cast("bigint")


def _run_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the runs that some shard's output comes from, a name per run."""
    return sorted(r.folder for r in _index(spark, root).where("n_parts > 0").select("folder").distinct().collect())


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The published records: shard_key, part_no, part_name, line_in_part, record.

    Lines are numbered within their file by the split they were read from and a per-task
    increasing id. Counting each split's lines first gives the number of its first one, so the text
    itself is not shuffled.
    """
    folders = [f"{root}/{folder}" for folder in _run_folders(spark, root)]
    if not folders:
        return spark.createDataFrame([], "shard_key string, part_no long, part_name string, line_in_part long, "
                                         "record string")
    path = F.col("_metadata.file_path")
    raw = (spark.read.option("lineSep", "\n").text(folders)
           .select(F.substring_index(F.substring_index(path, "/", -2), "/", 1).alias("folder"),
                   _task_of("_metadata.file_name").alias("task"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("seq"), F.col("value").alias("record")))
    earlier = Window.partitionBy("folder", "task").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("folder", "task", "block").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(_parts(spark, root), ["folder", "task"]))
    return (raw.join(F.broadcast(splits), ["folder", "task", "block"])
            .withColumn("line_in_part", F.col("before") + F.col("seq") - F.col("first_seq"))
            .select("shard_key", "part_no", "part_name", "line_in_part", "record"))


def written_parts(spark: SparkSession, root: str) -> DataFrame:
    """One row per part in the store: shard_key, part_no, part_name, n_records."""
    return (read_store(spark, root).groupBy("shard_key", "part_no", "part_name")
            .agg(F.count(F.lit(1)).alias("n_records")))


def _files(spark: SparkSession, root: str) -> DataFrame:
    """Files in the store's folder (``folder`` is null) and in its runs' folders."""
    below = F.split("relative", "/")
    return (list_files(spark, root, recursive=True)
            .where((F.size(below) == 1) | F.col("relative").rlike(r"\Arun-[^/]+/[^/]+\z"))
            .withColumn("folder", F.when(F.size(below) > 1, below[0])).withColumn("task", _task_of("file_name")))


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """The store's files, as it reports them: path, file_name, length, modified, n_lines, from_load.

    ``file_name`` is the published name, and ``from_load`` tells parts written here from files of
    other loaders. Lines are counted in the files themselves; ``.bz2`` copies have none. Empty and
    compressed files count; hidden ones don't. A folder that doesn't exist has no files."""
    files = _files(spark, root)
    other = files.where("folder IS NULL").join(
        _index(spark, root).select("shard_key"), store_key(F.col("file_name")) == F.col("shard_key"), "left_anti")
    parts = files.join(_parts(spark, root), ["folder", "task"]).withColumn("file_name", F.col("part_name"))
    columns = ["path", "file_name", "length", "modified"]
    current = (other.select(*columns, F.lit(False).alias("from_load"))
               .unionByName(parts.select(*columns, F.lit(True).alias("from_load"))))
    lines = _count_lines(spark, [root, *(f"{root}/{folder}" for folder in _run_folders(spark, root))])
    is_plain = ~F.col("file_name").endswith(".bz2")
    return (current.withColumn("end", F.substring_index("path", "/", -2)).join(lines, "end", "left")
            .select(*columns, F.when(is_plain, F.coalesce("n_lines", F.lit(0))).cast("long").alias("n_lines"),
                    "from_load"))


def _count_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Lines of each file in ``folders``, by the last two parts of its path (``end``)."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", PLAIN_FILES)
    try:
        lines = text.text(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "end string, n_lines long")
    end = F.url_decode(F.replace(F.substring_index("_metadata.file_path", "/", -2), F.lit("+"), F.lit("%2B")))
    return lines.groupBy(end.alias("end")).agg(F.count(F.lit(1)).alias("n_lines"))


def replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose shard has other output now, or none: path, length. Nothing reads them any more
    but jobs that began before the change."""
    files = _files(spark, root).withColumn("shard_key", store_key(F.col("file_name")))
    old = files.where("folder IS NULL").join(_index(spark, root), "shard_key", "left_semi")
    unused = files.where("folder IS NOT NULL").join(_parts(spark, root), ["folder", "task"], "left_anti")
    return old.select("path", "length").unionByName(unused.select("path", "length"))


def _emptied(spark: SparkSession, root: str, shards: DataFrame, filled: DataFrame) -> DataFrame | None:
    """Keys of ``shards`` that have rows in the record table at ``root`` but none in ``filled``; None
    if there is no table yet. Only file names are read from it."""
    try:
        files = spark.read.format("binaryFile").load(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if "shard_key" not in files.columns:
        return None
    return (files.select(F.col("shard_key").cast("string")).distinct()
            .join(shards.select("shard_key"), "shard_key", "left_semi")
            .join(filled.select("shard_key"), "shard_key", "left_anti"))


def write_record_table(records: DataFrame, root: str, rows_per_file: int = 1_000_000,
                       shards: DataFrame | None = None) -> None:
    """Write complete records as Parquet partitioned by shard_key, replacing only the ``shards``
    (shard_key) of this run; by default, those present in ``records``. Each task writes a run of
    at most ``rows_per_file`` consecutive records of one shard, so a large shard is written by many
    tasks. A shard that had records before and has none now keeps one row of nulls, which
    ``read_record_table`` leaves out."""
    rows = records.where(F.col("complete")).select("shard_key", "record_seq", "record")
    emptied = _emptied(records.sparkSession, root, records if shards is None else shards, rows)
    if emptied is not None:
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (rows
     .repartition("shard_key", F.expr(f"record_seq div {int(rows_per_file)}"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard_key")
     .parquet(root))


def read_record_table(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(root).where("record IS NOT NULL")
            .select("shard_key", "record_seq", "record"))


def list_store(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """Files of any store folder as (path, file_name, length, modified), without reading them.

    Hidden names are left out, and a missing folder lists as empty."""
    return list_files(spark, root, recursive).drop("relative")
