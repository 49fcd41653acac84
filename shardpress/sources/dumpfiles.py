"""Reading landed shard files: bzip2-compressed MediaWiki XML, one text line per row.

Spark's text source picks the codec from the file extension and splits bzip2 files, so one
large shard is read by many tasks. A text scan carries no line number; each row keeps the
start of the split it came from and a per-task increasing id, which together give file order.
Splits grow with the files, so they are cut into chunks of a bounded number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.functions.text import drop_one_cr
from shardpress.operators import framing
from shardpress.operators.ordinals import rank_in_blocks

#: A chunk has two to this many lines at most.
CHUNK_BITS = 16


def scan_lines(spark: SparkSession, path, recursive: bool = False) -> DataFrame:
    """Raw lines of every file under ``path``: file_name, chunk (increasing with file order, at most
    65,536 lines of one split) and seq (increasing with file order within the split). Only LF ends
    a line; a CR before it stays on the line."""
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path if isinstance(path, str) else list(path))
    rows = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"))
    # The id's lower 33 bits count the task's rows; the upper 17 of these number its chunks.
    in_task = F.shiftright(F.col("seq").bitwiseAND(F.lit((1 << 33) - 1)), CHUNK_BITS)
    chunk = F.shiftleft("split_start", 33 - CHUNK_BITS).bitwiseOR(in_task)
    return rows.select("file_name", chunk.alias("chunk"), "seq", "line")


def read_dump_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Ordered lines of compressed shard files: file_name, line_no (from 0 in file order) and
    line without its LF and one trailing CR. Concatenated bzip2 streams are read in full; a
    truncated archive fails the scan."""
    raw = scan_lines(spark, path, recursive)
    ranked = rank_in_blocks(raw, ["file_name"], "chunk", "seq", "line_no")
    return ranked.select("file_name", "line_no", drop_one_cr(F.col("line")).alias("line"))


def read_records(spark: SparkSession, path: str, markers: framing.Markers = framing.Markers(),
                 recursive: bool = False) -> DataFrame:
    """Compressed shard files straight to page records (file_name, shard_key, record_seq,
    record, complete, n_lines). The lines are framed in the chunks that they were read in, so the
    scan, the framing and the record assembly take two shuffles and no per-file task."""
    raw = scan_lines(spark, path, recursive).withColumnRenamed("seq", "line_no")
    return framing.frame_records(raw, markers, carry_from="lines")
