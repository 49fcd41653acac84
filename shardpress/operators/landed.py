"""Health checks of landed shard files, per file, before anything is published.

Each check aggregates per file. The partial aggregation runs before the shuffle, so a file
holding many lines only sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress.functions.names import shard_key, wiki_of
from shardpress.functions.text import drop_one_cr, trim_controls
from shardpress.operators.framing import DEFAULT_CHUNK_LINES, clean_lines, count_records
from shardpress.operators.records import DEFAULT_MAX_RECORDS
from shardpress.session import stored

DUMP_ROOT_PREFIX = "<mediawiki"


def first_content_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: n_lines (distinct lines) and first_line (first line not blank after trimming)."""
    lines = lines.where("file_name IS NOT NULL AND line_no IS NOT NULL AND line IS NOT NULL")
    n_lines = (lines.select("file_name", "line_no", F.expr(f"line_no div {int(chunk_lines)}").alias("chunk"))
               .repartition("file_name", "chunk").distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")))
    return n_lines.join(_first_lines(lines), "file_name")


def _first_lines(lines: DataFrame) -> DataFrame:
    """Per file: its first line that is not blank, if any. Tasks send one line per file."""
    not_blank = trim_controls(F.col("line")) != ""
    return lines.groupBy("file_name").agg(
        F.min_by(drop_one_cr(F.col("line")), F.when(not_blank, F.col("line_no"))).alias("first_line"))


def is_dump_start(first_line) -> object:
    return F.coalesce(trim_controls(first_line).startswith(DUMP_ROOT_PREFIX), F.lit(False))


def bad_archives(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Files whose first non-blank line does not open a ``<mediawiki`` document, or with none."""
    firsts = first_content_lines(lines, chunk_lines)
    return (firsts.where(~is_dump_start(F.col("first_line")))
            .select("file_name", F.col("n_lines").cast("long"), "first_line"))


def sound_lines(lines: DataFrame) -> DataFrame:
    """The lines of all files but ``bad_archives``."""
    bad = stored(_first_lines(lines.where("line IS NOT NULL")).where(~is_dump_start(F.col("first_line")))
                 .select("file_name"), "bad-archives")
    return lines.join(bad, "file_name", "left_anti")


def dump_files(lines: DataFrame) -> DataFrame:
    """Files holding a line that starts with ``<mediawiki``: a landed dump, not an error page."""
    return (lines.where(F.col("line").startswith(DUMP_ROOT_PREFIX))
            .select("file_name").distinct())


def file_site_check(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: the ``<dbname>`` the dump declares against the wiki its name claims."""
    clean = clean_lines(lines, chunk_lines)
    has_db = F.col("line").contains("<dbname>")
    firsts = clean.groupBy("file_name").agg(
        F.min_by("line", F.when(has_db, F.col("line_no"))).alias("db_line"))
    pattern = r"(?s)<dbname>(.*?)</dbname>"
    dbname = F.when(F.col("db_line").rlike(pattern), F.regexp_extract("db_line", pattern, 1))
    expected = wiki_of(F.col("file_name"))
    return firsts.select(
        "file_name", expected.alias("expected"), dbname.alias("dbname"),
        F.coalesce(dbname == expected, F.lit(False)).alias("ok"))


def line_repeats(lines: DataFrame) -> DataFrame:
    """Per file: rows, distinct positions, repeats, positions holding different lines, and
    the highest line number. A position holds different lines exactly when its smallest and
    largest line differ, which aggregates partially before the shuffle."""
    per_position = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("line").alias("lo"), F.max("line").alias("hi"))
    return per_position.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeats"),
        F.count_if(F.col("lo") != F.col("hi")).cast("long").alias("n_conflicts"),
        F.max("line_no").alias("max_line_no"))


def shard_page_counts(lines: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Per landed file: complete and cut-off records and the parts it would publish."""
    files = lines.select("file_name").distinct()
    n_complete = F.coalesce(F.col("n_complete"), F.lit(0)).cast("long")
    return (files.join(count_records(lines), "file_name", "left")
            .select("file_name", shard_key(F.col("file_name")).alias("shard_key"),
                    n_complete.alias("n_complete"),
                    F.coalesce(F.col("n_incomplete"), F.lit(0)).cast("long").alias("n_incomplete"),
                    parts_needed(n_complete, max_records).alias("n_parts")))


def part_counts(page_counts: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Records of each part that the files of ``shard_page_counts`` would publish: all parts
    are full but the last."""
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("part_no")
    left = F.col("n_complete") - F.col("part_no") * int(max_records)
    return (page_counts.where(F.col("n_parts") > 0).select("shard_key", "n_complete", part)
            .groupBy("shard_key", "part_no")
            .agg(F.sum(F.least(left, F.lit(int(max_records)))).alias("n_records")))


def parts_needed(n_records,max_records: int = DEFAULT_MAX_RECORDS):
    """ceil(n_records / max_records); 0 for no records."""
    m = int(max_records)
    return F.floor((n_records + F.lit(m - 1)) / F.lit(m)).cast("long")
