"""Jobs over the lines of landed shard files (the ``dump_lines`` table).

Each function takes a session and the folder holding the loader's tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardpress.operators import framing, landed, pages, records
from shardpress.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.dump_lines(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return framing.frame_records(_lines(spark, tables_dir))


def frame_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page record of every landed file, flattened to one line, complete or not."""
    return _records(spark, tables_dir).select("file_name", "shard_key", "record_seq", "record",
                                              "complete")


def tag_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line inside a record, tagged with its record and whether it opens or closes it."""
    return framing.record_lines(_lines(spark, tables_dir))


def incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages cut off at the end of a landed file."""
    return framing.incomplete_records(_records(spark, tables_dir))


def framing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed page markup met while framing, per landed file."""
    return framing.framing_anomalies(_lines(spark, tables_dir))


def shard_page_counts(spark: SparkSession, tables_dir: str,
                      max_records: int = records.DEFAULT_MAX_RECORDS) -> DataFrame:
    """Complete and cut-off pages per landed file, and the parts it would publish."""
    return landed.shard_page_counts(_lines(spark, tables_dir), max_records)


def assign_parts(spark: SparkSession, tables_dir: str,
                 max_records: int = records.DEFAULT_MAX_RECORDS) -> DataFrame:
    """The output part of each complete record."""
    return records.assign_parts(_records(spark, tables_dir), max_records).select(
        "shard_key", "record_seq", "complete_seq", "part_no")


def part_summary(spark: SparkSession, tables_dir: str,
                 max_records: int = records.DEFAULT_MAX_RECORDS) -> DataFrame:
    """Records per part, parts per shard and each part's published name."""
    counts = shard_page_counts(spark, tables_dir, max_records)
    return records.name_parts(landed.part_counts(counts, max_records)).select(
        "shard_key", "part_no", "n_records", "n_parts", "part_name")


def part_sizes(spark: SparkSession, tables_dir: str,
               max_records: int = records.DEFAULT_MAX_RECORDS) -> DataFrame:
    """Bytes of each part file as published (UTF-8 records plus one LF each)."""
    parted = records.assign_parts(_records(spark, tables_dir), max_records)
    return records.part_summary(parted).select("part_name", "shard_key", "n_records", "bytes")


def record_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size profile of each shard's published records."""
    return records.record_length_stats(_records(spark, tables_dir))


def approx_record_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 record length per shard."""
    return records.record_length_quantiles(_records(spark, tables_dir))


def shard_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 per shard of the bytes it publishes."""
    return records.shard_checksums(_records(spark, tables_dir))


def page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, title, namespace, redirect flag and revision of every published page."""
    return pages.page_catalog(_records(spark, tables_dir))


def duplicate_page_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of one wiki loaded more than once."""
    return pages.duplicate_page_ids(pages.page_catalog(_records(spark, tables_dir)))


def pages_outside_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose page id is outside the range in their shard's name."""
    return pages.pages_outside_range(pages.page_catalog(_records(spark, tables_dir)))


def latest_revision_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page with its newest revision across all loaded shards."""
    return pages.latest_revisions(pages.page_catalog(_records(spark, tables_dir)))


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per wiki, and exact record counts."""
    return pages.approx_distinct_pages(pages.page_catalog(_records(spark, tables_dir)))


def bad_archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not wiki dumps."""
    return landed.bad_archives(_lines(spark, tables_dir))


def file_site_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed dump declares the wiki its file name claims."""
    return landed.file_site_check(_lines(spark, tables_dir))


def line_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivered line rows per file, and whether repeats are exact copies."""
    return landed.line_repeats(_lines(spark, tables_dir))
