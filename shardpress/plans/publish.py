"""Jobs that publish records into a store and report what the store then holds.

Each job writes into a new folder under the session's shared checkpoint root and returns the
store read back, so the answer describes the files actually written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.functions.names import shard_key
from shardpress.operators import framing, landed
from shardpress.operators.page_graph import newest_pages
from shardpress.operators.records import DEFAULT_MAX_RECORDS, line_digests, shard_checksums
from shardpress.session import scratch_path, stored
from shardpress.sources import snapshot, store, tables


def publish_lines(lines: DataFrame, root: str, max_records: int = DEFAULT_MAX_RECORDS) -> None:
    """Publish the complete records of landed files, given as a table of their lines. Each file
    replaces its shard's earlier output, also one that has no page."""
    store.publish_records(framing.frame_records(lines), root, max_records,
                          landed.shard_page_counts(lines, max_records))


def publish_records(spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS,
                    root: str | None = None) -> DataFrame:
    """Publish the complete records of every landed file as text parts; one row per part
    written: shard_key, part_no, part_name, n_records."""
    root = root or scratch_path(spark, "store")
    publish_lines(tables.dump_lines(spark, tables_dir), root, max_records)
    return store.written_parts(spark, root).select("shard_key", "part_no", "part_name",
                                                   "n_records")


def write_records(spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS,
                  root: str | None = None) -> DataFrame:
    """Publish records and return every published line: shard_key, part_name, line_in_part,
    record."""
    root = root or scratch_path(spark, "store")
    publish_lines(tables.dump_lines(spark, tables_dir), root, max_records)
    return store.read_store(spark, root).select("shard_key", "part_name", "line_in_part",
                                                "record")


def records_to_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write complete records to a Parquet table partitioned by shard and read it back."""
    root = root or scratch_path(spark, "records")
    lines = tables.dump_lines(spark, tables_dir)
    store.write_record_table(framing.frame_records(lines), root,
                             shards=lines.select(shard_key(F.col("file_name")).alias("shard_key")).distinct())
    return store.read_record_table(spark, root)


def part_file_audit(spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS,
                    root: str | None = None) -> DataFrame:
    """Publish records, read the store back, and check per shard that the published lines are
    exactly the complete records in order: counts and SHA-256 of both sides."""
    root = root or scratch_path(spark, "store")
    lines = tables.dump_lines(spark, tables_dir)
    records = stored(framing.frame_records(lines).where("complete"), "records")
    store.publish_records(records, root, max_records, landed.shard_page_counts(lines, max_records))
    published = line_digests(store.read_store(spark, root), ["part_no", "line_in_part"])
    expected = shard_checksums(records)
    both = published.alias("p").join(expected.alias("e"), "shard_key", "full_outer")
    return both.select(
        "shard_key",
        F.coalesce(F.col("p.n_records"), F.lit(0)).cast("long").alias("n_published"),
        F.coalesce(F.col("e.n_records"), F.lit(0)).cast("long").alias("n_expected"),
        F.col("p.sha256").alias("published_sha256"), F.col("e.sha256").alias("expected_sha256"),
        F.coalesce(F.col("p.sha256") == F.col("e.sha256"), F.lit(False)).alias("ok"))


def publish_snapshot(spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS,
                     root: str | None = None) -> DataFrame:
    """Write every page once, in its newest revision, and return where each one lies in its part."""
    root = root or scratch_path(spark, "snapshot")
    pages = newest_pages(framing.frame_records(tables.dump_lines(spark, tables_dir)))
    snapshot.publish_snapshot(pages, root, max_records)
    return snapshot.page_index(spark, root)
