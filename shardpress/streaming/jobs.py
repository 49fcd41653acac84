"""Streaming versions of the loader's reports: the same answers, kept current as rows arrive.

Each job reads a table folder as a file stream with its declared schema, keeps a checkpoint
under the shared checkpoint root, and runs with ``availableNow`` so it processes what has
arrived and stops; run it again and it resumes from the checkpoint without repeating or
losing rows. The jobs return the result table as it stands after the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.functions.fetch import is_accepted
from shardpress.operators import listing
from shardpress.session import local_path, scratch_path
from shardpress.streaming.framed import framed_records, reframe
from shardpress.streaming.upsert import read_result, versioned_upsert


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None):
    """A table as a stream of its files, with the declared schema.

    The table is ``<tables_dir>/<name>.parquet``, either one file or a folder of files; new
    files arriving there are picked up by later runs."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    base = tables_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_stream(aggregated: DataFrame, keys: list[str], root: str, checkpoint: str) -> None:
    """Run an update-mode aggregation into a keyed table at ``root``."""
    _run(aggregated.writeStream.outputMode("update")
         .foreachBatch(versioned_upsert(root, keys)), checkpoint)


LEDGER_LATEST_SCHEMA = ("shard_key string, run_id bigint, finished_at timestamp, "
                        "status string, n_records bigint")


def stream_ledger_latest(spark: SparkSession, tables_dir: str, root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Latest outcome per shard as ledger rows stream in. The greatest (finished_at, run_id)
    wins whatever the arrival order, and repeated rows change nothing."""
    root = root or scratch_path(spark, "ledger-latest")
    checkpoint = checkpoint or scratch_path(spark, "checkpoint")
    rows = read_stream(spark, tables_dir, "run_ledger")
    latest = rows.groupBy("shard_key").agg(
        F.max(F.struct("finished_at", "run_id", "status", "n_records")).alias("w"))
    upsert_stream(latest.select("shard_key", "w.run_id", "w.finished_at", "w.status",
                                "w.n_records"), ["shard_key"], root, checkpoint)
    return read_result(spark, root, LEDGER_LATEST_SCHEMA)


FETCH_OUTCOMES_SCHEMA = "name string, n_attempts bigint, accepted boolean, last_attempt_at timestamp"


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Download outcome per shard as attempt log rows stream in, however late. A row repeated
    under one attempt_id is dropped by streaming de-duplication before it is counted."""
    root = root or scratch_path(spark, "fetch-outcomes")
    checkpoint = checkpoint or scratch_path(spark, "checkpoint")
    log = read_stream(spark, tables_dir, "fetch_log").dropDuplicates(["attempt_id"])
    outcome = log.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(is_accepted(F.col("error"), F.col("content_type")).cast("int")).alias("acc"),
        F.max("started_at").alias("last_attempt_at"))
    upsert_stream(outcome.select("name", "n_attempts", (F.col("acc") == 1).alias("accepted"),
                                 "last_attempt_at"), ["name"], root, checkpoint)
    return read_result(spark, root, FETCH_OUTCOMES_SCHEMA)


NEW_SHARDS_SCHEMA = "name string, first_seen timestamp, first_url string, size_bytes bigint"


def stream_new_shards(spark: SparkSession, tables_dir: str, root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """First listing of every shard name as listing fetches stream in: earliest fetched_at,
    smallest url on a tie, and the size on that response's last line listing the name."""
    root = root or scratch_path(spark, "new-shards")
    checkpoint = checkpoint or scratch_path(spark, "checkpoint")
    pages = read_stream(spark, tables_dir, "index_pages")
    entries = listing.extract_manifest(listing.listing_lines(pages))
    first = entries.groupBy("name").agg(F.min(F.struct(
        "fetched_at", "url", (-F.col("line_no")).alias("neg_line"), "size_bytes")).alias("w"))
    upsert_stream(first.select("name", F.col("w.fetched_at").alias("first_seen"),
                               F.col("w.url").alias("first_url"), "w.size_bytes"),
                  ["name"], root, checkpoint)
    return read_result(spark, root, NEW_SHARDS_SCHEMA)


def stream_dump_records(spark: SparkSession, tables_dir: str, root: str | None = None,
                        checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete page records framed from dump lines as they arrive, in whatever order.

    After each delivery the result holds exactly the complete records of all lines so far.
    """
    root = root or scratch_path(spark, "stream-records")
    checkpoint = checkpoint or scratch_path(spark, "checkpoint")
    lines = read_stream(spark, tables_dir, "dump_lines", max_files_per_trigger)
    _run(lines.writeStream.foreachBatch(reframe(root)), checkpoint)
    return framed_records(spark, root)
