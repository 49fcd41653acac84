"""Bringing the store in line with what the mirrors list now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.functions.fetch import is_accepted
from shardpress.functions.names import shard_key
from shardpress.operators import attempts, ledger
from shardpress.operators.records import DEFAULT_MAX_RECORDS
from shardpress.plans import ingest, keyed
from shardpress.session import scratch_path, stored
from shardpress.sources import store, tables


def plan_refresh(manifest: DataFrame, runs: DataFrame, log: DataFrame) -> DataFrame:
    """What to do with each shard that is listed or loaded: name, shard_key, action, listed_size,
    fetched_bytes.

    Shards no longer listed are to ``retire``, listed ones that no run loaded to ``load``. A loaded one
    is to ``reload`` when its listed size isn't that of its last accepted download; else it is to ``keep``.
    """
    good = attempts.distinct_attempts(log).where(is_accepted(F.col("error"), F.col("content_type")))
    fetched = good.groupBy("name").agg(F.max_by("bytes", F.struct("started_at", "attempt_id")).alias("fetched_bytes"))
    loaded = runs.where("status = 'ok'").select("name", "shard_key").distinct().join(
        ledger.ok_keys(runs), "shard_key", "left_semi").select("name", F.lit(True).alias("is_loaded"))
    listed = F.coalesce("still_listed", F.lit(False))
    action = (F.when(~listed, "retire").when(F.col("is_loaded").isNull(), "load")
              .when(F.col("listed_size") != F.col("fetched_bytes"), "reload").otherwise("keep"))
    return (manifest.select("name", F.col("size_bytes").alias("listed_size"), "still_listed")
            .join(loaded, "name", "full").where(listed | F.col("is_loaded")).join(fetched, "name", "left")
            .select("name", shard_key(F.col("name")).alias("shard_key"), action.alias("action"), "listed_size",
                    "fetched_bytes"))


def refresh(spark: SparkSession, manifest: DataFrame, log: DataFrame, landed_lines: ingest.Landed,
            ledger_root: str, store_root: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Load, reload and retire shards by ``plan_refresh``; returns the plan with ``n_records``.

    ``landed_lines`` gives the new downloads' lines. A shard whose download is no dump keeps its
    earlier output. Kept shards are not touched. Ledger rows are added once the store has changed, so
    a refresh that breaks off is planned again in full."""
    current = ingest.read_ledger(spark, ledger_root)
    plan = stored(plan_refresh(manifest, current, log), "refresh-plan")
    run_id = ingest.claim_run(spark, ledger_root, current)
    to_load = plan.where("action IN ('load', 'reload')").select("name", "shard_key")
    no_time = to_load.select("name", F.lit(0).alias("fetch_ms"))
    ingest.load_shards(run_id, to_load.select("name"), to_load, no_time, ledger_root, store_root, landed_lines,
                       max_records)
    retired = plan.where("action = 'retire'").select("name", "shard_key")
    store.retire_shards(retired, store_root)
    finished = dt.datetime.now(dt.timezone.utc)
    (retired.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(finished).cast("timestamp").alias("finished_at"),
                    "name", "shard_key", F.lit("retired").alias("status"),
                    *[F.lit(None).cast("long").alias(c) for c in ("n_records", "n_parts")],
                    F.lit(0).cast("long").alias("elapsed_ms"))
     .write.mode("append").parquet(ledger_root))
    counts = ingest.read_ledger(spark, ledger_root).where(F.col("run_id") == run_id).select("name", "n_records")
    return plan.join(counts, "name", "left").select("name", "action", "listed_size", "fetched_bytes", "n_records")


def refresh_store(spark: SparkSession, tables_dir: str, ledger_root: str | None = None,
                  store_root: str | None = None) -> DataFrame:
    """The refresh after the listings fetched so far, with landed files taken from the table of
    their lines."""
    if ledger_root is None:
        ledger_root = scratch_path(spark, "ledger")
        ingest.seed_ledger(tables.run_ledger(spark, tables_dir), ledger_root)
    return refresh(spark, keyed.manifest_upsert(spark, tables_dir), tables.fetch_log(spark, tables_dir),
                   ingest.landed_from_table(tables.dump_lines(spark, tables_dir)), ledger_root,
                   store_root or scratch_path(spark, "store"))
