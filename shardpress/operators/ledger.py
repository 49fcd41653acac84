"""The run ledger: one row per shard per loader run, ``ok``, ``failed`` or ``retired``.

The ledger, not the store listing, decides what is done: a shard is loaded when it has an
``ok`` row and its output wasn't retired since. Its latest row is the one with the greatest
finished_at, then run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress.functions.names import wiki_of
from shardpress.operators.listing import MIB

LEDGER_COLUMNS = ["run_id", "finished_at", "name", "shard_key", "status", "n_records",
                  "n_parts", "elapsed_ms"]


def distinct_rows(ledger: DataFrame) -> DataFrame:
    """Rows equal in (name, run_id) are copies of one another: keep one."""
    return ledger.dropDuplicates(["name", "run_id"])


def ok_keys(ledger: DataFrame) -> DataFrame:
    """Shard keys with an ``ok`` row and no later ``retired`` one."""
    when = F.struct("finished_at", "run_id")
    last = lambda status: F.max(F.when(F.col("status") == status, when))
    return (ledger.where(F.col("status").isin("ok", "retired")).groupBy("shard_key")
            .agg(last("ok").alias("loaded"), last("retired").alias("retired"))
            .where("loaded IS NOT NULL AND (retired IS NULL OR loaded > retired)").select("shard_key"))


def _latest_struct(cols):
    return F.max_by(F.struct(*cols), F.struct("finished_at", "run_id"))


def latest_status(ledger: DataFrame) -> DataFrame:
    """Per shard_key: the status of its latest row."""
    return (ledger.groupBy("shard_key")
            .agg(_latest_struct(["status"]).alias("w"))
            .select("shard_key", F.col("w.status").alias("last_status")))


def latest_ok(ledger: DataFrame) -> DataFrame:
    """Per shard_key: n_parts of its latest ``ok`` row."""
    return (ledger.where(F.col("status") == "ok").groupBy("shard_key")
            .agg(_latest_struct(["n_parts"]).alias("w"))
            .select("shard_key", F.col("w.n_parts").alias("n_parts")))


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """One row per shard_key with its latest outcome, the number of runs and whether any
    run loaded it. ``run_ids`` keeps the runs seen, so later batches merge exactly."""
    cols = ["name", "run_id", "finished_at", "status", "n_records", "n_parts", "elapsed_ms"]
    return (distinct_rows(ledger).groupBy("shard_key").agg(
        _latest_struct(cols).alias("w"),
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        F.bool_or(F.col("status") == "ok").alias("ever_ok"))
        .select("shard_key", *[f"w.{c}" for c in cols],
                F.size("run_ids").cast("long").alias("n_runs"), "ever_ok", "run_ids"))


def merge_ledger_latest(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert new ledger rows into a ledger_latest table: newer rows replace older ones, run
    sets are united. Merging is associative and idempotent."""
    cols = ["name", "run_id", "finished_at", "status", "n_records", "n_parts", "elapsed_ms"]
    incoming = ledger_latest(rows)
    both = table.select("shard_key", *cols, "ever_ok", "run_ids").unionByName(
        incoming.select("shard_key", *cols, "ever_ok", "run_ids"))
    return (both.groupBy("shard_key").agg(
        _latest_struct(cols).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("run_ids")))).alias("run_ids"),
        F.bool_or("ever_ok").alias("ever_ok"))
        .select("shard_key", *[f"w.{c}" for c in cols],
                F.size("run_ids").cast("long").alias("n_runs"), "ever_ok", "run_ids"))


def run_report(ledger: DataFrame) -> DataFrame:
    """Per run: shards loaded and failed, records written, time spent, first and last finish."""
    rows = distinct_rows(ledger)
    ok = F.col("status") == "ok"
    return rows.groupBy("run_id").agg(
        F.count_if(ok).cast("long").alias("n_ok"),
        F.count_if(F.col("status") == "failed").cast("long").alias("n_failed"),
        F.sum(F.when(ok, F.col("n_records"))).cast("long").alias("n_records"),
        F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms"),
        F.min("finished_at").alias("started"),
        F.max("finished_at").alias("ended"))


def throughput(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per successful load: listed compressed MiB per second of load time."""
    rows = distinct_rows(ledger).where((F.col("status") == "ok") & (F.col("elapsed_ms") > 0))
    sizes = manifest.where(F.col("size_bytes").isNotNull()).select("name", "size_bytes")
    return (rows.join(sizes, "name")
            .select("run_id", "name", "size_bytes", "elapsed_ms",
                    (F.col("size_bytes") / F.lit(MIB) / (F.col("elapsed_ms") / F.lit(1000.0)))
                    .alias("mib_per_s")))


def pending_by_ledger(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest names whose shard has no ``ok`` row, with the status of its latest row."""
    return (manifest.join(ok_keys(ledger), "shard_key", "left_anti")
            .join(latest_status(ledger), "shard_key", "left"))


def shard_states(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest names with state ``loaded`` (an ok row), ``failed`` (only other rows) or
    ``pending`` (no row)."""
    seen = ledger.groupBy("shard_key").agg(
        F.bool_or(F.col("status") == "ok").alias("any_ok"))
    state = (F.when(F.col("any_ok"), F.lit("loaded"))
             .when(F.col("any_ok").isNotNull(), F.lit("failed"))
             .otherwise(F.lit("pending")))
    return manifest.join(seen, "shard_key", "left").withColumn("state", state)


def wiki_load_summary(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per wiki: shards listed, loaded, failed and pending, with listed and loaded bytes."""
    s = shard_states(manifest, ledger).withColumn("wiki", wiki_of(F.col("name")))
    return s.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.col("state") == "loaded").cast("long").alias("n_loaded"),
        F.count_if(F.col("state") == "failed").cast("long").alias("n_failed"),
        F.count_if(F.col("state") == "pending").cast("long").alias("n_pending"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("listed_bytes"),
        F.coalesce(F.sum(F.when(F.col("state") == "loaded", F.col("size_bytes"))), F.lit(0))
        .cast("long").alias("loaded_bytes"))
