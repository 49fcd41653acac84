"""The incremental load: skip loaded shards, fetch, validate, frame, publish, record.

One run:

1. pending = manifest names whose shard has no ``ok`` ledger row;
2. the fetch step downloads them (or replays logged attempts) and its attempt rows are
   written out once, because fetching has side effects;
3. a shard is fetched when one of its attempts 1..``max_attempts`` was accepted; its landed
   file must hold a line starting ``<mediawiki``, which rejects error pages saved under a
   shard name;
4. the landed lines of good shards are framed and their complete records published as parts,
   each shard's earlier output replaced whole;
5. only after that write commits are the run's ledger rows appended, ``ok`` with record and
   part counts, ``failed`` otherwise. A crash before the append means the shard is redone.

The fetch and landed-file steps are functions, so the same job runs against mirrors over HTTP
or against a log of earlier attempts and a table of landed lines.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.functions.fetch import ACCEPTED_CONTENT_TYPES
from shardpress.functions.names import shard_key
from shardpress.functions.text import trim_controls
from shardpress.operators import attempts as attempt_ops
from shardpress.operators import framing, landed, ledger, listing
from shardpress.operators.records import DEFAULT_MAX_RECORDS
from shardpress.session import scratch_path, stored
from shardpress.sources import store, tables, transport
from shardpress.sources.remote import claim

Fetch = Callable[[DataFrame], DataFrame]
Landed = Callable[[DataFrame], DataFrame]


class IngestError(RuntimeError):
    """Some shards failed; their ledger rows were recorded before this was raised."""


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """The ledger table at ``ledger_root``; empty when none was written yet."""
    try:
        return spark.read.schema(schemas.LEDGER).parquet(ledger_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schemas.LEDGER)
        raise


def seed_ledger(ledger_rows: DataFrame, ledger_root: str) -> None:
    """Start a ledger table from earlier run results."""
    ledger_rows.select(*ledger.LEDGER_COLUMNS).write.mode("append").parquet(ledger_root)


def replay_fetch(log: DataFrame) -> Fetch:
    """A fetch step that replays every logged attempt of each pending name."""
    def fetch(pending: DataFrame) -> DataFrame:
        return attempt_ops.distinct_attempts(log).join(
            pending.select("name").distinct(), "name", "left_semi")
    return fetch


def replay_try(log: DataFrame, try_no: int) -> Fetch:
    """A fetch step that replays try ``try_no`` of each pending name."""
    def fetch(pending: DataFrame) -> DataFrame:
        numbered = attempt_ops.tries(log).where(F.col("try_no") == try_no).drop("accepted")
        return numbered.join(pending.select("name").distinct(), "name", "left_semi")
    return fetch


def landed_from_table(lines: DataFrame) -> Landed:
    """Landed files taken from a table of their lines, file_name being the shard name."""
    def landed_lines(names: DataFrame) -> DataFrame:
        return lines.join(names.select(F.col("name").alias("file_name")), "file_name",
                          "left_semi")
    return landed_lines


def mirror_fetch(manifest: DataFrame, mirrors: DataFrame, landing: str, max_attempts: int = 3,
                 wait_s: tuple[float, float] = (300.0, 300.0), timeout_s: float = 60.0,
                 content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES,
                 slots: int | None = None) -> Fetch:
    """A fetch step that downloads pending shards from the mirror that listed them."""
    def fetch(pending: DataFrame) -> DataFrame:
        rows = manifest.join(pending.select("name"), "name", "left_semi")
        return transport.fetch_shards(transport.shard_targets(rows, mirrors), landing,
                                      max_attempts=max_attempts, wait_s=wait_s,
                                      timeout_s=timeout_s, content_types=content_types,
                                      slots=slots or transport.download_slots(mirrors))
    return fetch


def landed_from_files(landing: str) -> Landed:
    """Landed files read from the landing folder; damaged ones have no lines, so they fail alone."""
    return lambda names: transport.landed_lines(names, landing)


def claim_run(spark: SparkSession, ledger_root: str, current: DataFrame) -> int:
    """The next run id. Loads that start at the same time get different ones."""
    run_id = (current.agg(F.max("run_id")).first()[0] or 0) + 1
    while not claim(spark, f"{ledger_root}/_runs/{run_id}"):
        run_id += 1
    return run_id


def ingest(spark: SparkSession, manifest: DataFrame, ledger_root: str, store_root: str,
           fetch: Fetch, landed_lines: Landed, max_records: int = DEFAULT_MAX_RECORDS,
           max_attempts: int = 3, content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES,
           on_error: str = "raise", check_sizes: bool = False) -> DataFrame:
    """Run one incremental load and return its ledger rows (name, shard_key, status,
    n_records, n_parts, elapsed_ms, run_id, finished_at). With ``check_sizes``, a download counts
    only if it has the ``size_bytes`` that the manifest lists, where both are known."""
    if on_error not in ("raise", "record"):
        raise ValueError("on_error must be 'raise' or 'record'")
    current = read_ledger(spark, ledger_root)
    run_id = claim_run(spark, ledger_root, current)
    names = manifest.select("name", shard_key(F.col("name")).alias("shard_key")).dropDuplicates(
        ["name"])
    pending = names.join(ledger.ok_keys(current), "shard_key", "left_anti")
    safe = pending.where(~F.col("name").contains("/") & ~F.col("name").contains(".."))

    attempts_root = scratch_path(spark, "attempts")
    fetch(safe).write.parquet(attempts_root)
    made = spark.read.parquet(attempts_root)
    fetched = (attempt_ops.accepted_names(made.where(F.col("attempt").between(1, max_attempts)),
                                          manifest if check_sizes else None, content_types))
    took = F.sum("elapsed_ms") if "elapsed_ms" in made.columns else F.lit(0)
    fetch_ms = (made.where(F.col("attempt").between(1, max_attempts)).groupBy("name")
                .agg(took.alias("fetch_ms")))
    load_shards(run_id, fetched, pending, fetch_ms, ledger_root, store_root, landed_lines, max_records)
    written = read_ledger(spark, ledger_root).where(F.col("run_id") == run_id)
    if on_error == "raise":
        failed = written.where(F.col("status") == "failed").count()
        if failed:
            raise IngestError(f"{failed} shard(s) failed in run {run_id}; see the ledger")
    return written.select("name", "shard_key", "status", "n_records", "n_parts", "elapsed_ms",
                          "run_id", "finished_at")


def load_shards(run_id: int, fetched: DataFrame, pending: DataFrame, fetch_ms: DataFrame, ledger_root: str,
                store_root: str, landed_lines: Landed, max_records: int = DEFAULT_MAX_RECORDS) -> None:
    """Publish the records of the ``fetched`` names, then add a ledger row per ``pending`` shard.

    Shards are published together, so a shard's time is that of its attempts and, by its share
    of the records, a part of the time that publishing took."""
    t0 = time.monotonic()
    lines = landed_lines(fetched)
    good = stored(fetched.join(landed.dump_files(lines).withColumnRenamed("file_name", "name"), "name"), "dumps")
    good_lines = lines.join(good.select(F.col("name").alias("file_name")), "file_name", "left_semi")
    counts = stored(landed.shard_page_counts(good_lines, max_records), "page-counts")
    store.publish_records(framing.frame_records(good_lines), store_root, max_records, counts)
    published = counts.agg(F.sum("n_complete")).first()[0] or 1
    finished = dt.datetime.now(dt.timezone.utc)
    ms_per_record = (time.monotonic() - t0) * 1000 / published
    elapsed = F.coalesce("fetch_ms", F.lit(0)) + F.coalesce("n_complete", F.lit(0)) * F.lit(ms_per_record)
    rows = (pending.join(counts.select(F.col("file_name").alias("name"), "n_complete", "n_parts"), "name", "left")
            .join(fetch_ms, "name", "left")
            .select(F.lit(run_id).cast("long").alias("run_id"),
                    F.lit(finished).cast("timestamp").alias("finished_at"), "name", "shard_key",
                    F.when(F.col("n_complete").isNotNull(), "ok").otherwise("failed").alias("status"),
                    F.col("n_complete").alias("n_records"), "n_parts", elapsed.cast("long").alias("elapsed_ms")))
    rows.write.mode("append").parquet(ledger_root)


def _fresh_ledger(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_path(spark, "ledger")
    seed_ledger(tables.run_ledger(spark, tables_dir), root)
    return root


def ingest_dumps(spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS,
                 ledger_root: str | None = None, store_root: str | None = None) -> DataFrame:
    """The load driven by discovery: listed shards not yet loaded, fetched by replaying the
    attempt log, landed files taken from the table of their lines."""
    ledger_root = ledger_root or _fresh_ledger(spark, tables_dir)
    store_root = store_root or scratch_path(spark, "store")
    manifest = listing.discover_manifest(tables.index_pages(spark, tables_dir))
    result = ingest(spark, manifest, ledger_root, store_root,
                    replay_fetch(tables.fetch_log(spark, tables_dir)),
                    landed_from_table(tables.dump_lines(spark, tables_dir)),
                    max_records=max_records, on_error="record")
    return result.select("name", "shard_key", "status", "n_records", "n_parts", "elapsed_ms")


def requested_names(requests: DataFrame) -> DataFrame:
    """Distinct hand-typed names, trimmed; null and empty names dropped, case kept."""
    return (requests.select(trim_controls(F.col("name")).alias("name"))
            .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())


def ingest_named_shards(spark: SparkSession, tables_dir: str,
                        max_records: int = DEFAULT_MAX_RECORDS, ledger_root: str | None = None,
                        store_root: str | None = None) -> DataFrame:
    """The same load over a hand-made list of names instead of discovery; names holding
    ``/`` or ``..`` are refused and recorded as failed."""
    ledger_root = ledger_root or _fresh_ledger(spark, tables_dir)
    store_root = store_root or scratch_path(spark, "store")
    names = requested_names(tables.shard_requests(spark, tables_dir))
    result = ingest(spark, names, ledger_root, store_root,
                    replay_fetch(tables.fetch_log(spark, tables_dir)),
                    landed_from_table(tables.dump_lines(spark, tables_dir)),
                    max_records=max_records, on_error="record")
    return result.select("name", "shard_key", "status", "n_records", "n_parts", "elapsed_ms")


def ingest_until_complete(spark: SparkSession, tables_dir: str,
                          max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Rerun the load while a pending shard has another logged try; run k replays try k.

    Returns per starting shard the run that loaded it (or its number of tries when never
    loaded, 0 without tries) and its final status. Each run appends its ledger rows.
    """
    ledger_root = _fresh_ledger(spark, tables_dir)
    store_root = scratch_path(spark, "store")
    log = tables.fetch_log(spark, tables_dir)
    manifest = listing.discover_manifest(tables.index_pages(spark, tables_dir))
    start = ledger.pending_by_ledger(manifest, read_ledger(spark, ledger_root)).select(
        "name", "shard_key")
    start_root = scratch_path(spark, "start")
    start.write.parquet(start_root)
    start = spark.read.parquet(start_root)
    seeded_max = read_ledger(spark, ledger_root).agg(F.max("run_id")).first()[0] or 0
    numbered = attempt_ops.tries(log).where(F.col("try_no").isNotNull())
    try_counts = numbered.groupBy("name").agg(F.max("try_no").alias("n_tries"))
    landed_lines = landed_from_table(tables.dump_lines(spark, tables_dir))
    run = 1
    while True:
        current = read_ledger(spark, ledger_root)
        still = start.join(ledger.ok_keys(current), "shard_key", "left_anti")
        has_try = still.join(numbered.where(F.col("try_no") == run).select("name").distinct(),
                             "name", "left_semi")
        if has_try.isEmpty():
            break
        ingest(spark, still, ledger_root, store_root, replay_try(log, run), landed_lines,
               max_records=max_records, on_error="record")
        run += 1
    final = read_ledger(spark, ledger_root)
    loads = (final.where((F.col("status") == "ok") & (F.col("run_id") > seeded_max))
             .groupBy("name").agg(F.min("run_id").alias("loaded_run")))
    return (start.join(loads, "name", "left").join(try_counts, "name", "left")
            .select("name",
                    F.coalesce(F.col("loaded_run") - F.lit(seeded_max), F.col("n_tries"),
                               F.lit(0)).cast("int").alias("runs_needed"),
                    F.when(F.col("loaded_run").isNotNull(), F.lit("ok")).otherwise(
                        F.lit("failed")).alias("final_status")))
