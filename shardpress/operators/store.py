"""The store folder as the loader sees it: which shards look done, and which files are wrong.

Inputs are listings of (path, file_name, length, modified). Outputs are named ``<key>`` for a
one-part shard and ``<key>-part-NNNNN`` otherwise; only files directly under the store count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress.functions.names import is_part_file, store_key
from shardpress.operators.ledger import distinct_rows, latest_ok, ok_keys

DEFAULT_STORE = "/data/dumps/store"


def direct_files(listing: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Files lying directly under ``root``: path equals root, a slash and the file name."""
    return listing.where(F.col("path") == F.concat(F.lit(root.rstrip("/") + "/"),
                                                   F.col("file_name")))


def done_keys(listing: DataFrame, root: str = DEFAULT_STORE, exact_names: bool = False) -> DataFrame:
    """Shard keys the store holds. By default part suffixes are dropped, so a multi-part
    shard counts; ``exact_names`` keeps the file name as it is, as the original skip rule did."""
    files = direct_files(listing, root)
    key = F.col("file_name") if exact_names else store_key(F.col("file_name"))
    return files.select(key.alias("shard_key")).distinct()


def pending_shards(manifest: DataFrame, listing: DataFrame, root: str = DEFAULT_STORE,
                   exact_names: bool = False) -> DataFrame:
    """Manifest rows whose shard key is not in the store (an anti-join; duplicates kept)."""
    return manifest.join(done_keys(listing, root, exact_names), "shard_key", "left_anti")


def store_usage(listing: DataFrame) -> DataFrame:
    """File count and bytes per folder, plus a grand total with a null folder."""
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return (listing.withColumn("dir", folder).rollup("dir")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("bytes")))


def _expected_parts(ledger: DataFrame) -> DataFrame:
    """(shard_key, n_parts, part_no, expected name) for the latest ok run of each shard."""
    parts = latest_ok(ledger).where(F.col("n_parts") > 0)
    exploded = parts.withColumn("part_no", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                F.col("n_parts") - 1)))
    name = F.when(F.col("n_parts") == 1, F.col("shard_key")).otherwise(
        F.format_string("%s-part-%05d", F.col("shard_key"), F.col("part_no")))
    return exploded.withColumn("expected_name", name)


def missing_parts(listing: DataFrame, ledger: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Shards the ledger calls loaded whose expected part files are not all in the store."""
    present = direct_files(listing, root).select(F.col("file_name").alias("expected_name"))
    missing = _expected_parts(ledger).join(present, "expected_name", "left_anti")
    return (missing.groupBy("shard_key", "n_parts")
            .agg(F.array_sort(F.collect_list("part_no")).alias("missing")))


def stale_parts(listing: DataFrame, ledger: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Direct files of a loaded shard that its latest ok run did not write."""
    files = direct_files(listing, root).withColumn("shard_key", store_key(F.col("file_name")))
    latest = latest_ok(ledger)
    expected = _expected_parts(ledger).select(
        "shard_key", F.col("expected_name").alias("file_name"))
    reason = F.when(is_part_file(F.col("file_name")), F.lit("extra_part")).otherwise(
        F.lit("single_name"))
    return (files.join(latest, "shard_key")
            .join(expected, ["shard_key", "file_name"], "left_anti")
            .select("path", "shard_key", "n_parts", reason.alias("reason")))


def store_orphans(listing: DataFrame, known_keys: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Direct files whose key belongs to no known shard."""
    files = direct_files(listing, root).withColumn("shard_key", store_key(F.col("file_name")))
    return (files.join(known_keys.select("shard_key").distinct(), "shard_key", "left_anti")
            .select("path", "file_name", "length"))


def ledger_vs_store(listing: DataFrame, ledger: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Shard keys loaded by only one account: ``ledger_only`` or ``store_only``."""
    stored = (direct_files(listing, root).where(F.col("length") > 0)
              .select(store_key(F.col("file_name")).alias("shard_key")).distinct()
              .withColumn("in_store", F.lit(True)))
    ok = ok_keys(ledger).withColumn("in_ledger", F.lit(True))
    both = stored.join(ok, "shard_key", "full_outer")
    state = (F.when(F.col("in_store").isNull(), F.lit("ledger_only"))
             .when(F.col("in_ledger").isNull(), F.lit("store_only")))
    return both.select("shard_key", state.alias("state")).where(F.col("state").isNotNull())


def suspect_files(listing: DataFrame, root: str = DEFAULT_STORE) -> DataFrame:
    """Direct files that would wrongly count as done: empty ones and leftover ``.bz2`` copies."""
    files = direct_files(listing, root).where(~F.col("file_name").rlike(r"^[._]"))
    reason = (F.when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("file_name").endswith(".bz2"), F.lit("compressed_copy")))
    return (files.select("path", "length", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def restart_reasons(manifest: DataFrame, ledger: DataFrame, listing: DataFrame,
                    root: str = DEFAULT_STORE) -> DataFrame:
    """Names a restarted load must redo: ``failed`` (ran, never ok), ``uncommitted`` (data in
    the store without a ledger row) or ``new``."""
    pending = manifest.join(ok_keys(ledger), "shard_key", "left_anti")
    ran = ledger.select("shard_key").distinct().withColumn("ran", F.lit(True))
    stored = (direct_files(listing, root)
              .select(store_key(F.col("file_name")).alias("shard_key")).distinct()
              .withColumn("stored", F.lit(True)))
    reason = (F.when(F.col("ran"), F.lit("failed"))
              .when(F.col("stored"), F.lit("uncommitted"))
              .otherwise(F.lit("new")))
    return (pending.join(ran, "shard_key", "left").join(stored, "shard_key", "left")
            .select("name", "shard_key", reason.alias("reason")))


def ledger_part_audit(ledger: DataFrame, listing: DataFrame, lines: DataFrame,
                      root: str = DEFAULT_STORE) -> DataFrame:
    """Each ``ok`` row of the ledger against the part files that its shard has in the store now.

    ``lines`` has the line count of each path. ``n_lines`` is 0 without files and null when a file was
    not counted. ``parts_ok`` and ``records_ok`` are null when a side is unknown. ``is_latest`` marks the
    shard's last ``ok`` row: the output of earlier ones may have been replaced since."""
    ok = distinct_rows(ledger).where("status = 'ok'")
    files = (direct_files(listing, root).join(lines, "path", "left")
             .groupBy(store_key(F.col("file_name")).alias("shard_key"))
             .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("counted"),
                  F.bool_and(F.col("n_lines").isNotNull()).alias("all_counted")))
    last = ok.groupBy("shard_key").agg(F.max(F.struct("finished_at", "run_id")).alias("last"))
    n_lines = F.when(F.col("n_files").isNull(), 0).when(F.col("all_counted"), F.col("counted"))
    return (ok.join(files, "shard_key", "left").join(last, "shard_key")
            .withColumn("n_lines", n_lines.cast("long"))
            .withColumn("n_files", F.coalesce("n_files", F.lit(0)).cast("long"))
            .select("run_id", "name", "shard_key", "n_parts", "n_files",
                    (F.col("n_files") == F.col("n_parts")).alias("parts_ok"), "n_records", "n_lines",
                    (F.col("n_lines") == F.col("n_records")).alias("records_ok"),
                    (F.struct("finished_at", "run_id") == F.col("last")).alias("is_latest")))
