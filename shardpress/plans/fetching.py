"""Downloading listed shards from their mirrors into shared landing storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardpress.operators import listing
from shardpress.session import scratch_path
from shardpress.sources import tables, transport


def fetch_shards(spark: SparkSession, tables_dir: str, landing: str | None = None,
                 max_attempts: int = 1, timeout_s: float = 10.0) -> DataFrame:
    """One download attempt per listed shard from the enabled mirror that listed it; returns
    the attempt rows, written once to the landing area's log folder and read back."""
    landing = landing or scratch_path(spark, "landing")
    manifest = listing.discover_manifest(tables.index_pages(spark, tables_dir))
    mirrors = tables.mirrors(spark, tables_dir)
    attempts = transport.fetch_shards(transport.shard_targets(manifest, mirrors), landing,
                                      max_attempts=max_attempts, wait_s=(0.0, 0.0),
                                      timeout_s=timeout_s, slots=transport.download_slots(mirrors))
    log_root = f"{landing}/_attempts"
    attempts.write.parquet(log_root)
    return spark.read.parquet(log_root)
