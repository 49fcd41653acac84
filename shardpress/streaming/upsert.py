"""Keyed result tables kept current by streaming queries.

A streaming aggregation in update mode emits, per micro-batch, the current value of every key
that changed. ``versioned_upsert`` merges those rows into a table stored as one folder per
batch (``batch=<id>``): batch k reads the newest folder below k, lets each key's new row
replace the old one, and writes folder k. Re-running batch k after a failure rewrites folder k
from the same input, so with the query's checkpoint every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The newest batch folder of the table at ``root`` (below batch ``below``), or None."""
    try:
        versions = spark.read.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if below is not None:
        versions = versions.where(F.col("batch") < below)
    top = versions.agg(F.max("batch")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("batch") == top).drop("batch")


def versioned_upsert(root: str, keys: Sequence[str]):
    """A ``foreachBatch`` handler replacing each key's row by the batch's row for it."""
    keys = list(keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_version(spark, root, below=batch_id)
        if previous is None:
            merged = batch
        else:
            merged = previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{root}/batch={int(batch_id)}")

    return handle


def read_result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current table; empty with ``schema`` when no batch has landed yet."""
    current = latest_version(spark, root)
    return current if current is not None else spark.createDataFrame([], schema)
