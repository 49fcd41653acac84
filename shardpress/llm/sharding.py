"""Reproducible shuffle of a corpus into shards by a permutation of row numbers.

A Feistel network permutes the numbers of a power-of-four domain; a number that lands outside
the table is permuted again until it lies inside (cycle walking). So every row's shard and slot
can be computed from its row number, and the row at a given shard and slot can be computed
back, with no shuffled copy of the corpus and no table of positions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.operators.ordinals import global_order
from shardpress.session import ship_package

SHARDS = 24
ROUNDS = 6
ROW_OVERHEAD = 8


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = values + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [int(k) for k in _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) << np.uint64(32), seed)]


def _walk(numbers: np.ndarray, total: int, seed: int, inverse: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def permute(rows: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Shuffled positions of row numbers 0 to ``total`` - 1."""
    return _walk(rows, total, seed, inverse=False)


def row_at(shard: np.ndarray, slot: np.ndarray, total: int, shards: int = SHARDS,
           seed: int = 0) -> np.ndarray:
    """Row numbers of the rows at given shards and slots."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), total, seed, inverse=True)


def assign_shards(rows: DataFrame, order_cols: list[str], shards: int = SHARDS,
                  seed: int = 0) -> DataFrame:
    """Add ``position`` (row number by ``order_cols``), ``total_rows``, ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots run from 0 without gaps. ``order_cols``
    should tell rows apart: rows that tie are numbered in any order, so only they may swap
    places in a rerun. Nulls sort first; an empty table gives no rows.
    """
    ship_package(rows.sparkSession)

    @F.pandas_udf("long")
    def place(position: pd.Series, total: pd.Series) -> pd.Series:
        if position.empty:
            return position
        return pd.Series(permute(position.to_numpy(), int(total.iloc[0]), seed))

    placed = global_order(rows, order_cols).withColumn("slot", place("position", "total_rows"))
    return (placed.withColumn("shard", (F.col("slot") % shards).cast("int"))
            .withColumn("slot", F.expr(f"slot div {int(shards)}")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and a checksum of its text.

    Texts stay where they are: only their sizes and checksums are sorted. A null text counts
    as empty. Rows equal in id, size and checksum are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
