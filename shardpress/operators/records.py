"""What is published from framed records: parts, their names and sizes, digests and profiles.

Only complete records are published. Part k of a shard holds its complete records
k*max_records .. (k+1)*max_records-1, counted from 0 in record order.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.functions.names import part_name
from shardpress.functions.text import code_points, utf8_bytes
from shardpress.session import ship_package

DEFAULT_MAX_RECORDS = 1_000_000


def complete_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("complete"))


def assign_parts(records: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Complete records with ``complete_seq`` (rank among the file's complete records) and
    ``part_no`` = complete_seq div max_records.

    A record stays open only when its file ends, so the one incomplete record a file can have
    is its last: the complete records are exactly record_seq 0, 1, 2, ... and their rank is
    their record_seq. No shuffle is needed to number them.
    """
    return (complete_records(records)
            .withColumn("complete_seq", F.col("record_seq"))
            .withColumn("part_no", F.expr(f"record_seq div {int(max_records)}")))


def part_summary(parted: DataFrame) -> DataFrame:
    """One row per (shard_key, part_no): n_records, the shard's n_parts and the part's name."""
    return name_parts(parted.groupBy("shard_key", "part_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(utf8_bytes(F.col("record")) + 1).alias("bytes")))


def name_parts(parts: DataFrame) -> DataFrame:
    """One row per part, with the number of its shard's parts and its published name added."""
    per_shard = Window.partitionBy("shard_key")
    return (parts.withColumn("n_parts", F.count(F.lit(1)).over(per_shard))
            .withColumn("part_name", part_name(F.col("shard_key"), F.col("part_no"), F.col("n_parts"))))


def record_length_stats(records: DataFrame) -> DataFrame:
    """Per shard: count, min, max and mean length in code points, and published UTF-8 bytes."""
    chars = code_points(F.col("record"))
    return (complete_records(records).groupBy("shard_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(chars).alias("min_chars"),
        F.max(chars).alias("max_chars"),
        F.avg(chars).alias("mean_chars"),
        F.sum(utf8_bytes(F.col("record")) + 1).alias("total_bytes")))


def record_length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 record length per shard from a mergeable quantile sketch;
    the rank error is about n / accuracy."""
    chars = code_points(F.col("record"))
    q = F.percentile_approx(chars, [0.5, 0.9, 0.99], accuracy)
    return (complete_records(records).groupBy("shard_key")
            .agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
            .select("shard_key", "n_records", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def _sha256_per_shard(batches):
    """Stream each shard's records, in order, through one SHA-256; memory stays one batch."""
    current, digest, count = None, None, 0
    for pdf in batches:
        for key, record in zip(pdf["shard_key"], pdf["record"]):
            if key != current:
                if current is not None:
                    yield pd.DataFrame({"shard_key": [current], "n_records": [count],
                                        "sha256": [digest.hexdigest()]})
                current, digest, count = key, hashlib.sha256(), 0
            digest.update(record.encode("utf-8"))
            digest.update(b"\n")
            count += 1
    if current is not None:
        yield pd.DataFrame({"shard_key": [current], "n_records": [count],
                            "sha256": [digest.hexdigest()]})


def line_digests(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """SHA-256 per shard_key of its ``record`` lines, each plus LF, in ``order_cols`` order.

    A digest of one ordered byte stream cannot be split, so each shard's lines are shuffled to
    one task, sorted there (spilling as needed) and streamed through the hash batch by batch.
    """
    ship_package(lines.sparkSession)
    ordered = (lines.select("shard_key", *order_cols, "record")
               .repartition("shard_key").sortWithinPartitions("shard_key", *order_cols))
    return ordered.mapInPandas(_sha256_per_shard,
                               "shard_key string, n_records long, sha256 string")


def shard_checksums(records: DataFrame) -> DataFrame:
    """SHA-256 of each shard's published bytes: complete records in order, each plus LF."""
    return line_digests(complete_records(records), ["record_seq"])
