"""Spreading pending shards over download slots.

``assign_buckets`` cuts the ordered work list into n contiguous slices of near-equal count;
``balance_by_size`` makes listed bytes, not counts, near-even. Both number rows in one global
order without a single-task window (see ``ordinals.global_order``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress.operators.ordinals import global_order


def assign_buckets(rows: DataFrame, order_cols: list, n: int = 4) -> DataFrame:
    """Add ``position`` and ``bucket`` = ((position + 1) * n - 1) div N: contiguous slices whose
    sizes differ by at most one, the larger ones last."""
    ranked = global_order(rows, order_cols)
    bucket = F.floor(((F.col("position") + 1) * n - 1) / F.col("total_rows")).cast("int")
    return ranked.withColumn("bucket", bucket).drop("total_rows")


def bucket_report(assigned: DataFrame, n: int = 4) -> DataFrame:
    """One row per bucket 0..n-1, empty ones included: names in position order, their count
    and listed bytes."""
    spark = assigned.sparkSession
    per_bucket = assigned.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_shards"),
        F.array_sort(F.collect_list(F.struct("position", "name"))).alias("s"),
        F.try_sum("size_bytes").alias("total_bytes"))
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(per_bucket, "bucket", "left")
            .select("bucket",
                    F.coalesce("n_shards", F.lit(0)).cast("long").alias("n_shards"),
                    F.coalesce(F.transform("s", lambda x: x["name"]),
                               F.array().cast("array<string>")).alias("names"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes")))


def balance_by_size(rows: DataFrame, n: int = 4) -> DataFrame:
    """Give each row a bucket 0..n-1 so that the largest bucket total is at most the mean plus
    the largest single size.

    Rows are laid end to end in descending size order; a row goes to the bucket in which its
    start offset falls when the total is cut into n equal spans. A bucket then holds at most one
    span plus the overhang of its last row. With no bytes at all, rows are dealt by position.
    """
    sized = rows.withColumn("_size", F.coalesce(F.col("size_bytes"), F.lit(0))
                            .cast("decimal(38,0)"))
    ordered = global_order(sized, [F.col("_size").desc(), F.col("name")], sums=["_size"])
    by_bytes = F.floor(F.col("_size_before") * n / F.col("_size_total")).cast("int")
    bucket = F.when(F.col("_size_total") > 0, F.least(by_bytes, F.lit(n - 1))).otherwise(
        (F.col("position") % n).cast("int"))
    return ordered.withColumn("bucket", bucket).drop("_size", "_size_before", "_size_total",
                                                      "total_rows")
