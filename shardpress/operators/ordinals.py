"""Positions within a group without a window over the whole group.

A window partitioned by file puts every row of a file into one task, and one shard may hold a
large share of all rows. These helpers cut each group into blocks of consecutive order values,
count or summarise each block, carry the totals over a small per-block table, and finish with
windows bounded by the block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.session import stored

DEFAULT_BLOCK = 1 << 16


def block_of(order_col: str, block_size: int):
    """Block number of an integral order value; monotone in the value."""
    return F.expr(f"`{order_col}` div {int(block_size)}")


def rank_within(df: DataFrame, keys: Sequence[str], order_col: str, out_col: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row among its ``keys`` group by ``order_col``.

    ``order_col`` must be integral and unique within a group. One shuffle moves the rows to
    their (group, block); only the per-block counts are scanned per group.
    """
    keys = list(keys)
    blk = "_rank_block"
    rows = df.withColumn(blk, block_of(order_col, block_size)).repartition(*keys, blk)
    counts = rows.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_rank_n"))
    preceding = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("_rank_n").over(preceding), F.lit(0))
                            .alias("_rank_base"))
    local = Window.partitionBy(*keys, blk).orderBy(order_col)
    return (rows.join(offsets, [*keys, blk])
            .withColumn(out_col, (F.col("_rank_base") + F.row_number().over(local) - 1).cast("long"))
            .drop(blk, "_rank_base"))


def global_order(df: DataFrame, order_cols: Sequence, sums: Sequence[str] = ()) -> DataFrame:
    """Add ``position`` (0-based rank in the total order ``order_cols``), ``total_rows`` and,
    for each column in ``sums``, ``<col>_before`` (the sum over all earlier rows) and
    ``<col>_total``.

    The sorted rows are written once, each with its partition and its place there. Positions
    and partition offsets both come from that copy: sorting twice could cut the range at
    different values, and positions would repeat. The offsets table has one row per
    partition, so it may be broadcast. ``order_cols`` must give a total order.
    """
    ordered = stored(df.orderBy(*order_cols)
                     .withColumn("_go_id", F.monotonically_increasing_id()), "ordered")
    ordered = (ordered.withColumn("_go_part", F.shiftright("_go_id", 33))
               .withColumn("_go_local", F.col("_go_id").bitwiseAND((1 << 33) - 1)))
    totals = ordered.groupBy("_go_part").agg(
        F.count(F.lit(1)).alias("_go_n"),
        *[F.coalesce(F.sum(col), F.lit(0)).alias(f"_go_sum_{col}") for col in sums])
    earlier = Window.orderBy("_go_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_go_part",
        F.coalesce(F.sum("_go_n").over(earlier), F.lit(0)).alias("_go_base"),
        F.sum("_go_n").over(everything).alias("total_rows"),
        *[F.coalesce(F.sum(f"_go_sum_{col}").over(earlier), F.lit(0)).alias(f"_go_base_{col}")
          for col in sums],
        *[F.sum(f"_go_sum_{col}").over(everything).alias(f"{col}_total") for col in sums])
    out = ordered.join(F.broadcast(offsets), "_go_part").withColumn(
        "position", (F.col("_go_base") + F.col("_go_local")).cast("long"))
    if sums:
        before = (Window.partitionBy("_go_part").orderBy("_go_id")
                  .rowsBetween(Window.unboundedPreceding, -1))
        for col in sums:
            out = out.withColumn(f"{col}_before", F.col(f"_go_base_{col}")
                                 + F.coalesce(F.sum(col).over(before), F.lit(0)))
    return out.drop(*[c for c in out.columns if c.startswith("_go_")])


def rank_in_blocks(df: DataFrame, keys: Sequence[str], block_col: str, order_col: str,
                   out_col: str) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within ``keys`` ordered by
    (``block_col``, ``order_col``), where blocks are already bounded groups such as file splits.
    """
    keys = list(keys)
    rows = df.repartition(*keys, block_col)
    counts = rows.groupBy(*keys, block_col).agg(F.count(F.lit(1)).alias("_rank_n"))
    preceding = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, block_col,
                            F.coalesce(F.sum("_rank_n").over(preceding), F.lit(0))
                            .alias("_rank_base"))
    local = Window.partitionBy(*keys, block_col).orderBy(order_col)
    return (rows.join(offsets, [*keys, block_col])
            .withColumn(out_col, (F.col("_rank_base") + F.row_number().over(local) - 1)
                        .cast("long"))
            .drop("_rank_base"))
