"""Merkle manifest of a dataset: one digest that proves every row of it.

Each row is a leaf. A group's leaves form a tree in which every ``RUN`` neighbouring nodes are
hashed into their parent, and the groups' roots form one more tree of the same shape. A row's
proof is the list of its siblings on the way up. Whoever holds the root can check a row and its
proof without seeing any other row.

Nodes are worked on in aligned blocks of ``BLOCK``. A block keeps each of its levels as one
string of hex digests, so that a run is a substring of fixed width, its hash is the parent, and
what stands on either side of a node in the run are its siblings. The blocks' roots are the
nodes of the next round, 256 times fewer each time. No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardpress.operators.ordinals import global_order, rank_in_blocks
from shardpress.session import stored

RUN = 16
BLOCK = RUN * RUN
DIGEST = 64
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_SIBLINGS = "cast(array() as array<struct<before string, after string>>)"


def leaf(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for a null, else the byte count, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda below, siblings: F.sha2(
        F.concat(siblings["before"], below, siblings["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _is_hashed(level: str) -> Column:
    """Whether a block's level has parents. A tree's only node is its root and has none."""
    return (F.col("block") > 0) | (F.length(level) > DIGEST)


def _parents(level: str) -> Column:
    runs = F.sequence(F.lit(0), F.expr(f"(length({level}) - 1) div {RUN * DIGEST}").cast("int"))
    hashed = F.transform(runs, lambda run: F.sha2(
        F.substring(level, run * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST)), 256))
    return F.when(_is_hashed(level), F.array_join(hashed, "")).otherwise(F.col(level))


def _siblings(level: str, index: Column) -> Column:
    """What stands before and after a node in its run; no entry where the level has no parents."""
    run = F.substring(level, F.floor(index / RUN).cast("int") * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST))
    own = (index % RUN) * DIGEST
    sides = F.struct(F.substring(run, F.lit(1), own).alias("before"),
                     F.substring(run, own + DIGEST + 1, F.lit(RUN * DIGEST)).alias("after"))
    return F.when(_is_hashed(level), F.array(sides)).otherwise(F.expr(NO_SIBLINGS))


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node (tree, position, node, row) with its ``proof`` and the ``roots`` above it.

    ``finish`` gets the trees' roots as such nodes, and returns the proof and roots of each."""
    members = F.sort_array(F.collect_list(F.struct("position", "node", "row")))
    blocks = stored(nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block"))
                    .agg(members.alias("members"))
                    .select("tree", "block", F.array_join("members.node", "").alias("nodes"),
                            F.col("members.row").alias("rows"))
                    .withColumn("parents", _parents("nodes"))
                    .withColumn("top", _parents("parents")), "merkle-blocks")
    tops = blocks.select("tree", F.col("block").alias("position"), F.col("top").alias("node"),
                         F.struct("block").alias("row"))
    above = finish(tops) if blocks.where("block > 0").isEmpty() else _prove(tops, finish)
    above = above.select("tree", F.col("position").alias("block"), F.col("proof").alias("above"), "roots")
    at = F.col("at")
    return (blocks.join(above, ["tree", "block"])
            .select("tree", "block", "nodes", "parents", "above", "roots", F.posexplode("rows").alias("at", "row"))
            .select("tree", (F.col("block") * BLOCK + at).alias("position"), "row", "roots",
                    F.concat(_siblings("nodes", at), _siblings("parents", F.floor(at / RUN).cast("int")),
                             "above").alias("proof")))


def _join_trees(tops: DataFrame) -> DataFrame:
    """Make the trees' roots, in order of the trees' names, the leaves of one last tree."""
    placed = global_order(tops.select("tree", "node"), ["tree"]).select(
        F.lit("").alias("tree"), "position", "node", F.struct("tree", "node").alias("row"))
    proven = _prove(placed, lambda top: top.select(
        "tree", "position", F.expr(NO_SIBLINGS).alias("proof"), F.array("node").alias("roots")))
    return proven.select("row.tree", F.lit(0).cast("long").alias("position"), "proof",
                         F.array_append("roots", F.col("row.node")).alias("roots"))


def prove_rows(rows: DataFrame, group_col: str = "source", order_col: str = "doc_id",
               fields: Sequence[str] = DOCUMENT_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """The manifest of a table: ``order_col``, the columns in ``keep``, each row's ``leaf``, its
    group's ``subroot``, the ``root`` and the ``proof`` (``before`` and ``after`` per level).

    Groups are ordered by their names' bytes and rows by ``order_col``, nulls first. Rows that tie
    are ordered by their leaves, so repeated rows may swap places but change no digest. Nulls have
    a digest of their own. An empty table gives no rows, and has no root.
    """
    kept = F.struct(order_col, *keep, leaf(*[F.col(f) for f in fields]).alias("leaf"))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(rows.select(group.alias("tree"), kept.alias("row")), "merkle-leaves")  # reads texts once
    ordered = stored(leaves.orderBy("tree", f"row.{order_col}", "row.leaf")
                     .withColumn("id", F.monotonically_increasing_id()), "merkle-order")
    placed = rank_in_blocks(ordered.withColumn("part", F.shiftright("id", 33)), ["tree"], "part", "id",
                            "position")
    proven = _prove(placed.select("tree", "position", F.col("row.leaf").alias("node"), "row"), _join_trees)
    return proven.select("row.*", F.col("roots")[1].alias("subroot"), F.col("roots")[0].alias("root"), "proof")
