"""Approximate nearest neighbours from a forest of random-projection trees.

Every inner node of a tree splits space half-way between two random vectors. A query walks all
trees at once: one priority queue holds the unvisited branches of the whole forest, nearest
first, and the walk ends when the leaves it has reached hold enough vectors. Queries and
vectors then meet leaf by leaf, and exact distances rank what was found.

The trees are fitted on a bounded sample. Every vector is indexed, in one leaf of each tree. How far
a walk goes is measured, not set: some sampled queries are compared with every vector, and walks go
as far as it takes to find the wanted part of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.session import ship_package, stored

NEIGHBOURS = 10
TREES = 12
#: Vectors that a leaf should hold.
LEAF_VECTORS = 128
#: The part of the true neighbours that walks should find.
RECALL = 0.95
#: It is measured on so many sampled queries.
MEASURED_QUERIES = 100
#: The trees are fitted on at most this many distinct vectors.
SAMPLE_VECTORS = 20_000
#: Distances to this many of them bound how far a query's answers can lie.
RADIUS_VECTORS = 5_000
#: So many times the wanted number lie within the bound, so that a walk that misses some has enough.
RADIUS_RANK = 4


class Tree:
    """Splits as arrays: a node's plane, and its children. Leaves have no children."""

    def __init__(self, sample: np.ndarray, leaf_size: float, rng: np.random.Generator):
        self.normals, self.offsets, self.children, self.share = [], [], [], []
        self._grow(sample, np.arange(len(sample)), leaf_size, len(sample), rng)
        self.normals = np.array(self.normals)
        self.offsets, self.children = np.array(self.offsets), np.array(self.children)

    def _grow(self, sample, members, leaf_size, total, rng) -> int:
        node = len(self.offsets)
        self.share.append(len(members) / max(total, 1))
        self.children.append([-1, -1])
        self.normals.append(np.zeros(sample.shape[1]))
        self.offsets.append(0.0)
        if len(members) <= max(leaf_size, 1):
            return node
        a, b = sample[rng.choice(members, 2, replace=False)]
        normal = (a - b) / np.linalg.norm(a - b)
        offset = normal @ (a + b) / 2
        right = sample[members] @ normal > offset
        if right.all() or not right.any():
            return node
        self.normals[node], self.offsets[node] = normal, offset
        self.children[node] = [self._grow(sample, members[~right], leaf_size, total, rng),
                               self._grow(sample, members[right], leaf_size, total, rng)]
        return node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        nodes = np.zeros(len(vectors), np.int64)
        inner = np.flatnonzero(self.children[nodes, 0] >= 0)
        while len(inner):
            at = nodes[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.offsets[at]
            nodes[inner] = self.children[at, right.astype(int)]
            inner = inner[self.children[nodes[inner], 0] >= 0]
        return nodes


def walk(trees: list[Tree], query: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """All leaves of the forest, nearest first: tree, leaf, and the share of all vectors that the leaves
    up to this one hold, added up over the trees."""
    queue = [(0.0, number, 0) for number in range(len(trees))]
    share = 0.0
    while queue:
        distance, number, node = heapq.heappop(queue)
        tree = trees[number]
        while tree.children[node][0] >= 0:
            margin = float(tree.normals[node] @ query - tree.offsets[node])
            near, far = (1, 0) if margin > 0 else (0, 1)
            heapq.heappush(queue, (max(distance, abs(margin)), number, int(tree.children[node][far])))
            node = int(tree.children[node][near])
        share += tree.share[node]
        yield number, node, share


def search(trees: list[Tree], query: np.ndarray, wanted_share: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs, nearest first, until they hold ``wanted_share`` of all vectors."""
    found = []
    for number, leaf, share in walk(trees, query):
        found.append((number, leaf))
        if share >= wanted_share:
            break
    return found


def shares_to_find(trees: list[Tree], query: np.ndarray, neighbours: np.ndarray) -> list[float]:
    """The share of all vectors that a walk has to reach to find each of the ``neighbours``."""
    leaves = np.stack([tree.leaves(neighbours) for tree in trees])
    missing, shares = np.ones(len(neighbours), bool), []
    for number, leaf, share in walk(trees, query):
        met = missing & (leaves[number] == leaf)
        shares += [share] * int(met.sum())
        missing &= ~met
        if not missing.any():
            break
    return shares


def _true_neighbours(points: DataFrame, queries: np.ndarray, keep: int) -> DataFrame:
    """The ``keep`` nearest of all ``points`` (point, embedding) to each of a few queries: query (its
    number), embedding. Each batch passes on its own nearest alone."""
    def nearest_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = np.array(batch.column(1).to_pylist(), np.float64)
                for number, query in enumerate(queries):
                    scores = ((matrix - query) ** 2).sum(axis=1)
                    best = np.argsort(scores, kind="stable")[:keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), number)), pa.array(scores[best]), *batch.take(pa.array(best)).columns],
                        names=["query", "score", "point", "embedding"])

    by_score = Window.partitionBy("query").orderBy("score", "point")
    return (points.select("point", "embedding")
            .mapInArrow(nearest_of_batch, "query long, score double, point long, embedding array<double>")
            .withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= keep).select("query", "embedding"))


def share_for_recall(trees: list[Tree], points: DataFrame, queries: np.ndarray, keep: int, recall: float) -> float:
    """How large a share of all ``points`` walks must reach to find the part ``recall`` of the ``keep``
    nearest points to these queries."""
    found = _true_neighbours(points, queries, keep).toPandas()
    shares = [share for number, rows in found.groupby("query")
              for share in shares_to_find(trees, queries[number], np.stack(rows["embedding"]))]
    return float(np.quantile(shares, recall, method="higher")) if shares else 0.0


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the commonest length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("embedding") == (lengths["length"] if lengths else 0)).distinct()


def nearest(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS,
            recall: float = RECALL) -> DataFrame:
    """For each row that the SQL condition ``is_query`` picks, its nearest other rows found:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Ties go to the smaller id. Rows with a null id, or a vector that is null, zero, not finite
    or of an uncommon length, take no part; rows repeated whole count once. Equal vectors are
    searched as one, represented by as many of their smallest ids as an answer can hold.
    ``recall`` is the part of the true neighbours to find, on average.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(_usable(vectors), "vectors")
    keep = neighbours + 1  # a query finds itself too
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= keep)
                    .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .withColumn("point", F.col("ids")[0]), "points")
    total = points.count()
    sample = points.select("embedding").orderBy(F.xxhash64("point"), "point").limit(SAMPLE_VECTORS).toPandas()
    data = np.array(sample["embedding"].tolist() or np.zeros((0, 1)), np.float64)
    rng = np.random.default_rng(7)
    leaf = LEAF_VECTORS * len(data) / max(total, 1)
    trees = [Tree(data, leaf, rng) for _ in range(TREES)]
    forest = spark.sparkContext.broadcast(trees)
    wanted = share_for_recall(trees, points, data[:MEASURED_QUERIES], keep, recall)
    near_sample = spark.sparkContext.broadcast(data[:RADIUS_VECTORS])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = np.array(batch.column(1).to_pylist(), np.float64)
                for number, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(matrix), number)), pa.array(tree.leaves(matrix)), *batch.columns],
                        names=["tree", "leaf", "point", "embedding"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for point, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                number, leaf = zip(*search(forest.value, np.array(vector), wanted))
                distances = np.sort(np.sqrt(((near_sample.value - vector) ** 2).sum(axis=1)))
                radius = distances[RADIUS_RANK * keep] if len(distances) > RADIUS_RANK * keep else np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number, pa.int64()), pa.array(leaf, pa.int64()), pa.array([point] * len(leaf)),
                     pa.array([vector] * len(leaf), pa.list_(pa.float64())),
                     pa.array([radius] * len(leaf), pa.float64())],
                    names=["tree", "leaf", "point", "embedding", "radius"])

    def ranked(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(queries):
            matrix, ids = np.stack(members["embedding"]), members["point"].to_numpy()
            for point, vector, radius in zip(queries["point"], queries["embedding"], queries["radius"]):
                scores = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids, scores))[:keep]
                best = best[scores[best] <= radius]
                out.append(pd.DataFrame({"query": point, "point": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "point": [], "score": []})

    in_leaf = "tree long, leaf long, point long, embedding array<double>"
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = points.join(queries.select("embedding").distinct(), "embedding", "left_semi").select("point", "embedding")
    found = (points.select("point", "embedding").mapInArrow(indexed, in_leaf).groupBy("tree", "leaf")
             .cogroup(asked.mapInArrow(probed, f"{in_leaf}, radius double").groupBy("tree", "leaf"))
             .applyInPandas(ranked, "query long, point long, score double").distinct())
    best = Window.partitionBy("query").orderBy("score", "point")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= keep).drop("n")
    answers = (found.join(points.select("point", F.explode("ids").alias("vec_id")), "point")
               .join(points.select(F.col("point").alias("query"), "embedding"), "query")
               .select("embedding", "vec_id", "score").join(queries, "embedding").filter("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth row of the embeddings table."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 100 = 0")
