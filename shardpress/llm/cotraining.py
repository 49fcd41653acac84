"""Quality classifier trained by co-training on two views of a document.

The text view sees what is written: how often each pair of neighbouring bytes occurs. The page
view sees what the page is like: its source, language, length and the layout of its lines. Each
view has a logistic regression. Over several rounds, each model scores all unlabelled documents
and labels some of those it is sure about for the other one. At the end both are calibrated on
labelled documents that neither has trained on, and their calibrated log-odds are combined into
one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.llm.workers import forget, small_batches
from shardpress.session import ship_package, stored

#: Training reads at most this many labelled documents, picked by hash.
TRAINING_DOCUMENTS = 8_000
ROUNDS = 4
#: Each view labels at most this many documents for the other in a round, picked by hash from all
#: those it is sure about. A fit happens in one process, so what it reads is bounded.
EXCHANGED_DOCUMENTS = 400
CONFIDENT = 0.95
REJECT_BELOW = 0.5

PAIR_BUCKETS = 512
CATEGORY_BUCKETS = 32
#: Documents that a task turns into features at a time.
SLICE_ROWS = 512
#: Number of features in each view.
WIDTHS = {"words": PAIR_BUCKETS + 2, "page": 2 * CATEGORY_BUCKETS + 8}


def text_view(data: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, then how much the pairs repeat."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(raw) < 2:
        return np.zeros(PAIR_BUCKETS + 2, np.float32)
    pairs = (raw[:-1] << 8) | raw[1:]
    buckets = np.bincount((pairs * np.uint32(0x9E3779B1)) >> np.uint32(23), minlength=PAIR_BUCKETS)
    shares = buckets / len(pairs)
    seen = shares[shares > 0]
    return np.concatenate([np.sqrt(shares), [-(seen * np.log2(seen)).sum() / 9, shares.max()]]
                          ).astype(np.float32)


def page_view(data: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Hashed source and language, the length, and the lines' number, length and punctuation."""
    out = np.zeros(2 * CATEGORY_BUCKETS + 8, np.float32)
    for at, name in enumerate((lang, source)):
        out[at * CATEGORY_BUCKETS + crc32((name or "").encode()) % CATEGORY_BUCKETS] = 1
    size, lines = max(len(data), 1), data.count(b"\n") + 1
    marks = [data.count(c) / size for c in (b" ", b".", b",", b"|", b"!")]
    out[2 * CATEGORY_BUCKETS:] = [np.log10(size) / 6, np.log10(lines) / 4, np.log10(size / lines) / 5,
                                  *(np.sqrt(marks))]
    return out


def _probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method, both classes weighing the same; bias last."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (p - labels)) / len(x) + penalty * weights
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x / len(x)
        weights -= np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    return weights


class CoTrained:
    """Two fitted views and the weights that combine their log-odds."""

    def __init__(self, views: list[np.ndarray], combine: np.ndarray):
        self.views, self.combine = views, combine

    def scores(self, by_view: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combined score, text score and page score of each document, each from 0 to 1."""
        single = [_probability(w, x) for w, x in zip(self.views, by_view)]
        return _probability(self.combine, _log_odds(single)), *single


def _log_odds(probabilities: list[np.ndarray]) -> np.ndarray:
    clipped = np.clip(np.stack(probabilities, axis=1), 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def _features(text: str | None, lang: str | None, source: str | None) -> list[np.ndarray]:
    data = (text or "").encode()
    return [text_view(data), page_view(data, lang, source)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that workers stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _matrices(columns: dict) -> list[np.ndarray]:
    """One matrix per view from its stored features, a row per document."""
    return [np.frombuffer(b"".join(columns[name]), np.float16).reshape(-1, width).astype(np.float32)
            for name, width in WIDTHS.items()]


def featurise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (a hash that equal documents share) and both views' features."""

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in _slices(batches):
            rows = [_features(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array([row[k].astype(np.float16).tobytes() for row in rows], pa.binary())
                                       for k in (0, 1))], names=["doc_id", "content", *WIDTHS])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text", "lang", "source").alias("content"),
                       "text", "lang", "source").mapInArrow(
        views, "doc_id long, content long, words binary, page binary")


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the documents labelled 0 or 1, and never both."""
    return (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.max("quality").cast("int").alias("label"), F.min("quality").alias("low"))
            .filter("label = low").drop("low"))


def sure_documents(features: DataFrame, known: DataFrame, views: list[np.ndarray], taken: list[set[int]],
                   number: int) -> DataFrame:
    """Unlabelled documents that a view is sure about: ``teacher`` (the view), ``content``, ``label``
    and both views' features.

    Every unlabelled document is scored. Of the sure ones, a hash that differs between rounds
    (``number``) picks up to ``EXCHANGED_DOCUMENTS`` for each view. Equal documents count once, and
    those in ``taken`` were labelled by the view before.
    """
    earlier = [np.array(sorted(contents), np.int64) for contents in taken]

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            contents = batch.column("content").to_numpy()
            by_view = _matrices({name: batch.column(name).to_pylist() for name in WIDTHS})
            for teacher, (weights, matrix) in enumerate(zip(views, by_view)):
                p = _probability(weights, matrix)
                at = np.flatnonzero((np.maximum(p, 1 - p) >= CONFIDENT) & ~np.isin(contents, earlier[teacher]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), pa.array(contents[at]),
                     pa.array(np.full(len(at), teacher, np.int32)), pa.array((p[at] > 0.5).astype(np.int32))],
                    names=["doc_id", "content", "teacher", "label"])

    order = Window.partitionBy("teacher").orderBy(F.xxhash64(F.lit(number), "content"), "content")
    chosen = (features.mapInArrow(taught, "doc_id long, content long, teacher int, label int")
              .join(known, "doc_id", "left_anti").select("teacher", "content", "label")
              .dropDuplicates(["teacher", "content"])
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= EXCHANGED_DOCUMENTS).drop("n"))
    return (features.select("content", *WIDTHS).join(F.broadcast(chosen), "content")  # two views' picks
            .dropDuplicates(["teacher", "content"]))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views on at most ``limit`` labelled documents and on what they label for each other.

    Labels other than 0 and 1, and ids labelled both ways, are left out. Every fourth labelled
    document of either kind is held back for calibration. With fewer than 20 labelled documents, or
    fewer than four of a kind, there is nothing to learn from: every document scores near 1, so
    none is rejected.
    """
    ship_package(docs.sparkSession)
    known = known_labels(labels)
    with small_batches(docs.sparkSession):
        features = stored(featurise(docs), "features")
    picked = (features.select("doc_id").distinct().join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = (features.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])  # at most ``limit`` rows
              .toPandas().sort_values("doc_id", kind="stable"))
    labelled, kinds = _matrices(sample), sample["label"].to_numpy(np.float64)
    held = np.zeros(len(kinds), bool)
    for kind in (0, 1):
        held[np.flatnonzero(kinds == kind)[3::4]] = True
    if len(kinds) < 20 or len(set(kinds[held])) < 2:
        bias = float(_log_odds([np.array([1.0])])[0, 0])
        return CoTrained([np.append(np.zeros(width), bias) for width in WIDTHS.values()], np.array([0.5, 0.5, 0.0]))

    pools = [(x[~held], kinds[~held]) for x in labelled]
    views, taken = [fit(*pool) for pool in pools], [set(), set()]
    for number in range(rounds):
        sure = sure_documents(features, known, views, taken, number).toPandas().sort_values("content", kind="stable")
        for teacher, pupil in ((0, 1), (1, 0)):
            taught = sure[sure["teacher"] == teacher]
            taken[teacher].update(taught["content"].tolist())
            x, y = pools[pupil]
            pools[pupil] = np.vstack([x, _matrices(taught)[pupil]]), np.append(y, taught["label"])
        views = [fit(*pool) for pool in pools]
    calibration = _log_odds([_probability(w, x[held]) for w, x in zip(views, labelled)])
    return CoTrained(views, fit(calibration, kinds[held]))


def score(docs: DataFrame, model: CoTrained) -> DataFrame:
    """``docs`` as one struct column ``document``, with ``score``, ``text_score``, ``page_score``.

    Null texts, languages and sources count as empty. Every row is scored, repeated ones alike.
    """
    ship_package(docs.sparkSession)

    names = ["score", "text_score", "page_score"]

    @F.arrow_udf("score double, text_score double, page_score double")
    def scored(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        columns = [np.zeros((3, 0))]
        for part in _slices([pa.RecordBatch.from_arrays([text, lang, source], names=["text", "lang", "source"])]):
            views = [_features(*row) for row in zip(*(c.to_pylist() for c in part.columns))]
            columns.append(np.stack(model.scores([np.stack([v[k] for v in views]) for k in (0, 1)])))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.hstack(columns)], names=names)

    return (docs.select(F.struct("*").alias("document"), scored("text", "lang", "source").alias("s"))
            .select("document", "s.*"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns only."""
    return (score(docs, train(docs, labels)).filter(F.col("score") >= REJECT_BELOW)
            .select("document.*"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score(docs, train(docs, labels)).select(
        F.col("document.doc_id").alias("doc_id"), "score", "text_score", "page_score",
        (F.col("score") >= REJECT_BELOW).alias("kept"))
