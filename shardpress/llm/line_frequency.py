"""Quality rules, with boilerplate found by how many documents of a host repeat a line.

Each document is measured once on its whole text. The hashes of its normalised lines go into a
stored table; from it, lines are counted per host over distinct texts, so that copies of one
document do not make its own lines look like boilerplate. The limit is a share of the host's
texts, so that a host is judged alike however much of it was collected. Lines above the limit are
taken out, and a document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shardpress.session import ship_package, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line found in more than this share of a host's distinct texts is boilerplate,
MAX_TEXTS_PERCENT = 2
#: unless no more texts than this have it, which on a small host can be chance.
MAX_TEXTS_PER_LINE = 5
#: A document must keep at least this share of its words once boilerplate lines are gone.
MIN_KEPT_PERCENT = 30

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
#: Lower-cases ASCII letters and makes all digits alike, so counters and dates do not tell lines apart.
NORMALISE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
MEASURES = pa.schema([
    ("doc_id", pa.int64()), ("host", pa.string()), ("text_hash", pa.int64()),
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int64())])))])
MEASURES_DDL = ("doc_id long, host string, text_hash long, n_words long, word_chars long, "
                "n_symbols long, n_dup_lines long, n_repeat_words long, "
                "lines array<struct<hash: long, words: long>>")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` words found at least twice among ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _hash(data: bytes) -> int:
    value = xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def measure(text: str) -> tuple:
    """Counts of one text, and hash and words of each distinct normalised line with words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    by_hash: dict[int, int] = {}
    for line in data.translate(NORMALISE).split(b"\n"):
        if parts := line.split():
            key = _hash(b" ".join(parts))
            by_hash[key] = by_hash.get(key, 0) + len(parts)
    return (_hash(data), len(words), len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            [{"hash": key, "words": count} for key, count in by_hash.items()])


def judge(docs: DataFrame, max_texts_per_line: int = MAX_TEXTS_PER_LINE,
          min_kept_percent: int = MIN_KEPT_PERCENT,
          max_texts_percent: float = MAX_TEXTS_PERCENT) -> DataFrame:
    """One row per document: its counts, ``boilerplate_words``, ``base_failed`` and ``kept``.

    ``source`` is the host; documents without one share the null host. A null text has no words
    and so fails the base rules. Repeated rows are judged alike and count as one text. Words are
    runs of characters other than ASCII white space. An empty table gives no rows; other columns
    of ``docs`` are not read. Nothing is gathered per host or line but counts.
    """
    ship_package(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, host, *measure(text or ""))
                    for doc_id, host, text in zip(*(c.to_pylist() for c in batch.columns))]
            columns = zip(*rows) if rows else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, MEASURES)],
                schema=MEASURES)

    documents = stored(docs.select("doc_id", "source", "text").mapInArrow(measured, MEASURES_DDL)
                       .withColumn("row", F.monotonically_increasing_id()), "line-hashes")
    lines = documents.select("row", "host", "text_hash", F.inline("lines"))
    hosts = (documents.select("host", "text_hash").distinct()
             .groupBy(F.col("host").alias("of_host")).agg(F.count(F.lit(1)).alias("host_texts")))
    frequent = (lines.select("host", "hash", "text_hash").distinct()
                .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("texts"))
                .filter(F.col("texts") > max_texts_per_line)
                .join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
                .filter(100 * F.col("texts") > max_texts_percent * F.col("host_texts"))
                .select(F.col("host").alias("frequent_host"), F.col("hash").alias("frequent_hash")))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("frequent_host"))
                          & (F.col("hash") == F.col("frequent_hash")), "left_semi")
               .groupBy("row").agg(F.sum("words").alias("boilerplate_words")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    depleted = (100 * (F.col("n_words") - F.col("boilerplate_words"))
                < min_kept_percent * F.col("n_words"))
    return (documents.drop("lines", "text_hash").join(removed, "row", "left")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & ~depleted).drop("row"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "boilerplate_words")
