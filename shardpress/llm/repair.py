"""Token files compressed with a grammar (Re-Pair), readable one document at a time.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again, and each
new symbol's pair is stored as a rule. A file row is a shard: consecutive documents that share
one set of rules. It also stores how many tokens each rule stands for and where each document
begins, so a document is read without expanding its neighbours.

Symbols are unsigned 16-bit numbers. Token ids come first, rules take the numbers above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.llm.subwords import BYTE_LEVEL_SPLIT, piece_encoder, tokenizer_path
from shardpress.session import scratch_path, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
FIRST_RULE = 50_257
SHARD_TOKENS = 1 << 20
MIN_PAIRS = 16
ROUNDS = 10
HASH_BITS = 18

SHARD_DDL = ("part int, tokens_before long, doc_ids array<long>, doc_symbols array<long>, "
             "rules binary, rule_tokens binary, symbols binary, tokens long")


def compress(ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the rules' pairs, and which symbols end a document.

    ``doc_ends`` marks each document's last id; no pair reaches over it. Pairs are counted in
    hash buckets, each of which stands for one of its pairs. Every round replaces all pairs that
    occur ``MIN_PAIRS`` times or more, while there are symbol numbers left.
    """
    symbols, rules = ids.astype(np.uint16), np.zeros((0, 2), np.uint16)
    for _ in range(ROUNDS):
        free = (1 << 16) - FIRST_RULE - len(rules)
        if len(symbols) < 2 or free <= 0:
            break
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        buckets = ((pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)).astype(np.intp)
        example = np.zeros(1 << HASH_BITS, np.uint32)
        example[buckets] = pairs
        chosen = np.flatnonzero((example[buckets] == pairs) & ~doc_ends[:-1])
        buckets = buckets[chosen]
        counts = np.bincount(buckets, minlength=1 << HASH_BITS)
        frequent = np.flatnonzero(counts >= MIN_PAIRS)
        if not len(frequent):
            break
        if len(frequent) > free:
            frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:free]]
        number = np.zeros(1 << HASH_BITS, np.uint32)
        number[frequent] = FIRST_RULE + len(rules) + np.arange(len(frequent))
        numbers = number[buckets]
        at, numbers = chosen[numbers > 0], numbers[numbers > 0]
        # Pairs that overlap form runs of neighbouring places: every second one is replaced.
        starts = np.concatenate([[True], np.diff(at) > 1])
        replaced = (at - at[starts][np.cumsum(starts) - 1]) % 2 == 0
        at = at[replaced]
        symbols[at] = numbers[replaced]
        rules = np.vstack([rules, np.stack([example[frequent] >> 16, example[frequent] & 0xFFFF],
                                           axis=1).astype(np.uint16)])
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        doc_ends[at] = doc_ends[at + 1]
        symbols, doc_ends = symbols[kept], doc_ends[kept]
    return symbols, rules, doc_ends


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many tokens each symbol number stands for; a rule uses only earlier numbers."""
    tokens = np.ones(FIRST_RULE + len(rules), np.int64)
    done = 0
    while done < len(rules):
        # Rules up to the first one that needs a rule of this batch can be added up together.
        ready = rules[done:].max(axis=1) < FIRST_RULE + done
        step = len(ready) if ready.all() else int(np.argmin(ready))
        batch = rules[done:done + step]
        tokens[FIRST_RULE + done:FIRST_RULE + done + step] = tokens[batch[:, 0]] + tokens[batch[:, 1]]
        done += step
    return tokens[FIRST_RULE:]


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Token ids of any stretch of symbols."""
    while len(ruled := np.flatnonzero(symbols >= FIRST_RULE)):
        pairs = rules[symbols[ruled] - FIRST_RULE]
        widths = np.ones(len(symbols), np.int64)
        widths[ruled] = 2
        first = (np.cumsum(widths) - widths)[ruled]
        symbols = np.repeat(symbols, widths)
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols.astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write the documents' ids, each followed by the end id, as shards in ascending id order.

    Null and empty texts have the end id alone. Null document ids come first. Rows with equal
    ids are ordered by their texts' hash. An empty table writes no shards. A task holds one
    shard of about ``SHARD_TOKENS`` ids, or one longer document.
    """
    ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path(tokenizer_dir, TOKENIZER_FILE), BYTE_LEVEL_SPLIT)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        doc_ids, encoded, part, before, size = [], [], None, 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            doc_ends = np.zeros(len(ids), bool)
            doc_ends[np.cumsum([len(e) // 4 for e in encoded]) - 1] = True
            symbols, rules, doc_ends = compress(ids, doc_ends)
            row = {"part": part, "tokens_before": before, "doc_ids": doc_ids,
                   "doc_symbols": np.diff(np.flatnonzero(doc_ends), prepend=-1).tolist(),
                   "rules": rules.tobytes(), "rule_tokens": rule_lengths(rules).astype("<u4").tobytes(),
                   "symbols": symbols.tobytes(), "tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("tokens_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_symbols", pa.list_(pa.int64())), ("rules", pa.binary()),
                ("rule_tokens", pa.binary()), ("symbols", pa.binary()), ("tokens", pa.int64())]))

        for batch in batches:
            for part, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text or "") + end)
                size += len(encoded[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    doc_ids, encoded, before, size = [], [], before + size, 0
        if doc_ids:
            yield shard()

    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(shards, SHARD_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit), decoded from the files at ``path``."""
    ship_package(spark)
    files = spark.read.schema(SHARD_DDL).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                symbols = np.frombuffer(row["symbols"], np.uint16)
                lengths = np.concatenate([np.ones(FIRST_RULE, np.int64),
                                          np.frombuffer(row["rule_tokens"], "<u4")])
                doc_stops = np.cumsum(row["doc_symbols"])
                stops = np.cumsum(lengths[symbols])[doc_stops - 1]
                ids = expand(symbols, rules).tobytes()
                starts = np.concatenate([[0], stops[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                    pa.array(stops - starts),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, stops)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (files.join(F.broadcast(parts), "part")  # one row per written partition
            .select((F.col("part_start") + F.col("tokens_before")).alias("start"), "doc_ids",
                    "doc_symbols", "rules", "rule_tokens", "symbols")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(shard: dict, index: int) -> np.ndarray:
    """Ids of one document of a shard row, expanding no other document."""
    stop = int(np.sum(shard["doc_symbols"][:index + 1]))
    start = stop - shard["doc_symbols"][index]
    return expand(np.frombuffer(shard["symbols"], np.uint16)[start:stop],
                  np.frombuffer(shard["rules"], np.uint16).reshape(-1, 2))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
