"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to n,
longest first; whole multiples of the sequence length come first. Each piece is a sequence of
its own, so no sequence crosses documents and none needs padding. Pieces of equal length form a
bucket from which a trainer draws batches of one shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.llm.subwords import WORD_END_SPLIT, piece_encoder, tokenizer_path
from shardpress.session import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def piece_lengths(n_tokens: int, sequence_tokens: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces: full sequences, then falling powers of two."""
    whole, rest = divmod(n_tokens, sequence_tokens)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return [sequence_tokens] * whole + powers


def pack(docs: DataFrame, tokenizer_dir: str | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document into pieces, one row each: ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (always 0: a piece fills its sequence).

    ``sequence_tokens`` must be a power of two. A null or empty text is a document of its end
    token alone. Null ids stay null, repeated rows are packed once each, and an empty table
    gives no pieces. Other columns of ``docs`` are not read. Memory holds one Arrow batch of
    texts and one document's ids.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path(tokenizer_dir, TOKENIZER_FILE), WORD_END_SPLIT)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids, start = encoder.encode(text or "") + end, 0
                for length in piece_lengths(len(ids) // 4, sequence_tokens):
                    rows.append((doc_id, start, length, len(ids) // 4,
                                 ids[4 * start:4 * (start + length)]))
                    start += length
            rows.sort(key=lambda row: -row[2])
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, PIECES)],
                schema=PIECES)

    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
