"""Byte-level BPE on matrices: many words are merged at once.

Each distinct word is a row of byte ids, in a matrix with words of similar length. In every
round each row merges its leftmost pair of lowest rank, closes the gap, and looks up the two
pairs that the merge created. Rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.llm.subwords import BYTE_LEVEL_SPLIT, pieces, tokenizer_path
from shardpress.session import ship_package

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NO_RANK = np.int32(1 << 30)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
PADDING = np.int32(-1)
#: A matrix holds about this many cells, so memory does not follow the number of words.
MATRIX_CELLS = 1 << 20
#: Bytes of text that a task encodes at a time, so memory does not follow the length of texts.
PART_BYTES = 1 << 22


def _gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array, one after the other, and their lengths."""
    lengths = np.diff(offsets)[rows]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(offsets[rows] - before, lengths) + np.arange(lengths.sum())], lengths


def _counted(runs: Iterable[list], sizes: list[int]) -> Iterator:
    """The members of all runs, whose lengths go to ``sizes``. Only one run is held at a time."""
    for run in runs:
        sizes.append(len(run))
        yield from run


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class BytePairs:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks as ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        self._bits = max(4, (4 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, EMPTY)
        self._merged = np.full(1 << self._bits, NO_RANK, np.int32)
        for key, rank in pairs:
            at = int(self._slots(np.array([key], np.uint64))[0])
            while self._keys[at] != EMPTY:
                at = (at + 1) & ((1 << self._bits) - 1)
            self._keys[at], self._merged[at] = key, rank
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token, or NO_RANK, from the hashed table."""
        keys = left.astype(np.int64).view(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        out = np.full(keys.shape, NO_RANK, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slots(keys.flat[todo])
        while len(todo):
            found = self._keys[slots]
            hit = found == keys.flat[todo]
            out.flat[todo[hit]] = self._merged[slots[hit]]
            on = ~hit & (found != EMPTY)
            todo, slots = todo[on], (slots[on] + 1) & ((1 << self._bits) - 1)
        return out

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of words of similar length."""
        width = max(map(len, words))
        raw = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8)
        ids = self._bytes[raw].reshape(-1, width)
        ids[np.arange(width) >= np.array([len(word) for word in words])[:, None]] = PADDING
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        ranks = np.hstack([ranks, np.full((len(words), 1), NO_RANK, np.int32)])
        out, rows = [None] * len(words), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_RANK
            if done.any():
                for row, merged in zip(rows[done], ids[done]):
                    out[row] = merged[merged != PADDING]
                rows, ids, ranks, at, lowest = (x[~done] for x in (rows, ids, ranks, at, lowest))
                if not len(rows):
                    break
            here, width = np.arange(len(rows)), ids.shape[1]
            ids[here, at] = lowest
            source = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids = np.take_along_axis(ids, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            ranks[:, -1] = NO_RANK
            inner = at + 1 < width - 1
            ranks[here, np.minimum(at, width - 2)] = NO_RANK
            ranks[here[inner], at[inner]] = self._pair_ranks(
                ids[here[inner], at[inner]], ids[here[inner], at[inner] + 1])
            inner = at > 0
            ranks[here[inner], at[inner] - 1] = self._pair_ranks(
                ids[here[inner], at[inner] - 1], ids[here[inner], at[inner]])
        return out

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word. A word that is a token itself is that token."""
        out = [np.array([self._ranks[w]], np.int32) if w in self._ranks else None for w in words]
        left = sorted((i for i, ids in enumerate(out) if ids is None), key=lambda i: len(words[i]))
        start = 0
        while start < len(left):
            stop = start + 1
            shortest = len(words[left[start]])
            while stop < len(left) and len(words[left[stop]]) <= shortest + shortest // 4 \
                    and (stop - start) * len(words[left[stop]]) < MATRIX_CELLS:
                stop += 1
            for i, ids in zip(left[start:stop], self._merge([words[i] for i in left[start:stop]])):
                out[i] = ids
            start = stop
        return out

    def encode(self, texts: list[str], split: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        numbers, words = (defaultdict(count().__next__) for _ in range(2))
        in_text, in_piece_sizes = [], []
        used = np.fromiter(map(numbers.__getitem__, _counted(map(pieces, texts), in_text)), np.int64)
        in_piece = np.fromiter(map(words.__getitem__, _counted(map(split.findall, numbers), in_piece_sizes)), np.int64)
        del numbers
        ids = self.encode_words([word.encode() for word in words])
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        piece_ids, word_sizes = _gather(flat, _offsets([len(i) for i in ids]), in_piece)
        piece_offsets = _offsets(word_sizes)[_offsets(in_piece_sizes)]
        text_ids, piece_sizes = _gather(piece_ids, piece_offsets, used)
        return text_ids, np.diff(_offsets(piece_sizes)[_offsets(in_text)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a run of ids stands for."""
        return _gather(self._token_bytes, self._token_offsets, ids)[0].tobytes()


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's vocabulary from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PART_BYTES`` of text each, or one longer text."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``. Null and empty texts have no ids.

    Every row is encoded by itself, whatever its id. Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(tokenizer_path(tokenizer_dir, RANKS_FILE))
        split = regex.compile(BYTE_LEVEL_SPLIT)
        for batch in batches:
            for part in _parts(batch):
                ids, counts = vocabulary.encode([t or "" for t in part.column(1).to_pylist()], split)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))],
                    names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decoded(ids, tokenizer_dir: str | None = None):
    """A column of the bytes that a column of ids stands for."""

    @F.pandas_udf("binary")
    def to_bytes(column: pd.Series) -> pd.Series:
        vocabulary = byte_pairs(tokenizer_path(tokenizer_dir, RANKS_FILE))
        return pd.Series([vocabulary.decode(np.asarray(row, np.int64)) for row in column], dtype=object)

    return to_bytes(ids)


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them."""
    ids = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"))
