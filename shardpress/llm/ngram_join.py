"""Near-duplicate documents: a join on the Jaccard similarity of their word n-grams.

Two documents link when the sets of their 5-word shingles overlap by at least 80 in 100. Such
sets must share a signature, so only documents with a common signature are compared:

- All shingles have one order: rare ones first, then frequent ones, each by hash.
- A set of n shingles differs from a similar one by at most n / 5 of its own. Of the first
  n / 5 + 1, one at least is shared. If all of those are rare, each is a signature by itself.
- Else all rare shingles are signatures, and so are pairs of neighbours among the frequent ones.
  The prefix is extended until some neighbouring pair must be shared: the sets differ by at most a
  quarter of their frequent shingles, and each difference breaks up at most two pairs.
- Sets that meet in such a pair alone share frequent shingles only. So they are compared only if
  either has enough of those. This keeps apart the many texts that were all made from one, but
  changed too much to be similar.

So a passage that thousands of documents quote brings none of them together by itself. What
counts as frequent is read from a sketch over all documents, with about as many slots as they
have words. It decides only how much is compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpress.llm.components import components
from shardpress.llm.workers import forget, small_batches
from shardpress.session import ship_package, stored

SHINGLE_WORDS = 5
#: The sketch has two to this many slots, by the length of all texts, and is added up in slices.
SLOT_BITS = (20, 26)
WORD_BYTES = 6
SLICES = 128
#: Shingles that a task holds before it counts them, so that its memory doesn't grow with the sketch.
HELD_SHINGLES = 1 << 22
#: Texts that a task turns into Python objects at a time.
TEXTS = 512
BROADCAST_ROWS = 300_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
#: Integers of 64 bits in a set's parities. Of longer sets than they have bits, they rule out little.
PARITY_LONGS = 16
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, kept by the worker."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text. Fewer words than a shingle has make one."""
    raw = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    inside = np.concatenate([[False], ~BLANK[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * powers[:len(raw)])])
    words = _mixed((sums[stops] - sums[starts]) * inverse[starts])
    size = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out * np.uint64(BASE) + words[i:i + len(out)])
    return np.unique(out)


def signatures(ordered: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a set of sorted shingles, of which ``frequent`` marks the frequent ones.

    Those made of one rare shingle are even, those of two frequent ones odd."""
    n, rare, common = len(ordered), ordered[~frequent], ordered[frequent]
    single = rare & ~np.uint64(1)
    if len(rare) > n // 5:
        return single[:n // 5 + 1]
    # Sets without a common rare shingle share len(common) at most, so they differ by a quarter of that.
    common = common[:2 * (len(common) // 4 - len(rare)) + 2]
    pairs = _mixed(common[:-1] * np.uint64(BASE) + common[1:])
    return np.concatenate([single, pairs | np.uint64(1)])


def parities(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles falls into each of 1024 buckets, as 16 integers.

    Two sets differ by at least as many shingles as they have buckets of different parity."""
    buckets = 64 * PARITY_LONGS
    odd = np.bincount((found % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(x: str, y: str) -> Column:
    """Whether the parities of two sets allow an overlap of 80 in 100: such sets differ by at most a
    ninth of their sizes' sum. ``x`` and ``y`` are structs of ``size`` and ``parity``."""
    odd = [F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(PARITY_LONGS)]
    return 9 * sum(odd[1:], odd[0]) <= F.col(f"{x}.size") + F.col(f"{y}.size")


def _shares_enough(signature: str, common: Column, sizes: Column) -> Column:
    """Whether sets that meet in ``signature`` can overlap by 80 in 100, which takes four ninths of their
    sizes' sum. In an odd one they need share no more than ``common``, the frequent shingles of either:
    sets that share a rare one too also meet in that."""
    return (F.col(signature).bitwiseAND(F.lit(1)) == 0) | (9 * common >= 4 * sizes)


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


def frequent_slots(docs: DataFrame) -> np.ndarray:
    """Which slots of the sketch hold a shingle that many documents have, eight slots a byte.

    Every task counts its documents' shingles by slot. Slots well above the mean are frequent:
    chance alone seldom fills them so. The number of slots grows with the texts, so that the mean
    stays near one and a few documents stand out in a corpus of any size; from two to the 26 slots
    on, it takes more of them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // WORD_BYTES).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])
    slots = 1 << bits

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        held, size = [], 0
        for batch in _in_slices(batches):
            found = [shingles(text) >> np.uint64(64 - bits) for text in batch.column(0).to_pylist()]
            held.append(np.concatenate(found).astype(np.uint32))
            size += len(held[-1])
            if size >= HELD_SHINGLES:
                yield from in_parts(np.concatenate(held))
                held, size = [], 0
        if size:
            yield from in_parts(np.concatenate(held))
        del held
        forget()  # the worker stays while joins need the memory

    def in_parts(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found.sort()
        width, compress = slots // SLICES, zstandard.ZstdCompressor(level=1).compress
        edges = np.searchsorted(found, np.arange(SLICES + 1) * width)
        for number, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
            counts = np.bincount(found[start:stop] - np.uint32(number * width), minlength=width)
            part = compress(np.minimum(counts, 255).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([part], pa.binary())],
                                             names=["slice", "counts"])

    def summed(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, unpack = np.zeros(slots // SLICES, np.int64), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(unpack(counts), np.uint8)
        mean = total.mean()
        yield pd.DataFrame({"slice": [key[0]], "frequent": [np.packbits(total > mean + 3 * np.sqrt(mean) + 3).tobytes()]})

    rows = (docs.select("text").mapInArrow(counted, "slice int, counts binary").groupBy("slice")
            .applyInPandas(summed, "slice int, frequent binary").collect())  # a bit per slot, 8 MB at most
    frequent = np.zeros((SLICES, slots // SLICES // 8), np.uint8)
    for row in rows:
        frequent[row["slice"]] = np.frombuffer(row["frequent"], np.uint8)
    return frequent.ravel()


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: ``node`` (a hash of its whole set, so equal sets share one), ``n_shingles``,
    ``n_frequent`` of them, ``signatures`` and ``parity``. Documents without words have a null node."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        bits = (len(frequent.value) * 8).bit_length() - 1
        for batch in _in_slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(text)
                slots = (found >> np.uint64(64 - bits)).astype(np.int64)
                is_frequent = (frequent.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
                node = _mixed(_mixed(found).sum(keepdims=True) + np.uint64(len(found)))
                rows.append((int(node.view(np.int64)[0]) if len(found) else None, len(found),
                             int(is_frequent.sum()), signatures(found, is_frequent).view(np.int64), parities(found)))
            nodes, sizes, common, signed, parity = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(common, pa.int64()), pa.array(signed, pa.list_(pa.int64())),
                 pa.array(parity, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "node", "n_shingles", "n_frequent", "signatures", "parity"])
        forget()

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        signed, "doc_id long, text_hash long, node long, n_shingles long, n_frequent long, "
                "signatures array<long>, parity array<long>")


def _texts(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The compressed text of one document of each node in ``pairs``. It is a third of the size
    of its shingles, which are hashed again where two texts meet."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = (signed.select("node", "doc_id", "text_hash").join(nodes, "node", "left_semi").groupBy("node")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
              .select("node", F.col("one.doc_id").alias("one_id"), F.col("one.text_hash").alias("one_hash")))
    chosen = stored(chosen, "compared-nodes")
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [compress(text.encode()) for text in batch.column(1).to_pylist()], pa.binary())],
                names=["node", "packed"])
        forget()

    texts = docs.select("doc_id", "text").join(
        chosen, F.col("doc_id").eqNullSafe(F.col("one_id")) & (F.xxhash64("text") == F.col("one_hash")))
    return stored(texts.select("node", "text").mapInArrow(packed, "node long, packed binary")
                  .dropDuplicates(["node"]), "compared-texts")


def overlap_enough(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets overlap by at least 80 in 100."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 80 * (len(both) - shared)


def _links(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of nodes whose sets are similar."""
    texts = _texts(docs, signed, pairs)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor().decompress
        known = lru_cache(maxsize=16)(lambda packed: shingles(unpack(packed).decode()))  # rows are sorted by b
        return pd.Series([overlap_enough(known(x), known(y)) for x, y in zip(a, b)], dtype=bool)

    side = lambda name: texts.select(F.col("node").alias(name), F.col("packed").alias(f"{name}_text"))
    return stored(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                  .filter(similar("a_text", "b_text")).select("a", "b"), "similar-pairs")


def _still_apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that ``links`` do not connect yet."""
    found = components(links)
    side = lambda name: found.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    return (pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .filter(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b"))


def link_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to.

    Documents without words link with nothing and are their own components. Null ids take part
    but name no component unless all of its ids are null. Words are runs of characters other
    than ASCII white space, with A to Z in lower case. Other columns of ``docs`` are not read.

    Copies and near copies form groups in which almost all pairs are similar. So each signature's
    group has a leader, and each document is first compared with the leader it meets most often,
    then with its others. Then the pairs that could still join two components are compared, all
    that a sketch of either set doesn't rule out.
    """
    ship_package(docs.sparkSession)
    with small_batches(docs.sparkSession):
        return _link_documents(docs)


def _link_documents(docs: DataFrame) -> DataFrame:
    """See ``link_documents``."""
    signed = stored(_signed(docs), "signatures")
    postings = (signed.filter("node IS NOT NULL").dropDuplicates(["node"])  # copies would all meet in one task
                .select("node", "n_shingles", F.explode("signatures").alias("signature"))
                .repartition("signature"))
    shared = (postings.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                                F.count(F.lit(1)).alias("holders"))
              .filter("low < high").select("signature", "holders"))
    met = stored(postings.join(shared.hint("shuffle_hash"), "signature"), "met")
    # The text that near copies were made from has what most of them have, and so leads them.
    central = met.groupBy("node", "n_shingles").agg((F.sum("holders") / F.col("n_shingles")).alias("central"))
    leaders = (met.join(central.select("node", "central"), "node").groupBy("signature")
               .agg(F.max(F.struct("central", "node", "n_shingles")).alias("leader")))
    met = stored(met.drop("holders").join(leaders, "signature"), "led")

    alike = lambda x, y: 100 * F.least(x, y) >= 80 * F.greatest(x, y)
    most_met = Window.partitionBy("a").orderBy(F.desc("times"), "b")
    led = stored(met.filter((F.col("node") != F.col("leader.node"))
                            & alike(F.col("n_shingles"), F.col("leader.n_shingles")))
                 .groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b"))
                 .agg(F.count(F.lit(1)).alias("times"))
                 .withColumn("choice", F.row_number().over(most_met)), "leader-pairs")
    links = _links(docs, signed, led.filter("choice = 1"))
    other_leaders = stored(_still_apart(led.filter("choice > 1"), links), "other-leaders")
    links = links.unionByName(_links(docs, signed, other_leaders))
    labelled = stored(met.join(components(links), "node", "left").select(
        "signature", "node", "n_shingles", F.coalesce("component", "node").alias("component")), "labelled")
    groups = labelled.groupBy("signature", "component").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.min("n_shingles").alias("smallest"))
    # Texts with much in common share many signatures. Of those with the same holders, one will do:
    # an even one, if there is any, because sets that meet there may share more.
    first = F.min(F.struct(F.col("signature").bitwiseAND(F.lit(1)).alias("odd"), "signature", "smallest"))
    main = (groups.groupBy("signature").agg(F.max(F.struct("n", "component")).alias("largest"),
                                            F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                                            F.bit_xor("members").alias("members"), F.min("smallest").alias("smallest"))
            .filter("groups > 1").groupBy("members", "n", "largest").agg(first.alias("first"))
            .select("first.signature", "first.smallest", F.col("largest.component").alias("main")))
    sets = signed.filter("node IS NOT NULL").select(
        "node", F.struct(F.col("n_shingles").alias("size"), F.col("n_frequent").alias("common"), "parity").alias("set")
    ).dropDuplicates(["node"])
    mixed = stored(labelled.join(main, "signature").join(sets, "node")
                   .select("signature", "node", "component", "main", "smallest", "set"), "mixed")
    apart = mixed.filter((F.col("component") != F.col("main")) & _shares_enough(
        "signature", F.col("set.common"), F.col("set.size") + F.col("smallest"))).select(
        "signature", F.col("node").alias("x"), F.col("component").alias("x_component"), F.col("set").alias("x_set"))
    rest = stored(apart.join(mixed, "signature")
                  .filter((F.col("component") != F.col("x_component")) & alike(F.col("set.size"), F.col("x_set.size"))
                          & _shares_enough("signature", F.least("set.common", "x_set.common"),
                                           F.col("set.size") + F.col("x_set.size"))
                          & _may_be_similar("set", "x_set"))
                  .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()
                  .join(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"],
                        "left_anti"), "other-pairs")
    found = components(links.unionByName(_links(docs, signed, rest)))
    member = signed.select("doc_id", "n_shingles", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (member.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the smallest id stays."""
    doubles = (link_documents(docs).filter("doc_id <> component_id")
               .select(F.col("doc_id").alias("double_id")).distinct())
    return (docs.select(F.struct("*").alias("document"))
            .join(doubles, F.col("document.doc_id") == F.col("double_id"), "left_anti")
            .select("document.*"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
