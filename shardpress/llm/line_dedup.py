"""Removing lines that repeat, exactly or but for one word, across a corpus.

Two lines are near when inserting, deleting or replacing one word turns one into the other. Such
lines have a variant in common: what is left when one word is dropped. So every variant of a
line is emitted as a hashed key, and equal keys meet in a join. Of all the lines that share a key
only the earliest matters to the others, hence one row per line and never all pairs.

Most lines are near no other, so variants are made only where they can meet. One word cannot
change both halves of a line: lines that share neither half with another one are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.operators.ordinals import global_order
from shardpress.session import stored

#: Shorter lines are removed as exact repeats only: one word is too large a part of them.
MIN_WORDS_NEAR = 10
#: A line with a character other than white space, of any script.
NOT_BLANK = r"[^\s\p{Z}]"
#: Tables of up to this many narrow rows are sent to every executor, larger ones are shuffled.
BROADCAST_ROWS = 300_000


def _doc_key() -> list[Column]:
    """Two hashes that tell documents apart, whatever their ids."""
    return [F.xxhash64("doc_id", "text").alias("doc_a"),
            F.xxhash64(F.lit(1), "text", "doc_id").alias("doc_b")]


def _small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _half_keys(line: Column, words: Column, of_words: Column) -> list[Column]:
    """Hashes of the first and the second half of a line taken as one of ``of_words`` words."""
    first = F.floor(of_words / 2).cast("int")
    part = lambda count: F.call_function("substring_index", line, F.lit(" "), count)
    return [F.xxhash64(F.lit(0), of_words, part(first)),
            F.xxhash64(F.lit(1), of_words, part(first - of_words))]


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, with their place and a 128-bit identity: the hashes of both halves.

    A single word, which can be a whole line of a script without spaces, is hashed twice instead.
    """
    lines = (docs.select(*_doc_key(), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.trim("line")).filter(F.col("line").rlike(NOT_BLANK))
             .withColumn("words", F.octet_length("line") + 1
                         - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))))
    first, second = _half_keys(F.col("line"), F.col("words"), F.col("words"))
    return lines.withColumn("first", F.when(F.col("words") > 1, first).otherwise(
        F.xxhash64(F.lit(2), "line"))).withColumn("second", second)


def _near_candidates(unique: DataFrame) -> DataFrame:
    """Identities of the lines that share a half with another line, which is all that can be near."""
    halves = unique.filter(F.col("words") >= MIN_WORDS_NEAR).select(
        "first", "second", F.explode(F.array("first", "second", "short_first", "short_second")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    return halves.join(shared, "half", "left_semi").select("first", "second").distinct()


def _near_repeats(lines: DataFrame, unique: DataFrame) -> DataFrame:
    """Identities of the lines that an earlier line is near to."""
    wanted = _small(stored(_near_candidates(unique), "half-shared"))
    texts = lines.join(wanted, ["first", "second"], "left_semi").groupBy("first", "second").agg(
        F.min("line").alias("line"), F.min(F.struct("doc_id", "doc_a", "doc_b", "line_no")).alias("place"))
    # One number stands for a line and for its place, so a variant's row is small.
    texts = global_order(texts, ["place"]).select(
        "first", "second", F.col("position").alias("number"), F.split("line", " ").alias("line_words"))

    codes = F.transform("line_words", lambda word: F.xxhash64(word))
    dropped = F.transform(F.sequence(F.lit(1), F.size("codes")), lambda at: F.struct(
        at.alias("at"), F.xxhash64(F.slice("codes", 1, at - 1),  # as if hashed in one array
                                   F.slice("codes", at + 1, F.size("codes"))).alias("variant")))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64("codes").alias("variant")))
    variants = stored(texts.withColumn("codes", codes).select(
        "number", F.inline(F.concat(whole, dropped))), "variants")

    # Replaced word: both lines give the same variant at the same position.
    # Inserted word: a variant of the longer line is the whole of the shorter one.
    replaced = variants.filter("at > 0").groupBy("variant", "at").agg(
        F.min("number").alias("witness"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    inserted = variants.groupBy("variant").agg(
        F.min(F.when(F.col("at") == 0, F.col("number"))).alias("short"),
        F.min(F.when(F.col("at") > 0, F.col("number"))).alias("long")
    ).filter("short IS NOT NULL AND long IS NOT NULL")
    by_insertion = variants.join(inserted, "variant").withColumn(
        "witness", F.when(F.col("at") == 0, F.col("long")).otherwise(F.col("short")))
    candidates = (variants.join(replaced, ["variant", "at"]).select("number", "witness")
                  .unionByName(by_insertion.select("number", "witness"))
                  .filter("witness < number").groupBy("number").agg(F.min("witness").alias("witness")))
    earlier = texts.select(F.col("number").alias("witness"), F.col("line_words").alias("earlier_words"))
    return (candidates.join(texts, "number").join(earlier, "witness")
            .filter(within_one_word(F.col("line_words"), F.col("earlier_words"))).select("first", "second"))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether at most one inserted, deleted or replaced word tells two arrays of words apart."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    at = F.array_position(same, False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    return (at == 0) | F.when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1)).when(
        F.size(a) == F.size(b) + 1, rest(a, at + 1) == rest(b, at)).when(
        F.size(b) == F.size(a) + 1, rest(a, at) == rest(b, at + 1)).otherwise(False)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Numbers of the lines to remove, one row per document that has any: ``doc_a`` and
    ``doc_b`` (see ``_doc_key``) and ``removed``, an array of 0-based line numbers."""
    lines = _lines(docs)
    short = _half_keys(F.col("line"), F.col("words"), F.col("words") - 1)
    places = stored(lines.select("doc_id", "doc_a", "doc_b", "line_no", "words", "first", "second",
                                 short[0].alias("short_first"), short[1].alias("short_second")), "lines")
    unique = places.groupBy("first", "second").agg(
        F.min(F.struct("doc_id", "doc_a", "doc_b", "line_no")).alias("place"), F.count(F.lit(1)).alias("n"),
        *[F.min(c).alias(c) for c in ("words", "short_first", "short_second")])
    unique = stored(unique, "unique-lines")
    near = _near_repeats(lines, unique).withColumn("near", F.lit(True))
    marks = (unique.filter("n > 1").select("first", "second", "place")
             .join(near, ["first", "second"], "full"))
    return (places.select("doc_id", "doc_a", "doc_b", "line_no", "first", "second").join(marks, ["first", "second"])
            .filter(F.col("near") | (F.struct("doc_id", "doc_a", "doc_b", "line_no") != F.col("place")))
            .groupBy("doc_a", "doc_b").agg(F.array_sort(F.collect_set("line_no")).alias("removed")))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``document`` whose text has lost its repeated lines, with
    ``n_lines`` and ``n_removed``.

    A line goes if an earlier one, by document id and then line number, equals it, however short
    it is, or is within one word of it. Null ids come first. Words are the parts between single
    spaces; lines are compared without spaces at their ends, and blank ones are never touched.
    Rows repeated whole are one document: they keep the same lines. Null texts stay null, and an
    empty table gives no rows. ``n_chars``, if there, is counted anew.
    """
    removed = _small(stored(repeated_lines(docs), "removed-lines"))
    lines = F.split(F.col("document.text"), "\n")
    kept = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("removed", at)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(kept)
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.when(
            F.col("removed").isNull(), F.col("document.n_chars")).otherwise(
            F.length(kept).cast(docs.schema["n_chars"].dataType)))
    return (docs.select(F.struct("*").alias("document"), *_doc_key())
            .join(removed, ["doc_a", "doc_b"], "left")
            .select(document.alias("document"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that were nothing else."""
    return (dedup_lines(docs).filter((F.col("n_removed") == 0) | F.col("document.text").rlike(NOT_BLANK))
            .select("document.*"))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines went."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_removed",
        F.col("document.text").alias("text"))
