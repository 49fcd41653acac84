"""Page fields read from published records, and checks across pages.

Records stay unparsed text; each field is the first match of a small pattern, so the work is a
projection inside the JVM. Missing or non-numeric fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardpress.functions.names import page_range, shard_key, wiki_of


def _first(record: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``, null when there is none."""
    return F.when(record.rlike(pattern), F.regexp_extract(record, pattern, 1))


def _digits(text: Column, cast: str) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(cast))


def unescape_xml(text: Column) -> Column:
    """Decode the five predefined XML entities; ``&amp;`` last so ``&amp;lt;`` stays ``&lt;``."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def page_catalog(records: DataFrame, *more: Column) -> DataFrame:
    """One row per complete record: wiki, page_id, title, ns, is_redirect, rev_id, rev_ts,
    text_bytes, and the columns ``more`` of the records."""
    r = F.col("record")
    title = _first(r, r"(?s)<title>(.*?)</title>")
    ns = _first(r, r"(?s)<ns>(.*?)</ns>")
    page_id = _first(r, r"(?s)<id>(.*?)</id>")
    rev_id = _first(r, r"(?s)<revision>.*?<id>(.*?)</id>")
    rev_ts = _first(r, r"(?s)<timestamp>(.*?)</timestamp>")
    text_bytes = _first(r, r"""(?s)<text\s[^>]*?\bbytes="([^"]*)\"""")
    return (records.where(F.col("complete")).select(
        "shard_key", "record_seq",
        wiki_of(F.col("shard_key")).alias("wiki"),
        _digits(page_id, "bigint").alias("page_id"),
        unescape_xml(title).alias("title"),
        _digits(ns, "int").alias("ns"),
        r.contains("<redirect ").alias("is_redirect"),
        _digits(rev_id, "bigint").alias("rev_id"),
        F.try_to_timestamp(rev_ts).alias("rev_ts"),
        _digits(text_bytes, "bigint").alias("text_bytes"), *more))


def duplicate_page_ids(catalog: DataFrame) -> DataFrame:
    """Pages of one wiki held by two or more records, with the shard keys holding them."""
    return (catalog.where(F.col("page_id").isNotNull())
            .groupBy("wiki", "page_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.array_sort(F.collect_set("shard_key")).alias("shard_keys"))
            .where(F.col("n_records") >= 2))


def pages_outside_range(catalog: DataFrame) -> DataFrame:
    """Records whose page id is missing or outside the range written in the shard's name."""
    first, last = page_range(F.col("shard_key"))
    return (catalog.select("shard_key", "record_seq", "page_id",
                           first.alias("first_page"), last.alias("last_page"))
            .where(F.col("page_id").isNull() | (F.col("page_id") < F.col("first_page"))
                   | (F.col("page_id") > F.col("last_page"))))


_NEWEST = ["rev_ts", "rev_id", "shard_key", "record_seq"]


def latest_revisions(catalog: DataFrame, *within: str) -> DataFrame:
    """One row per (wiki, page_id), and per value of the columns ``within``: the copy with the
    newest revision and the copy count.

    Newest is greatest rev_ts, then rev_id, shard_key, record_seq, with nulls lowest. Copies
    of one page are few, and the reduction is partial before the shuffle.
    """
    row = F.struct("shard_key", "record_seq", "rev_id", "rev_ts", "title")
    newest = F.struct(*_NEWEST)
    return (catalog.where(F.col("page_id").isNotNull())
            .groupBy("wiki", "page_id", *(F.col(c).alias(f"within_{c}") for c in within))
            .agg(F.max_by(row, newest).alias("w"), F.count(F.lit(1)).alias("n_copies"))
            .select("wiki", "page_id", "w.shard_key", "w.record_seq", "w.rev_id", "w.rev_ts",
                    "w.title", "n_copies"))


def outdated_copies(catalog: DataFrame) -> DataFrame:
    """The records whose page has a newer copy, by the order of ``latest_revisions``: shard_key, record_seq."""
    newest_first = Window.partitionBy("wiki", "page_id").orderBy(F.struct(*_NEWEST).desc())
    return (catalog.select("wiki", "page_id", *_NEWEST).withColumn("place", F.row_number().over(newest_first))
            .where("place > 1").select("shard_key", "record_seq"))


def merge_latest_revisions(table: DataFrame, incoming: DataFrame, shards: DataFrame | None = None) -> DataFrame:
    """``table`` with the ``shards`` (shard_key) of ``incoming`` replaced, both with one row per page
    and shard. By default these are the shards that have pages in ``incoming``; name them to drop
    the old pages of one that has none now. Merging a shard again changes nothing, and batches may
    come in any order."""
    replaced = (incoming if shards is None else shards).select("shard_key").distinct()
    return table.join(replaced, "shard_key", "left_anti").unionByName(incoming)


def latest_over_shards(table: DataFrame) -> DataFrame:
    """One row per page from rows per page and shard: the newest revision, and all copies."""
    row = F.struct("shard_key", "record_seq", "rev_id", "rev_ts", "title")
    return (table.groupBy("wiki", "page_id")
            .agg(F.max_by(row, F.struct(*_NEWEST)).alias("w"),
                 F.sum("n_copies").alias("n_copies"))
            .select("wiki", "page_id", "w.shard_key", "w.record_seq", "w.rev_id", "w.rev_ts",
                    "w.title", F.col("n_copies").cast("long")))


def page_changes(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """The pages that each successful run of the ``ledger`` added or brought up to date: run_id, wiki,
    page_id, change (``new`` or ``updated``), rev_id, rev_ts, old_rev_id.

    A newer revision has a greater rev_ts, then rev_id, nulls lowest. What a file holds counts for the
    first run that loaded it, since loading it again changes nothing. So a page has as many rows to
    compare as files hold it, however often these were loaded."""
    first_runs = (ledger.where("status = 'ok'").groupBy(shard_key(F.col("name")).alias("shard_key"))
                  .agg(F.min("run_id").alias("run_id")))
    brought = (catalog.where("page_id IS NOT NULL").join(first_runs, "shard_key").groupBy("run_id", "wiki", "page_id")
               .agg(F.max(F.struct("rev_ts", "rev_id")).alias("rev")))
    earlier = Window.partitionBy("wiki", "page_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return (brought.withColumn("old", F.max("rev").over(earlier)).where("old IS NULL OR rev > old")
            .select("run_id", "wiki", "page_id", F.when(F.col("old").isNull(), "new").otherwise("updated").alias("change"),
                    "rev.rev_id", "rev.rev_ts", F.col("old.rev_id").alias("old_rev_id")))


def approx_distinct_pages(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per wiki: an estimate of distinct page ids (HyperLogLog++) and the exact record count."""
    return (catalog.where(F.col("page_id").isNotNull()).groupBy("wiki")
            .agg(F.approx_count_distinct("page_id", rsd).cast("long").alias("approx_pages"),
                 F.count(F.lit(1)).alias("n_records")))
