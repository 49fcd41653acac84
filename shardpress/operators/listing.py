"""From fetched mirror directory listings to a manifest of shard files.

A listing is an HTML index with one ``<a href="NAME">TEXT</a> DD-Mon-YYYY HH:MM SIZE`` line per
file. Numbered article shards are picked out by a pattern, matched against the whole line
(``match="full"``) or found anywhere in it (``match="search"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.functions.charset import charset_token, decode_body
from shardpress.functions.names import shard_key, wiki_of
from shardpress.functions.text import drop_one_cr

# Index line of a numbered article shard: group 1 the file name, group 2 its size in bytes.
# Dots are left unescaped, so they match any character.
SHARD_LINK_PATTERN = r'<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)'

MIB = 1_048_576
LISTED_NUMBERS = 1_000_000


def listing_lines(responses: DataFrame, default_charset: str = "utf-8") -> DataFrame:
    """Status-200 responses decoded in their declared charset and split at LF into numbered
    lines (url, fetched_at, line_no, line). One trailing CR per line is dropped, and an empty
    piece after the final LF is not a line. Undecodable responses give no lines."""
    text = decode_body(F.col("body"), F.coalesce(charset_token(F.col("content_type")),
                                                 F.lit(default_charset)))
    decoded = (responses.where(F.col("status") == 200)
               .select("url", "fetched_at", text.alias("text"))
               .where(F.col("text").isNotNull()))
    pieces = decoded.select("url", "fetched_at", F.size(F.split("text", "\n", -1)).alias("n"),
                            F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return (pieces.where(~((F.col("line_no") == F.col("n") - 1) & (F.col("line") == "")))
            .select("url", "fetched_at", F.col("line_no").cast("long"),
                    drop_one_cr(F.col("line")).alias("line")))


def _pattern(match: str, pattern: str) -> str:
    if match == "full":
        return r"(?s)\A(?:" + pattern + r")\z"
    if match == "search":
        return r"(?s)" + pattern
    raise ValueError(f"match must be 'full' or 'search', not {match!r}")


def extract_manifest(listing: DataFrame, match: str = "full",
                     pattern: str = SHARD_LINK_PATTERN) -> DataFrame:
    """Listing lines that link to a numbered shard: url, fetched_at, line_no, name, size_bytes.

    ``full`` keeps a line only when the pattern covers all of it; ``search`` takes the first
    match anywhere. A size that does not fit 64 bits is null. Names listed twice keep both rows.
    """
    regex = _pattern(match, pattern)
    size = F.regexp_extract("line", regex, 2)
    return (listing.where(F.col("line").rlike(regex))
            .select("url", "fetched_at", "line_no",
                    F.regexp_extract("line", regex, 1).alias("name"),
                    size.try_cast("bigint").alias("size_bytes")))


def describe_manifest(manifest: DataFrame) -> DataFrame:
    """Add shard_key (name less ``.bz2``) and size_mib (whole MiB, rounded down)."""
    return (manifest.withColumn("shard_key", shard_key(F.col("name")))
            .withColumn("size_mib", F.expr(f"size_bytes div {MIB}")))


def latest_per_name(entries: DataFrame) -> DataFrame:
    """One row per name: the latest fetched_at wins, then the later line, then the greater url."""
    cols = [c for c in entries.columns if c != "name"]
    winner = F.max_by(F.struct(*cols), F.struct("fetched_at", "line_no", "url"))
    return entries.groupBy("name").agg(winner.alias("w")).select("name", *[f"w.{c}" for c in cols])


def discover_manifest(responses: DataFrame) -> DataFrame:
    """The manifest: one row per listed shard name with its latest listed size."""
    latest = latest_per_name(extract_manifest(listing_lines(responses)))
    return describe_manifest(latest).select(
        "name", "shard_key", "size_bytes", "size_mib", "url", "fetched_at", "line_no")


def match_disagreements(listing: DataFrame) -> DataFrame:
    """Lines where whole-line and anywhere matching disagree on the (name, size) they give."""
    full = extract_manifest(listing, "full").select(
        "url", "fetched_at", "line_no", F.col("name").alias("full_name"),
        F.col("size_bytes").alias("full_size"))
    search = extract_manifest(listing, "search").select(
        "url", "fetched_at", "line_no", F.col("name").alias("search_name"),
        F.col("size_bytes").alias("search_size"))
    keys = ["url", "fetched_at", "line_no"]
    both = full.join(search, keys, "full_outer")
    differ = ~(F.col("full_name").eqNullSafe(F.col("search_name"))
               & F.col("full_size").eqNullSafe(F.col("search_size")))
    return (both.where(differ).join(listing, keys)
            .select("url", "fetched_at", "line_no", "line", "full_name", "full_size",
                    "search_name", "search_size"))


def near_misses(listing: DataFrame) -> DataFrame:
    """Lines that look like shard links but give no whole-line match, with their href."""
    kept = extract_manifest(listing, "full").select("url", "fetched_at", "line_no")
    looks = listing.where(F.col("line").contains("-pages-articles")
                          & F.col("line").contains('.bz2"'))
    href_pattern = r'(?s)<a href="([^"]*)"'
    href = F.when(F.col("line").rlike(href_pattern), F.regexp_extract("line", href_pattern, 1))
    return (looks.join(kept, ["url", "fetched_at", "line_no"], "left_anti")
            .select("url", "fetched_at", "line_no", "line", href.alias("href")))


def duplicate_listing_names(entries: DataFrame) -> DataFrame:
    """Names listed more than once in one response, with their sizes in line order."""
    return (entries.groupBy("url", "fetched_at", "name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.array_sort(F.collect_list(F.struct("line_no", "size_bytes"))).alias("s"))
            .where(F.col("n_lines") >= 2)
            .select("url", "fetched_at", "name", "n_lines",
                    F.transform("s", lambda x: x["size_bytes"]).alias("sizes")))


def charset_report(responses: DataFrame) -> DataFrame:
    """Responses and distinct urls per declared charset (``(none)`` when absent) and status."""
    cs = F.coalesce(charset_token(F.col("content_type")), F.lit("(none)"))
    return (responses.groupBy(cs.alias("charset"), "status")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count_distinct("url").alias("n_urls")))


def manifest_changes(responses: DataFrame) -> DataFrame:
    """Between consecutive status-200 listings of a url: shards added, removed or resized."""
    ok = responses.where(F.col("status") == 200).select("url", "fetched_at").distinct()
    per_url = Window.partitionBy("url").orderBy("fetched_at")
    steps = (ok.withColumn("prev_fetched_at", F.lag("fetched_at").over(per_url))
             .where(F.col("prev_fetched_at").isNotNull()))
    entries = extract_manifest(listing_lines(responses))
    last_line = (entries.groupBy("url", "fetched_at", "name")
                 .agg(F.max_by("size_bytes", "line_no").alias("size_bytes")))
    new = steps.join(last_line, ["url", "fetched_at"]).select(
        "url", "fetched_at", "prev_fetched_at", "name", F.col("size_bytes").alias("new_size"))
    old = steps.join(last_line.withColumnRenamed("fetched_at", "prev_fetched_at"),
                     ["url", "prev_fetched_at"]).select(
        "url", "fetched_at", "prev_fetched_at", "name", F.col("size_bytes").alias("old_size"))
    in_new = F.col("_in_new")
    in_old = F.col("_in_old")
    change = (F.when(in_new & ~in_old, F.lit("added"))
              .when(in_old & ~in_new, F.lit("removed"))
              .when(~F.col("old_size").eqNullSafe(F.col("new_size")), F.lit("resized")))
    marked = (new.withColumn("_in_new", F.lit(True))
              .join(old.withColumn("_in_old", F.lit(True)),
                    ["url", "fetched_at", "prev_fetched_at", "name"], "full_outer")
              .fillna(False, ["_in_new", "_in_old"]))
    return (marked.withColumn("change", change).where(F.col("change").isNotNull())
            .select("url", "fetched_at", "prev_fetched_at", "name", "change",
                    "old_size", "new_size"))


def shard_numbers(manifest: DataFrame) -> DataFrame:
    """Per wiki: the highest shard number, distinct numbers, and numbers missing below it. Above
    ``LISTED_NUMBERS``, which only a mistyped name has, ``missing`` is null."""
    number = F.regexp_extract("name", r"pages-articles([0-9]+)", 1).try_cast("bigint")
    per_wiki = (manifest.select(wiki_of(F.col("name")).alias("wiki"), number.alias("number"))
                .where(F.col("number").isNotNull())
                .groupBy("wiki")
                .agg(F.max("number").alias("max_number"),
                     F.count_distinct("number").alias("n_numbers"),
                     F.collect_set("number").alias("present")))
    return per_wiki.select(
        "wiki", "max_number", "n_numbers",
        F.when(F.col("max_number") > LISTED_NUMBERS, None).when(F.col("max_number") >= 1, F.array_except(
            F.sequence(F.lit(1).cast("bigint"), F.col("max_number")), F.col("present")))
        .otherwise(F.array().cast("array<bigint>")).alias("missing"))


def page_range_overlaps(manifest: DataFrame) -> DataFrame:
    """Pairs of shards of one wiki whose page id ranges overlap (name_a sorts first)."""
    pattern = r"^.*p([0-9]+)p([0-9]+)\.bz2$"
    ranges = manifest.select(
        wiki_of(F.col("name")).alias("wiki"), "name",
        F.regexp_extract("name", pattern, 1).try_cast("bigint").alias("first_page"),
        F.regexp_extract("name", pattern, 2).try_cast("bigint").alias("last_page")
    ).where(F.col("first_page").isNotNull() & F.col("last_page").isNotNull())
    return interval_overlaps(ranges, "wiki", "name", "first_page", "last_page")


_LEVELS = 62


def _dyadic_cover(lo: str, hi: str):
    """Blocks (level, k) whose union is exactly [lo, hi]; at most two per level.

    Block (L, k) holds ids k*2^L .. (k+1)*2^L-1. A block belongs to the cover when it lies
    inside the interval and its parent does not; only the first and last inside block of each
    level can qualify. ``lo`` and ``hi`` name non-negative bigint columns.
    """
    first = f"shiftright(`{lo}` + shiftleft(1L, {{L}}) - 1, {{L}})"
    last = f"(shiftright(`{hi}` + 1, {{L}}) - 1)"
    inside = "({k} >= " + first + " AND {k} <= " + last + ")"
    candidates = (f"transform(sequence(0, {_LEVELS}), L -> array("
                  f"named_struct('level', L, 'k', {first.format(L='L')}), "
                  f"named_struct('level', L, 'k', {last.format(L='L')})))")
    keep = (inside.format(k="b.k", L="b.level") + " AND NOT (b.level < " + str(_LEVELS)
            + " AND " + inside.format(k="shiftright(b.k, 1)", L="(b.level + 1)") + ")")
    return F.expr(f"filter(array_distinct(flatten({candidates})), b -> {keep})")


def interval_overlaps(ranges: DataFrame, group: str, name: str, first: str, last: str) -> DataFrame:
    """Overlapping pairs of closed ranges within each group, without pairing a whole group.

    Of two overlapping ranges, let ``a`` be the one that starts later (by first, then name);
    they overlap exactly when a's first id lies inside b's range. So each b is replaced by the
    dyadic blocks that tile its range, each a by the one block per level holding its first
    id, and an equi-join on (group, level, block) finds every pair once. Rows per range are
    bounded by the number of levels, however wide the range.
    """
    well_formed = ranges.where((F.col(first) >= 0) & (F.col(first) <= F.col(last)))
    b = well_formed.select(
        F.col(group).alias("_g"), F.col(name).alias("b_name"), F.col(first).alias("b_first"),
        F.col(last).alias("b_last"),
        F.explode(_dyadic_cover(first, last)).alias("blk"))
    b = b.select("_g", "b_name", "b_first", "b_last", F.col("blk.level").alias("level"),
                 F.col("blk.k").alias("k"))
    a = well_formed.select(
        F.col(group).alias("_g"), F.col(name).alias("a_name"), F.col(first).alias("a_first"),
        F.col(last).alias("a_last"),
        F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level"))
    a = a.withColumn("k", F.expr("shiftright(a_first, level)"))
    pairs = (b.join(a, ["_g", "level", "k"])
             .where(F.struct("a_first", "a_name") > F.struct("b_first", "b_name")))
    return pairs.select(
        F.col("_g").alias(group),
        F.least("a_name", "b_name").alias("name_a"),
        F.greatest("a_name", "b_name").alias("name_b"),
        F.greatest("a_first", "b_first").alias("overlap_first"),
        F.least("a_last", "b_last").alias("overlap_last"))


def largest_shards(manifest: DataFrame, k: int = 3) -> DataFrame:
    """The k largest listed shards of each wiki, ties by name; rank from 1."""
    per_wiki = Window.partitionBy("wiki").orderBy(F.col("size_bytes").desc(), F.col("name"))
    return (manifest.where(F.col("size_bytes").isNotNull())
            .select(wiki_of(F.col("name")).alias("wiki"), "name", "size_bytes")
            .withColumn("rank", F.row_number().over(per_wiki))
            .where(F.col("rank") <= k)
            .select("wiki", F.col("rank").cast("int"), "name", "size_bytes"))


_WINNER_ORDER = ("fetched_at", "line_no", "url")


def manifest_state(entries: DataFrame) -> DataFrame:
    """Per name: the latest listing (size_bytes, url, fetched_at, line_no) and first_seen."""
    row = F.struct("size_bytes", "url", "fetched_at", "line_no")
    return (entries.groupBy("name")
            .agg(F.max_by(row, F.struct(*_WINNER_ORDER)).alias("w"),
                 F.min("fetched_at").alias("first_seen"))
            .select("name", "w.size_bytes", "w.url", "w.fetched_at", "w.line_no", "first_seen"))


def merge_manifest_state(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert manifest_state rows: a newer listing replaces an older one, first_seen keeps the
    earliest. Associative and idempotent, so merge order and repeats do not matter."""
    if current is None:
        return incoming
    cols = ["name", "size_bytes", "url", "fetched_at", "line_no", "first_seen"]
    both = current.select(*cols).unionByName(incoming.select(*cols))
    row = F.struct("size_bytes", "url", "fetched_at", "line_no")
    return (both.groupBy("name")
            .agg(F.max_by(row, F.struct(*_WINNER_ORDER)).alias("w"),
                 F.min("first_seen").alias("first_seen"))
            .select("name", "w.size_bytes", "w.url", "w.fetched_at", "w.line_no", "first_seen"))


def listing_times(responses: DataFrame) -> DataFrame:
    """Per url: the time of its latest status-200 response."""
    return (responses.where(F.col("status") == 200).groupBy("url")
            .agg(F.max("fetched_at").alias("latest_ok")))


def merge_listing_times(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    if current is None:
        return incoming
    return (current.select("url", "latest_ok").unionByName(incoming.select("url", "latest_ok"))
            .groupBy("url").agg(F.max("latest_ok").alias("latest_ok")))


def manifest_view(state: DataFrame, times: DataFrame) -> DataFrame:
    """The manifest table: still_listed when the name's latest listing is its url's latest
    status-200 response."""
    return (state.join(times, "url", "left")
            .select("name", "size_bytes", "url", "fetched_at", "first_seen",
                    F.coalesce(F.col("fetched_at") == F.col("latest_ok"), F.lit(False))
                    .alias("still_listed")))
