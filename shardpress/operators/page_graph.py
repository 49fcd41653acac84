"""How a wiki's pages refer to each other: links, ranks and redirects."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardpress.functions.text import trim_controls
from shardpress.operators.pages import outdated_copies, page_catalog, unescape_xml
from shardpress.operators.skew import look_up
from shardpress.session import stored

LINK = r"\[\[([^\[\]|#]+)(?:[|#][^\[\]]*)?\]\]"
TEXT = r"(?s)<text\b[^>]*>(.*?)</text>"
REDIRECT = r'(?s)<redirect title="([^"]*)"'

FOLLOWED = 0.85  # how often a reader follows a link instead of opening any page
STEPS = 4
CHANGE = 1e-6


def newest_pages(records: DataFrame, content: Column | None = None) -> DataFrame:
    """The newest revision of every page: wiki, page_id, title, rev_id and ``content``, by default the record.

    All pages are written once, with what is wanted of them. Older copies are few, and leaving them out
    moves no text."""
    content = F.col("record") if content is None else content
    name = records.select(content).columns[0]
    copies = stored(page_catalog(records, content).where("page_id IS NOT NULL").select(
        "wiki", "page_id", "title", "rev_id", "rev_ts", "shard_key", "record_seq", name), "pages")
    outdated = stored(outdated_copies(copies), "outdated-pages")
    return (copies.join(outdated, ["shard_key", "record_seq"], "left_anti")
            .select("wiki", "page_id", "title", "rev_id", name))


def page_text(record: Column) -> Column:
    """A record's wiki markup, entities decoded; empty when it has none."""
    return unescape_xml(F.regexp_extract(record, TEXT, 1))


def _first_upper(title: Column) -> Column:
    return F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, F.lit(2), F.length(title)))


def page_links(pages: DataFrame) -> DataFrame:
    """Links between different pages of a wiki, each once: wiki, page_id, linked_id.

    ``pages`` has wiki, page_id, title and text. A link means the page with its target as title, the
    first letter's case aside; of several, the one with the lowest id."""
    targets = F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(LINK), F.lit(1)), lambda t: _first_upper(trim_controls(t)))))
    found = stored(pages.select("wiki", "page_id", targets.alias("target")), "link-targets")
    titles = pages.groupBy("wiki", _first_upper(F.col("title")).alias("target")).agg(F.min("page_id").alias("linked_id"))
    uses = found.groupBy("wiki", "target").agg(F.count(F.lit(1)).alias("uses"))
    linked = look_up(found, stored(titles.join(uses, ["wiki", "target"]), "linked-titles"), ["wiki", "target"], "uses")
    return linked.where("linked_id <> page_id").select("wiki", "page_id", "linked_id").distinct()


def page_rank(pages: DataFrame, links: DataFrame, change: float = CHANGE) -> DataFrame:
    """Rank the ``pages`` (wiki, page_id) of each wiki by their ``links``: wiki, page_id, n_in, page_rank.

    A page's rank is the share of time that a reader spends there who follows a random link, or now
    and then, and always from a page without links, opens any page of the wiki. Opening any page gives
    all pages of a wiki the same, so ranks are first counted in that unit: one, and what comes in over
    links. In the end they are scaled to sum to 1. Steps only move numbers along links, which stay
    where they are, and are repeated until no rank changes by more than ``change`` of itself."""
    page, links = ["wiki", "page_id"], stored(links, "links")
    graph = links.groupBy(*page).agg(F.collect_list("linked_id").alias("linked"))
    graph = graph.repartition(*page).persist(StorageLevel.DISK_ONLY)  # each step joins it as it lies
    n_in = stored(links.groupBy("wiki", F.col("linked_id").alias("page_id")).agg(F.count(F.lit(1)).alias("n_in")), "linked")
    ranks = n_in.select(*page, F.lit(1.0).alias("rank"))
    try:
        while True:
            before = ranks.withColumnRenamed("rank", "before")
            for _ in range(STEPS):
                ranks = _step(graph, ranks)
            ranks = stored(ranks, "ranks")
            if ranks.join(before, page).where(F.col("rank") - F.col("before") > change * F.col("rank")).isEmpty():
                break  # ranks only grow, so no single step changed one by more
    finally:
        graph.unpersist()
    ranked = (pages.select(*page).join(n_in.join(ranks, page), page, "left")
              .select(*page, F.coalesce("n_in", F.lit(0)).alias("n_in"), F.coalesce("rank", F.lit(1.0)).alias("rank")))
    ranked = stored(ranked, "page-ranks")
    totals = ranked.groupBy("wiki").agg(F.sum("rank").alias("total"))
    return ranked.join(F.broadcast(totals), "wiki").select(*page, "n_in", (F.col("rank") / F.col("total")).alias("page_rank"))


def _step(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    """The next ``ranks`` of all pages with links to them; pages without any keep a rank of one."""
    page = ["wiki", "page_id"]
    share = F.coalesce("rank", F.lit(1.0)) / F.size("linked")
    return (graph.join(ranks, page, "left").select("wiki", share.alias("share"), F.explode("linked").alias("page_id"))
            .groupBy(*page).agg((1 + FOLLOWED * F.sum("share")).alias("rank")))


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Where each redirect among ``pages`` (wiki, page_id, title, record) leads to in the end: wiki,
    page_id, title, target, status (``article``, ``missing`` or ``loop``), final_page_id, final_title, n_hops.

    Every round, a redirect takes over where the one it points to points, so that rounds double the
    distance covered. A round in which no redirect arrives shows that all others run in circles: a
    longer chain would have a shorter end that arrives in it."""
    target = F.when(F.col("record").rlike(REDIRECT), unescape_xml(F.regexp_extract("record", REDIRECT, 1)))
    pages = stored(pages.select("wiki", "page_id", "title", target.alias("target")), "redirects")
    titles = (pages.groupBy("wiki", F.col("title").alias("target"))
              .agg(F.min(F.struct("page_id", F.col("target").isNotNull().alias("goes_on"))).alias("to")))
    redirects = pages.where("target IS NOT NULL")
    uses = redirects.groupBy("wiki", "target").agg(F.count(F.lit(1)).alias("uses"))
    first = look_up(redirects, stored(titles.join(uses, ["wiki", "target"]), "redirect-targets"), ["wiki", "target"], "uses")
    status = F.when(F.col("to").isNull(), "missing").when(~F.col("to.goes_on"), "article")
    steps = stored(first.select("wiki", "page_id", status.alias("status"), F.col("to.page_id").alias("to"),
                                F.lit(1).cast("long").alias("n_hops")), "redirect-steps")
    open_before = None
    while (still_open := steps.where("status IS NULL").count()) not in (0, open_before):
        open_before = still_open
        ahead = steps.select("wiki", F.col("page_id").alias("to"), F.col("status").alias("next_status"),
                             F.col("to").alias("next_to"), F.col("n_hops").alias("next_hops"))
        moved = (steps.where("status IS NULL").join(ahead, ["wiki", "to"])
                 .select("wiki", "page_id", F.col("next_status").alias("status"), F.col("next_to").alias("to"),
                         (F.col("n_hops") + F.col("next_hops")).alias("n_hops")))
        steps = stored(steps.where("status IS NOT NULL").unionByName(moved), "redirect-steps")
    final = pages.select("wiki", F.col("page_id").alias("to"), F.col("title").alias("final_title"))
    arrived = F.col("status") == "article"
    return (redirects.join(steps, ["wiki", "page_id"]).join(final, ["wiki", "to"], "left")
            .select("wiki", "page_id", "title", "target", F.coalesce("status", F.lit("loop")).alias("status"),
                    F.when(arrived, F.col("to")).alias("final_page_id"),
                    F.when(arrived, F.col("final_title")).alias("final_title"), F.when(arrived, F.col("n_hops")).alias("n_hops")))
