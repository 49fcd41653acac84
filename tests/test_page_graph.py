"""Page ranks against a direct solution, redirects of any length, and uneven joins."""

from __future__ import annotations

import numpy as np

from shardpress.operators import page_graph

PAGES = "wiki string, page_id long, title string, text string"


def test_links(spark):
    rows = [("qa", 1, "Apple", "[[ pear|a pear]] [[Pear#Taste]] [[apple]] [[none]] [[a [[Plum]] b]] [[fig"),
            ("qa", 2, "pear", None), ("qa", 3, "Pear", ""), ("qa", 4, "Plum", "[[Äpfel]]"), ("qa", 5, "äpfel", "[[Apple|]]"),
            ("qb", 1, "Pear", "[[Apple]]")]
    links = page_graph.page_links(spark.createDataFrame(rows, PAGES))
    assert sorted(tuple(r) for r in links.collect()) == [("qa", 1, 2), ("qa", 1, 4), ("qa", 4, 5), ("qa", 5, 1)]


def test_ranks_solve_their_equation(spark):
    rng = np.random.default_rng(3)
    edges = {(int(a), int(b)) for a, b in zip(rng.integers(0, 60, 200), rng.integers(0, 80, 200) // 2) if a != b}
    edges |= {(i, i + 1) for i in range(60, 99)}  # a long chain, whose end has no links
    pages = spark.createDataFrame([("qa", i) for i in range(100)] + [("qb", 1)], "wiki string, page_id long")
    links = spark.createDataFrame([("qa", a, b) for a, b in edges], "wiki string, page_id long, linked_id long")
    rows = page_graph.page_rank(pages, links).collect()
    steps = np.zeros((100, 100))
    for a, b in edges:
        steps[b, a] = 1 / sum(x == a for x, _ in edges)
    steps[:, steps.sum(axis=0) == 0] = 1 / 100
    expected = np.linalg.solve(np.eye(100) - 0.85 * steps, np.full(100, 0.15 / 100))
    got = {r.page_id: r for r in rows if r.wiki == "qa"}
    assert max(abs(got[i].page_rank / expected[i] - 1) for i in range(100)) < 1e-4
    assert all(got[i].n_in == sum(b == i for _, b in edges) for i in range(100))
    assert [(r.n_in, r.page_rank) for r in rows if r.wiki == "qb"] == [(0, 1.0)]


def test_a_step_reads_ranks_and_links_once(spark):
    graph = spark.createDataFrame([("qa", 1, [2])], "wiki string, page_id long, linked array<long>")
    ranks = spark.createDataFrame([("qa", 2, 1.0)], "wiki string, page_id long, rank double")
    for _ in range(3):
        ranks = page_graph._step(graph, ranks)
    assert ranks._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 4
    assert [tuple(r) for r in ranks.collect()] == [("qa", 2, 1.85)]


def test_newest_pages_leaves_out_older_copies_without_moving_text(spark):
    page = "<page> <title>T</title> <id>{}</id> <revision> <id>{}</id> <timestamp>2026-03-0{}T00:00:00Z</timestamp>".format
    rows = [("qa-1", 0, page(1, 5, 2), True), ("qa-2", 0, page(1, 6, 1), True), ("qa-2", 1, page(2, 7, 1), True),
            ("qa-2", 2, page(3, 8, 1), False), ("qb-1", 0, page(1, 9, 1), True), ("qb-1", 1, "<page>", True)]
    newest = page_graph.newest_pages(spark.createDataFrame(rows, "shard_key string, record_seq long, record string, complete boolean"))
    assert sorted((r.wiki, r.page_id, r.rev_id) for r in newest.collect()) == [("qa", 1, 5), ("qa", 2, 7), ("qb", 1, 9)]
    assert "Exchange hashpartitioning" not in newest._jdf.queryExecution().executedPlan().toString()


def test_redirects_of_any_length(spark):
    to = lambda title: f'<redirect title="{title}" />'
    rows = [("qa", i, f"r{i}", to(f"r{i + 1}")) for i in range(70)] + [("qa", 70, "r70", "an article")]
    rows += [("qa", 100 + i, f"loop{i}", to(f"loop{(i + 1) % 3}")) for i in range(3)]
    rows += [("qa", 110, "into the loop", to("loop1")), ("qa", 111, "self", to("self")), ("qa", 112, "dead end", to("none")),
             ("qa", 113, "before it", to("dead end")), ("qa", 114, "A&B", to("R70")), ("qa", 115, "to A&B", to("A&amp;B"))]
    pages = spark.createDataFrame(rows, "wiki string, page_id long, title string, record string")
    got = {r.page_id: (r.status, r.final_page_id, r.n_hops) for r in page_graph.resolve_redirects(pages).collect()}
    assert {i: got[i] for i in range(70)} == {i: ("article", 70, 70 - i) for i in range(70)}
    assert {got[i] for i in (100, 101, 102, 110, 111)} == {("loop", None, None)}
    assert {got[i] for i in (112, 113, 114, 115)} == {("missing", None, None)} and len(got) == 79
