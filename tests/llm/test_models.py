"""Accuracy of the quality classifier on held-out rows, and recall of the nearest neighbours."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from shardpress.llm import cotraining, projection_forest

LABELS = "doc_id long, quality int, toxic int, text string"


def good_and_bad(count, seed=0):
    """Made-up prose of 300 words (even ids), and made-up junk lines (odd ids)."""
    rng = random.Random(seed)
    prose = ["the", "river", "bends", "north", "of", "old", "mills", "where", "people", "gather", "in", "spring,"]
    junk = ["BUY", "now!!!", "$$$", "click|here", "FREE", "win", ">>>", "###"]
    return {i: " ".join(rng.choice(junk if i % 2 else prose) for _ in range(60)) for i in range(count)}


def test_held_out_documents_are_told_apart(spark, make_documents):
    texts = good_and_bad(400)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0, "clash") for i in range(200)], LABELS)
    rows = cotraining.score(docs := make_documents(texts), cotraining.train(docs, labels)).collect()
    held = [r for r in rows if r.document.doc_id >= 200]
    assert len(rows) == 400
    assert np.mean([(r.score >= 0.5) == (r.document.doc_id % 2 == 0) for r in held]) > 0.97
    kept = cotraining.keep_good(docs, labels)
    assert kept.columns == docs.columns and 190 <= kept.count() <= 210


def test_accuracy_on_labels_left_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = cotraining.train(docs, labels.filter("doc_id % 3 > 0"))
    held = labels.filter("doc_id % 3 = 0").select("doc_id", "quality")
    rows = cotraining.score(docs, model).selectExpr("document.doc_id", "score").join(held, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in rows]) > 0.9


def test_views_label_documents_from_the_whole_table(spark, make_documents, monkeypatch):
    monkeypatch.setattr(cotraining, "EXCHANGED_DOCUMENTS", 60)
    texts = good_and_bad(300) | {i: "the same text as many others" for i in range(300, 500)}
    features = cotraining.featurise(make_documents(texts)).cache()
    known = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    contents = {r.content: r.doc_id for r in features.collect()}
    sure = [np.append(np.zeros(width), 9.0) for width in cotraining.WIDTHS.values()]
    taken, found = [set(), set()], []
    for number in range(6):
        rows = cotraining.sure_documents(features, known, sure, taken, number).collect()
        for r in rows:
            assert r.label == 1 and r.content not in taken[r.teacher]
        for teacher in (0, 1):
            taken[teacher].update(r.content for r in rows if r.teacher == teacher)
        found.append(len(rows))
    assert found == [120, 120, 120, 120, 42, 0]  # 260 unlabelled texts and one that many share, for each view
    assert {contents[c] for c in taken[0]} >= set(range(40, 300))


def test_classifier_with_few_or_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], LABELS)
    odd = spark.createDataFrame([(2, 1, 0, ""), (2, 0, 0, ""), (3, None, 0, ""), (None, 1, 0, ""), (4, 7, 0, "")], LABELS)
    for labels in (none, odd):
        assert cotraining.keep_good(odd_documents, labels).count() == odd_documents.count()
        assert cotraining.keep_good(no_documents, labels).count() == 0


def brute_force(vectors, queries, k=10):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        scores = np.sqrt(((matrix - np.array(vectors[q], np.float64)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def answers(df):
    found = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


@pytest.mark.parametrize("clustered", [True, False])
def test_neighbours_are_found(spark, clustered):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(2500, 24)) + (rng.normal(size=(20, 24)) * 4)[rng.integers(0, 20, 2500)] * clustered
    vectors = {i: v.tolist() for i, v in enumerate(data)}
    docs = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = answers(projection_forest.nearest(docs, "vec_id % 50 = 0"))
    expected = brute_force(vectors, range(0, 2500, 50))
    assert set(found) == set(expected) and all(len(f) == 10 for f in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(hits) / 10 >= 0.9


def test_recall_on_the_embeddings_table(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    asked = [i for i in vectors if i % 20 == 0]
    found, expected = answers(projection_forest.nearest(table, "vec_id % 20 = 0")), brute_force(vectors, asked)
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]) >= 0.9


def test_walks_go_as_far_as_the_recall_needs():
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 16))
    trees = [projection_forest.Tree(data, 50, rng) for _ in range(4)]
    near = data[np.argsort(((data - data[0]) ** 2).sum(axis=1))[:20]]
    shares = projection_forest.shares_to_find(trees, data[0], near)
    assert len(shares) == 20 and shares == sorted(shares)
    leaves = [tree.leaves(near) for tree in trees]
    reached = set(projection_forest.search(trees, data[0], shares[11]))
    assert sum(any((n, l[i]) in reached for n, l in enumerate(leaves)) for i in range(20)) >= 12


def test_odd_vectors(spark):
    good = {i: [float(i % 7), 1.0, float(i // 7)] for i in range(30)} | {i: [2.0, 2.0, 2.0] for i in range(100, 140)}
    odd = [(40, None), (41, [0.0, 0.0, 0.0]), (42, [1.0, None, 2.0]), (43, [float("nan"), 1.0, 1.0]), (50, []),
           (44, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (0, good[0])]
    rows = [(i, v, 1.0, 2) for i, v in [*good.items(), *odd]]
    schema = "vec_id long, embedding array<double>, score double, rank int"
    found = answers(projection_forest.nearest(spark.createDataFrame(rows, schema), "vec_id % 10 = 0"))
    expected = brute_force(good, [i for i in good if i % 10 == 0])
    assert {q: [i for i, _ in f] for q, f in found.items()} == {q: [i for i, _ in f] for q, f in expected.items()}
    for q, own in found.items():
        assert np.allclose([s for _, s in own], [s for _, s in expected[q]], atol=1e-12)
    few = answers(projection_forest.nearest(spark.createDataFrame(rows[:4], schema), "vec_id = 1"))
    assert [i for i, _ in few[1]] == [0, 2, 3]
    assert projection_forest.nearest(spark.createDataFrame([], schema), "true").count() == 0
