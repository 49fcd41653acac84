"""The dataset manifest against trees built one node at a time."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from shardpress.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}"
                          for f in merkle.DOCUMENT_FIELDS))


def tree(nodes):
    """The root, and each node's siblings (before, after) on the way to it."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            start = at // 16 * 16
            proof.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], proofs


def manifest(rows):
    by_source = lambda r: (r["source"] is not None, (r["source"] or "").encode())
    rows = sorted(rows, key=lambda r: (by_source(r), r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, by_source)]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    return [(r["doc_id"], leaf(r), subroot, root, tuple(proof + above))
            for g, (subroot, proofs), above in zip(groups, trees, upper) for r, proof in zip(g, proofs)]


def proven(rows):
    return [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in rows]


def test_one_large_group_and_many_small_ones(make_documents):
    docs = make_documents({i: f"text {i}" for i in range(700)}, source="large")  # more than two blocks
    for size in (1, 2, 16, 17, 256):
        docs = docs.union(make_documents({1000 * size + i: f"own {i}" for i in range(size)}, source=f"host-{size}"))
    docs = docs.union(make_documents({9 * 10**6 + i: "same" for i in range(20)}, source=None))
    rows = merkle.prove_rows(docs).collect()
    assert Counter(proven(rows)) == Counter(manifest(docs.collect()))


def test_odd_documents(odd_documents, no_documents):
    assert Counter(proven(merkle.prove_rows(odd_documents).collect())) == Counter(manifest(odd_documents.collect()))
    assert merkle.prove_rows(no_documents).count() == 0


def test_only_the_row_itself_fits_its_proof(make_documents):
    docs = make_documents([f"text {i}" for i in range(40)])
    rows = merkle.prove_rows(docs).select(
        "root", merkle.fold(F.col("leaf"), F.col("proof")).alias("own"),
        merkle.fold(F.sha2("leaf", 256), F.col("proof")).alias("other")).collect()
    assert len(rows) == 40 and all(r.own == r.root != r.other for r in rows)
