"""Quality rules and sharding against plain counts."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from shardpress.llm import line_frequency, sharding


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_rules_of_the_corpus(spark, corpus):
    folder, texts = corpus
    rows = line_frequency.judged_documents(spark, folder).collect()
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in rows} == {i: counts(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_rules_of_odd_documents(odd_documents, no_documents):
    rows = line_frequency.judge(odd_documents).collect()
    assert Counter((r.doc_id, *(r[m] for m in MEASURES)) for r in rows) == Counter(
        (r.doc_id, *counts(r.text)) for r in odd_documents.collect())
    assert line_frequency.judge(no_documents).count() == 0


def test_boilerplate_is_counted_per_host_over_distinct_texts(make_documents):
    notice = "Copyright 2019 all rights reserved by the owners of this very long and tedious site notice"
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    docs = make_documents({i: f"{notice.replace('2019', str(2000 + i))}\n{own(i)}" for i in range(6)})
    elsewhere = make_documents({i: f"{notice}\n{own(i)}" for i in range(10, 13)}, source="host-b")
    copies = make_documents({i: f"{own(99)}\n{own(98)}" for i in range(20, 30)})
    rows = line_frequency.judge(docs.union(elsewhere).union(copies), max_texts_per_line=4,
                                min_kept_percent=60).collect()
    assert {r.doc_id for r in rows if r.boilerplate_words} == set(range(6))
    assert {r.doc_id for r in rows if not r.kept} == set(range(6))


def test_boilerplate_is_found_alike_on_hosts_of_any_size(make_documents):
    notice = " ".join(f"notice{k}" for k in range(60))
    rare = " ".join(f"rare{k}" for k in range(60))
    letters = str.maketrans("0123456789", "abcdefghij")  # digits do not tell lines apart
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(20)).translate(letters)

    def host(first, size, source):
        """A tenth of the texts have the notice, and one in a hundred has the rare line."""
        start = lambda i: f"{notice}\n" if i % 10 == 0 else f"{rare}\n" if i % 100 == 1 else ""
        return make_documents({first + i: start(i) + own(first + i) for i in range(size)}, source=source)

    rows = line_frequency.judge(host(0, 100, "small").union(host(1000, 900, None))).collect()
    with_notice = {*range(0, 100, 10), *range(1000, 1900, 10)}
    assert {r.doc_id for r in rows if r.boilerplate_words} == with_notice
    assert {r.doc_id for r in rows if not r.kept} == with_notice


def test_every_document_has_a_shard_and_slot(spark, corpus):
    folder, texts = corpus
    rows = sharding.sharded_documents(spark, folder).collect()
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(d) + 8, crc32(d)) for i, d in data.items()}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ordered = sorted(texts)
    for row in rows[:50]:
        assert ordered[int(sharding.row_at(np.array([row.shard]), np.array([row.slot]), len(rows))[0])] == row.doc_id


def test_permutation_of_any_size():
    for total in [1, 2, 3, 5, 16, 17, 1000, 4097]:
        shuffled = sharding.permute(np.arange(total), total, seed=5)
        assert sorted(shuffled.tolist()) == list(range(total))
        assert sharding._walk(shuffled, total, 5, inverse=True).tolist() == list(range(total))


def test_shards_of_odd_documents(odd_documents, no_documents):
    rows = sharding.assign_shards(odd_documents.withColumn("size", F.length("text")), ["doc_id", "text"], shards=3)
    placed = [(r.shard, r.slot) for r in rows.collect()]
    assert sorted(placed) == sorted((i % 3, i // 3) for i in range(len(placed))) and len(placed) == 10
    assert sharding.assign_shards(no_documents, ["doc_id"]).count() == 0
