"""The n-gram join and line dedup against comparisons of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shardpress.llm import line_dedup, ngram_join
from tests.llm.conftest import document


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of(texts):
    """Smallest id reachable for each id, comparing every pair that could be alike."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ordered = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for at, a in enumerate(ordered):
        for b in ordered[at + 1:]:
            if 80 * len(sets[b]) > 100 * len(sets[a]):
                break
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_join_of_the_corpus(spark, corpus):
    folder, texts = corpus
    assert found(ngram_join.linked_documents(spark, folder)) == components_of(texts)


def variants(seed, base_words, count, changes):
    """Texts made from one by replacing some words, in a chain and at random."""
    rng = random.Random(seed)
    words, out = [f"w{rng.randrange(4000)}" for _ in range(base_words)], []
    for _ in range(count):
        changed = list(words)
        for _ in range(rng.randint(0, changes)):
            changed[rng.randrange(len(changed))] = f"n{rng.randrange(10**6)}"
        out.append(" ".join(changed))
        if rng.random() < 0.3:
            words = changed
    return out


def test_join_near_the_limit(make_documents):
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [t for seed, (size, changes) in enumerate([(150, 5), (90, 4), (40, 2), (12, 1), (300, 9)])
             for t in variants(seed, size, 25, changes)]
    texts += [f"{passage} {t}" for t in variants(9, 25, 60, 3)]
    texts = dict(enumerate(texts))
    assert found(ngram_join.link_documents(make_documents(texts))) == components_of(texts)


def test_frequent_shingles_are_the_same_however_few_a_task_holds(make_documents, monkeypatch):
    docs = make_documents(variants(4, 60, 40, 3)).coalesce(2)
    at_once = ngram_join.frequent_slots(docs)
    monkeypatch.setattr(ngram_join, "HELD_SHINGLES", 1)
    monkeypatch.setattr(ngram_join, "TEXTS", 7)
    assert at_once.any() and (ngram_join.frequent_slots(docs) == at_once).all()


def test_texts_too_far_from_their_common_source_are_not_compared(make_documents, monkeypatch):
    rng, texts = random.Random(8), {}
    for i in range(40):
        words = [f"w{at}" for at in range(400)]
        for at in rng.sample(range(5, 395, 10), 1 if i < 20 else 14):
            words[at] = f"n{i}-{at}"
        texts[i] = " ".join(words)
    compared, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "_links", lambda docs, signed, pairs: (
        compared.append(pairs.count()), links(docs, signed, pairs))[1])
    assert found(ngram_join.link_documents(make_documents(texts))) == components_of(texts)
    assert compared[-1] < 10


@pytest.mark.parametrize("everything_frequent", [True, False])
def test_signatures_are_shared_by_all_similar_sets(everything_frequent):
    import numpy as np

    texts = [t for seed in range(12) for t in variants(seed, 30 + 15 * seed, 12, 2 + seed // 2)]
    hashed = [ngram_join.shingles(t) for t in texts]
    frequent = lambda s: (s % np.uint64(10) < 7) | everything_frequent
    signed = [set(ngram_join.signatures(s, frequent(s)).tolist()) for s in hashed]
    similar = 0
    for a, b in combinations(range(len(texts)), 2):
        x, y = set(hashed[a].tolist()), set(hashed[b].tolist())
        if x != y and 100 * len(x & y) >= 80 * len(x | y):
            similar += 1
            assert signed[a] & signed[b]
    assert similar > 50


def test_join_of_odd_documents(odd_documents, no_documents):
    rows = ngram_join.link_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in rows} == {i: i for i in (None, 2, 3, 4, 5, 6, 7, 8, 9)}
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (3, 5, 7, 9)} == {3: 0, 5: 0, 7: 1, 9: 0}
    assert ngram_join.link_documents(no_documents).count() == 0


def test_one_of_each_group_stays(make_documents, no_documents):
    text = " ".join(f"word{i}" for i in range(100))
    docs = make_documents({4: text, 2: text + " more", 9: "something else entirely, in five words", 7: text.upper()})
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert ngram_join.one_of_each(no_documents).count() == 0


def within_one_word(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def without_repeats(texts):
    """Texts with each line dropped that an earlier one equals or nearly equals."""
    earlier, out = [], {}
    for doc_id in sorted(texts):
        if texts[doc_id] is None:
            out[doc_id] = None
            continue
        kept = []
        for line in texts[doc_id].split("\n"):
            words = line.strip(" ").split(" ")
            if not line.strip():
                kept.append(line)
                continue
            near = any(words == e or min(len(words), len(e)) >= line_dedup.MIN_WORDS_NEAR
                       and within_one_word(words, e) for e in earlier)
            earlier.append(words)
            if not near:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_lines_near_earlier_ones_go(make_documents):
    rng = random.Random(3)
    lines = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 5, 9, 10, 11, 12, 20, 31]))] for _ in range(60)]

    def changed(words):
        words, at = list(words), rng.randrange(len(words))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1, 1])] = [f"n{rng.randrange(50)}"] * rng.choice([0, 1, 1])
        return words

    texts = {i: "\n".join(" " * rng.randrange(2) + " ".join(changed(rng.choice(lines))) for _ in range(rng.randrange(1, 9)))
             for i in range(80)}
    got = {r.document.doc_id: r.document.text for r in line_dedup.dedup_lines(make_documents(texts)).collect()}
    expected = without_repeats(texts)
    assert {i: (got[i], expected[i]) for i in texts if got[i] != expected[i]} == {}


def test_line_dedup_of_odd_documents(odd_documents, no_documents):
    rows = line_dedup.dedup_lines(odd_documents).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    assert sorted((r.document for r in rows), key=key) == sorted(odd_documents.collect(), key=key)
    kept = line_dedup.drop_repeated_lines(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert line_dedup.dedup_lines(no_documents).count() == 0


def test_short_lines_and_lines_without_spaces_go_as_exact_repeats(make_documents):
    text = "Contact us\n\n東京都は日本の首都であり、人口が最も多い都市です。\n \t\nHome"
    docs = make_documents({1: text, 2: text, 3: "Home\n\nHome page\n東京都は日本の首都です。"})
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: text, 3: "\nHome page\n東京都は日本の首都です。"}


def test_documents_of_repeats_alone_go(spark, make_documents):
    line = "this very line says the same thing in each document"
    docs = make_documents({1: line, 2: line, 3: f"{line}\nshort"})
    assert [(r.doc_id, r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [
        (1, line, len(line)), (3, "short", 5)]
    assert document(1, "x")[4] == 1


def test_parities_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(5)
    rows, similar = [], []
    for size in [1, 2, 5, 9, 30, 200, 3000] * 20:
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[:size - int(rng.integers(0, size // 4 + 1))],
                            rng.integers(0, 1 << 63, int(rng.integers(0, size // 4 + 1)), dtype=np.uint64)])
        rows.append([(len(x), ngram_join.parities(x).tolist()) for x in (a, b)])
        similar.append(ngram_join.overlap_enough(a, b))
    pair = "struct<size: long, parity: array<long>>"
    pairs = spark.createDataFrame(rows, f"a {pair}, b {pair}").coalesce(1)
    kept = [r[0] for r in pairs.select(ngram_join._may_be_similar("a", "b")).collect()]
    assert any(similar) and not all(kept)
    assert all(keep for keep, alike in zip(kept, similar) if alike)
