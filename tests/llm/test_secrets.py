"""Secret spans against the same rules run by Python's own regular expressions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from shardpress.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def check(row, text):
    base = base_spans(text or "")
    assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == tuple(
        sum(b.startswith(kind) for b in base) for kind in ("assign", "access", "hex"))
    spans = row.spans.split(",") if row.spans else []
    assert set(base) <= set(spans)
    assert spans == sorted(spans, key=lambda s: (int(s.split(":")[1]), secrets.KINDS.index(s.split(":")[0])))


def test_spans_of_the_corpus(spark, corpus):
    folder, texts = corpus
    rows = secrets.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        check(row, texts[row.doc_id])


def test_made_up_secrets(make_documents):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    texts = ["🙂 Password: 'hunter2345' and token=abc", f"{key} {key}X; AKIA123 AKIAAKIA{'Z' * 15}", "api_key=" + "0f" * 14,
             "toKen secret = \"a.b-c/d+e=\" passwd:password:password1", "key: 9f8Kd02LmQx7Zp4Rt6Vb1Nw3", "",
             "example-9f8Kd02LmQx7Zp4Rt6Vb1Nw3", "aaaaaaaaaaaaaaaaaaaaaaaa1b", "é" * 50 + "deadbeef" * 4, None]
    found = secrets.find_secrets(make_documents(texts)).select("document", "base", "spans").collect()
    for row in found:
        text = row.document.text or ""
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.base] == base_spans(text)
        for span in row.spans:
            assert span["value"] in text[span.start:span.end]
    added = {r.document.doc_id: [s.kind for s in r.spans if s.kind.startswith("entropy")] for r in found}
    assert {i for i, kinds in added.items() if kinds} == {4}


def test_random_keys_are_found_and_paths_are_not(make_documents):
    # Random strings made up for the test, in the place of keys.
    rng = random.Random(4)
    base64 = string.ascii_letters + string.digits + "+/"
    alphabets = {20: base64, 86: base64, 400: base64, 21: string.ascii_lowercase + string.digits}
    keys = [f"key {''.join(rng.choices(letters, k=size))} end" for size, letters in alphabets.items() for _ in range(200)]
    paths = ["/usr/lib/python3/dist-packages/yaml/reader", "src/main/java/org/apache/HttpClient4/impl/Utils",
             "/var/log/2024/01/17/web-server-03/access"]
    found = {r.document.doc_id: [s.kind for s in r.spans]
             for r in secrets.find_secrets(make_documents(keys + paths)).collect()}
    for at, size in enumerate(alphabets):
        assert sum(found[i] == ["entropy_base64"] for i in range(200 * at, 200 * at + 200)) >= 192, size
    assert not any(found[i] for i in range(len(keys), len(found)))


def test_window_entropy(spark):
    rng = random.Random(1)
    values = ["".join(rng.choice("abcdef0123456789XYZ"[:rng.randrange(1, 19)]) for _ in range(rng.randrange(1, 70)))
              for _ in range(80)]

    def highest(value, w=secrets.WINDOW_CHARS):
        return max((-sum(c / w * math.log2(c / w) for c in Counter(value[i:i + w]).values())
                    for i in range(len(value) - w + 1)), default=0.0)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", secrets.window_entropy(F.col("v")).alias("e")).collect()
    for row in rows:
        assert abs(row.e - highest(row.v)) < 1e-9


def test_masked_texts(make_documents, odd_documents, no_documents):
    docs = make_documents({1: "say password=opensesame1 twice", 2: "nothing here", 3: None})  # made-up password
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [(r.text, r.n_chars) for r in masked.orderBy("doc_id").collect()] == [
        (t := f"say {secrets.MASK} twice", len(t)), ("nothing here", 12), (None, None)]
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    assert sorted(secrets.mask_secrets(odd_documents).collect(), key=key) == sorted(odd_documents.collect(), key=key)
    assert secrets.mask_secrets(no_documents).count() == 0
