"""What Python workers hold: little of each batch, and nothing of earlier jobs."""

from __future__ import annotations

import weakref

import pyarrow as pa

from shardpress.llm import ngram_join, subwords, workers


def test_an_encoder_stays_until_tasks_have_no_use_for_it(tokenizer_dir):
    args = subwords.tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), subwords.WORD_END_SPLIT
    encoder = weakref.ref(subwords.piece_encoder(*args))
    assert subwords.piece_encoder(*args) is encoder()
    workers.forget()
    assert encoder() is None


def test_memory_of_past_batches_goes_back_to_the_system():
    def held():
        with open("/proc/self/smaps_rollup") as lines:
            return next(int(line.split()[1]) for line in lines if line.startswith("Pss_Anon")) / 1024

    workers.forget()
    before = held()
    batches = [pa.array([b"x" * 100_000] * 10) for _ in range(200)]
    assert held() > before + 150
    del batches
    workers.forget()
    assert held() < before + 50


def test_long_texts_reach_python_in_small_batches(spark, make_documents, monkeypatch):
    docs = make_documents({i: f"{i} " * 20_000 for i in range(200)}).coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found, link = [], ngram_join._link_documents

    def watched(docs):
        found.extend(r["size"] for r in docs.select("text").mapInArrow(sizes, "size long").collect())
        return link(docs)

    monkeypatch.setattr(ngram_join, "_link_documents", watched)
    before = spark.conf.get(workers.BATCH_BYTES)
    assert ngram_join.link_documents(docs).count() == 200
    assert sum(found) > 10_000_000 and max(found) < 3_000_000
    assert spark.conf.get(workers.BATCH_BYTES) == before
