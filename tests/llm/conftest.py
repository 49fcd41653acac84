"""Documents that all operators must cope with, and helpers to build tables from them."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, label string, node long"


def document(doc_id, text, source="host-a"):
    """A row with two more columns, named like columns that the operators use themselves."""
    return doc_id, text, "en", source, None if text is None else len(text), "kept", 7


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts, **columns):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([document(i, t, **columns) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank and very long texts, a repeated row, a null id, many scripts."""
    long_text = " ".join(f"w{i % 977} item{i}" for i in range(30_000))
    rows = [document(5, None), document(3, ""), document(9, " \n\t \n"), document(2, long_text),
            document(4, "Don't panic:  it's 1,024 words…\r\n\r\n\tand\x1c\x85more　"),
            document(4, "Don't panic:  it's 1,024 words…\r\n\r\n\tand\x1c\x85more　"),
            document(None, "a row without an id has text of its own"),
            document(8, "naïve Ünïcödé 東京都 🙂🙂 пример <|endoftext|> x" * 3, source=None),
            document(7, "x" * 5_000), document(6, "İstanbul ſecret é fin")]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(data_root, spark):
    """(doc_id, text) of a whole small corpus, and its folder."""
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return folder, {r.doc_id: r.text for r in rows}
