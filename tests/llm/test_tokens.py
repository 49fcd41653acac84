"""Packing, byte pairs and token files give what the tokenizers' own libraries give."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardpress.llm import byte_pairs, packing, repair
from shardpress.llm import subwords
from shardpress.llm.subwords import BYTE_LEVEL_SPLIT, WORD_END_SPLIT, PieceEncoder

TEXTS = st.text(st.one_of(
    st.sampled_from(" \n\t\r\x1c\x85\xa0 　'sSdDtTİıſḰ"), st.characters(codec="utf-8"),
    st.sampled_from("abcxyz019.,!")), max_size=60)


def library(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tiktoken_encode(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, byte_pairs.RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name,split", [(packing.TOKENIZER_FILE, WORD_END_SPLIT),
                                        (repair.TOKENIZER_FILE, BYTE_LEVEL_SPLIT)])
def test_piece_encoder_equals_the_library(tokenizer_dir, name, split):
    expected = library(tokenizer_dir, name)
    encoder = PieceEncoder(os.path.join(tokenizer_dir, name), split)

    @settings(max_examples=1500, deadline=None)
    @given(TEXTS)
    def same(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)

    same()


def test_a_full_memory_forgets_without_harm(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(subwords, "CACHE_ENTRIES", 5)
    expected = library(tokenizer_dir, repair.TOKENIZER_FILE)
    encoder = PieceEncoder(os.path.join(tokenizer_dir, repair.TOKENIZER_FILE), BYTE_LEVEL_SPLIT)
    for text in ["one two three, four", "two two five six seven eight nine ten, one", "ten one  two\n\n three", "", " one"] * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)


@pytest.mark.parametrize("split", [WORD_END_SPLIT, BYTE_LEVEL_SPLIT])
def test_plain_split_finds_what_the_pattern_states(split):
    import regex

    plain, stated = subwords.plain_split(split), regex.compile(split)
    for char in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]):
        text = f"a{char}b 1{char} {char}{char}  x!{char}"
        assert plain.findall(text) == stated.findall(text)


def test_a_word_is_remembered_once_whatever_surrounds_it(tokenizer_dir):
    encoder = PieceEncoder(os.path.join(tokenizer_dir, repair.TOKENIZER_FILE), BYTE_LEVEL_SPLIT)
    encoder.encode(" word word, word. word; word! word? word: word) word]")
    remembered = [key for memory in vars(encoder).values() if isinstance(memory, dict) for key in memory]
    assert sum("word" in key for key in remembered if isinstance(key, str)) == 1


def test_only_composable_texts_need_the_normalizer(tokenizer_dir):
    encoder = PieceEncoder(os.path.join(tokenizer_dir, packing.TOKENIZER_FILE), WORD_END_SPLIT)
    normalize = encoder._normalizer.normalize_str
    for char in map(chr, range(0x10000)):
        if not subwords.COMPOSABLE.search(char) and not char.isspace():
            assert normalize(f"A{char}") == f"A{char}".lower()
    encoder._normalizer = "none that could be called"
    expected = library(tokenizer_dir, packing.TOKENIZER_FILE)
    text = "Été à la PLAGE – “Grüße”, İstanbul"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)


def test_long_texts_are_encoded_in_small_parts():
    texts = ["word " * 200_000] * 12 + [None, "", "short"] + ["word " * 2_000_000]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    parts = [part.column(1).to_pylist() for part in byte_pairs._parts(batch)]
    assert [text for part in parts for text in part] == texts
    assert all(len(part) == 1 or sum(len(text or "") for text in part) < 6_000_000 for part in parts)
    assert list(byte_pairs._parts(batch.slice(0, 0))) == []


def test_byte_pairs_equal_the_library(tokenizer_dir, tiktoken_encode):
    import regex

    vocabulary = byte_pairs.byte_pairs(os.path.join(tokenizer_dir, byte_pairs.RANKS_FILE))
    split = regex.compile(BYTE_LEVEL_SPLIT)

    @settings(max_examples=600, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def same(texts):
        ids, counts = vocabulary.encode(texts, split)
        stops = np.cumsum(counts)
        for text, stop, n in zip(texts, stops, counts):
            own = ids[stop - n:stop]
            assert own.tolist() == tiktoken_encode(text)
            assert vocabulary.decode(own) == text.encode()

    same()


def pieces_are_right(rows, expected, sequence_tokens=packing.SEQUENCE_TOKENS):
    """Pieces cover each document's ids once, and each fills a sequence of its own."""
    by_doc, sequences = defaultdict(list), set()
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        sequences.add(row["sequence_id"])
        assert row["offset"] == 0 and row["length"] & (row["length"] - 1) == 0
        assert row["length"] <= sequence_tokens
    assert len(sequences) == len(rows)
    assert set(by_doc) == set(expected)
    for doc_id, own in by_doc.items():
        ids, copies = expected[doc_id]
        at = 0
        for row in sorted(own, key=lambda r: r["start"])[::copies]:
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            assert row["ids_crc32"] == checksum(ids[at:at + row["length"]])
            at += row["length"]
        assert at == len(ids)


def test_packed_corpus(spark, corpus, tokenizer_dir):
    folder, texts = corpus
    encode = library(tokenizer_dir, packing.TOKENIZER_FILE)
    pieces_are_right(packing.packed_documents(spark, folder).collect(),
                     {i: (encode(text) + [1], 1) for i, text in texts.items()})


def test_packing_odd_documents(odd_documents, no_documents, tokenizer_dir):
    from pyspark.sql import functions as F

    encode = library(tokenizer_dir, packing.TOKENIZER_FILE)
    expected = {r.doc_id: (encode(r.text) + [1], 2 if r.doc_id == 4 else 1) for r in odd_documents.collect()}
    packed = packing.pack(odd_documents, sequence_tokens=64).withColumn("ids_crc32", F.crc32("ids"))
    pieces_are_right(packed.collect(), expected, 64)
    assert packing.pack(no_documents).count() == 0


def test_byte_pair_digests(spark, corpus, tiktoken_encode):
    folder, texts = corpus
    rows = byte_pairs.round_trip_documents(spark, folder).collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows} == {
        i: (len(ids := tiktoken_encode(t or "")), sha(",".join(map(str, ids)).encode()), sha((t or "").encode()))
        for i, t in texts.items()}


def test_byte_pairs_of_odd_documents(odd_documents, no_documents, tiktoken_encode):
    key = lambda row: (row[0] is None, row[0] or 0)
    got = sorted(((r.doc_id, r.ids) for r in byte_pairs.encode(odd_documents).collect()), key=key)
    assert got == sorted(((r.doc_id, tiktoken_encode(r.text or "")) for r in odd_documents.collect()), key=key)
    assert byte_pairs.encode(no_documents).count() == 0


def test_token_files_of_the_corpus(spark, corpus, tokenizer_dir):
    folder, texts = corpus
    encode = library(tokenizer_dir, repair.TOKENIZER_FILE)
    expected, start = {}, 0
    for i in sorted(texts):
        ids = encode(texts[i]) + [0]
        expected[i] = (start, len(ids), checksum(ids))
        start += len(ids)
    rows = repair.token_file_documents(spark, folder).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == expected


def test_token_files_of_odd_documents(spark, odd_documents, no_documents, tokenizer_dir, tmp_path):
    encode = library(tokenizer_dir, repair.TOKENIZER_FILE)
    repair.write_token_files(odd_documents, f"{tmp_path}/odd")
    rows = sorted(repair.read_token_files(spark, f"{tmp_path}/odd").collect(), key=lambda r: r.start)
    documents = odd_documents.collect()
    assert [r.doc_id for r in rows] == [None] + sorted(d.doc_id for d in documents if d.doc_id is not None)
    texts, at = {d.doc_id: d.text for d in documents}, 0
    for row in rows:
        ids = encode(texts[row.doc_id]) + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    repair.write_token_files(no_documents, f"{tmp_path}/none")
    assert repair.read_token_files(spark, f"{tmp_path}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(1, 4), max_size=120), min_size=1, max_size=8))
def test_grammar_round_trip(documents):
    ids = np.array([i for d in documents for i in [*d, 0]], np.uint32)
    ends = ids == 0
    symbols, rules, symbol_ends = repair.compress(ids, ends.copy())
    assert repair.expand(symbols, rules).tolist() == ids.tolist()
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(),
             "doc_symbols": np.diff(np.flatnonzero(symbol_ends), prepend=-1).tolist()}
    for at, document in enumerate(documents):
        assert repair.document_tokens(shard, at).tolist() == [*document, 0]
    for number, tokens in enumerate(repair.rule_lengths(rules)):
        assert len(repair.expand(np.array([repair.FIRST_RULE + number], np.uint16), rules)) == tokens


def test_repeated_text_is_compressed():
    ids = np.tile(np.arange(1, 33, dtype=np.uint32), 500)
    symbols, _, _ = repair.compress(ids, np.arange(len(ids)) == len(ids) - 1)
    assert len(symbols) < len(ids) / 20
