"""Encoding against the merges of a public tokenizer library, and round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken

from voltlane.llm import encoding


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(encoding.read_vocabulary())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(3)
    letters = "etaoin shrdlu\n\t'éèüßñ你好🙂0123456789,.!?-_=" + "abcdefgh" * 2
    texts = ["", " ", "a", "<|endoftext|>", "aaaa" * 500, "-" * 3000, "ab" * 700, "don't we'll I'VE", "\x00\x01\x7f", "　 x \r\n"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdehinorst", k=rng.randrange(10, 60))) for _ in range(3000)]
    return texts


def test_ids_equal_merging_by_rank(encoder, library):
    for text in odd_texts():
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), text
        assert b"".join(encoder.tokens[i] for i in ids) == text.encode()


def test_documents_keep_their_text(spark, data_dir, library):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    vocabulary = encoding.read_vocabulary()
    rows = encoding.decode_ids(encoding.encode_texts(docs, vocabulary), vocabulary).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        assert bytes(row.decoded).decode() == texts[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])


def test_null_empty_and_extra_columns(table):
    docs = table([(None, None, 1), (2, "", 2), (2, "", 2), (3, "two words", 3)], "doc_id long, text string, ids int")
    rows = encoding.encode_texts(docs, encoding.read_vocabulary()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens > 0, len(r.ids) // 4 == r.n_tokens) for r in rows) == [
        (0, False, True), (2, False, True), (2, False, True), (3, True, True)]
    both = encoding.encode_texts(docs, encoding.read_vocabulary(), decode=True)
    assert sorted(bytes(r.decoded) for r in both.collect()) == [b"", b"", b"", b"two words"]
    assert encoding.encode_texts(docs.limit(0), encoding.read_vocabulary()).count() == 0
