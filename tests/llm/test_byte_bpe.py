"""Byte-level BPE against the tokenizer library, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from marketlake.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "r", "e", "v", "l", "m", "d", "S", " ", " ", "\n", "\t", "　", "1", "½", "é", "한", "!", "😀", "<|endoftext|>", "\x1c", "a", "Ᲊ"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={})


@pytest.mark.parametrize("at_once", [1 << 20, 5])
def test_ids_are_the_librarys(library, monkeypatch, at_once):
    monkeypatch.setattr(byte_bpe, "CHARS_AT_ONCE", at_once)
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)] + ["", "don't we'll they've", "a" * 20000 + " " * 500]
    found = byte_bpe.encode(texts, byte_bpe.PieceTable(byte_bpe.read_ranks(byte_bpe.default_ranks())))
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text


def test_documents_round_trip(spark, library):
    texts = ["Some words, and 12 more.", None, "", " \n", "naïve 😀 " * 3000, "Some words, and 12 more."]
    docs = spark.createDataFrame([(n % 5, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_texts(docs)
    rows = sorted((r.doc_id, bytes(r.text), r.n_tokens, bytes(r.ids)) for r in byte_bpe.decode_texts(encoded).collect())
    expected = [library.encode_ordinary(text or "") for text in texts]
    assert rows == sorted((n % 5, (text or "").encode(), len(ids), np.array(ids, "<u4").tobytes()) for n, (text, ids) in enumerate(zip(texts, expected)))
    long = encoded.where("n_tokens > 1000").first()
    for start, stop in ((0, 1), (5, 5), (7, 40), (1001, 2222)):
        assert byte_bpe.decode(long.ids, long.ends, byte_bpe.default_ranks(), start, stop) == texts[4].encode()[start:stop]
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(docs.limit(0))).count() == 0
