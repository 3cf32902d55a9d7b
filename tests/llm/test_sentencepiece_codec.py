"""Chunked encoding equals the library's encoding of the whole text, and decoding gives the text back."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from wardflow.llm.sentencepiece_codec import cut, decode, document_pieces, encode, model_bytes, neighbours


@pytest.fixture(scope="module")
def model():
    return model_bytes(None, "piece_bpe_32k.model")


def made_up(rng):
    parts = ["the", "word", " ", "  ", " ", " ", "\n", "\t", "é", "你好", "\U0001f600", "▁", "x" * 30, "don't", ".", "0129", " "]
    return "".join(rng.choices(parts, k=rng.randint(0, 200)))


def test_round_trip(spark, model):
    rng, whole = random.Random(2), SentencePieceProcessor(model_proto=model)
    texts = [None, "", " ", "a", " a b", "no-blank" * 500, *(made_up(rng) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = sorted(decode(encode(docs, model, size=20), model).collect(), key=lambda r: (r.doc_id, r.chunk))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.chunk for r in own] == list(range(len(own)))
        assert [x for r in own for x in r.ids] == whole.encode(text or ""), text
        assert "".join(r.before + r.decoded for r in own) == (text or "").replace("▁", " ")
    assert decode(encode(docs.limit(0), model), model).count() == 0


def test_cuts_lie_where_nothing_merges():
    assert cut("ab cd  ef gh", frozenset(), 3) == [("", "ab cd  ef"), (" ", "gh")]
    assert cut("abcdef", frozenset({"cd"}), 3) == [("", "abcd"), ("", "ef")] and cut("", frozenset(), 2) == [("", "")]
    assert cut("aaaaaa", frozenset({"aa"}), 2) == [("", "aaaaaa")]


def test_long_texts_without_blanks_become_many_chunks(spark, model):
    rng, whole = random.Random(5), SentencePieceProcessor(model_proto=model)
    words = ["some", "lines", "of", "text", "you", "may", "cut", "é", "x1"]
    signs = [chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(3000)]
    texts = ["\n".join(rng.choices(words, k=250_000)), "".join(rng.choices(signs, k=300_000)), "".join(rng.choices("abcdefXYZ0123456789+/", k=300_000))]
    rows = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id", "chunk").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert len(own) >= 4 and max(len(r.text) for r in own) < 70_000
        assert [x for r in own for x in r.ids] == whole.encode(text)
        assert "".join(r.before + r.text for r in own) == text
    assert len(neighbours(model)) < 100_000


def test_documents_come_with_their_ids(spark, model, tmp_path):
    texts = {1: "some words of a text", 2: "word " * 20_000 + "end", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_pieces(spark, str(tmp_path)).orderBy("doc_id", "chunk").collect()
    whole = SentencePieceProcessor(model_proto=model)
    for i, text in texts.items():
        own = [r for r in rows if r.doc_id == i]
        assert [x for r in own for x in r.ids] == whole.encode(text or "")
        assert all(r.restored and r.n_ids == len(r.ids) for r in own)
