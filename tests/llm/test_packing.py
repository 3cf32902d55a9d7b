"""Packed documents hold the tokenizer's own ids, without gaps, in few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardflow.llm.packing import best_fit, cut_documents, improve, pack
from wardflow.llm.tokens import WordIds, tokenizer_text

# Made up for the test: odd spaces, marks that combine, special tokens as text, empty and long texts.
TEXTS = [
    None, "", " \n ", "Hello, World's end", "a b　c\x1cd", "é ́x İI", "<|endoftext|> x<|startoftext|>y", "don't 'S 12345 #!?", "".join(map(chr, range(1, 0x260))), " ".join(map(chr, range(33, 0x260))),
    "\U0001f600 你好", "word " * 7000, "x" * 30_000, "the same", "the same",
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_text(None, "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(tokenizer):
    direct, words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), WordIds(tokenizer, limit=3)
    for text in TEXTS[1:] * 2:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids, text[:50]


def test_packed_documents(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pack(cut_documents(docs, tokenizer, size=64, with_ids=True), size=64, block=100).collect()
    direct = Tokenizer.from_str(tokenizer)
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids)
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    for i, text in enumerate(TEXTS):
        parts = sorted(pieces[i])
        assert [p[0] for p in parts] == list(range(len(parts))) and [p[1] for p in parts] == [64 * k for k in range(len(parts))]
        assert np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist() == direct.encode(text or "", add_special_tokens=False).ids + [0]
    assert pack(cut_documents(docs.limit(0), tokenizer)).count() == 0


def test_local_search_only_helps():
    rng = np.random.default_rng(1)
    won = 0
    for k in range(30):
        lengths = rng.integers(1, (60, 100, 45)[k % 3] + 1, 200)
        first = best_fit(lengths, 100)
        better = improve(lengths, first, 100)
        fills = np.bincount(better, lengths)
        assert fills.max() <= 100 and fills.sum() == lengths.sum()
        assert (fills**2).sum() >= (np.bincount(first, lengths) ** 2).sum()
        won += len(set(first.tolist())) - len(set(better.tolist()))
    assert won >= 0
    # Best fit alone leaves three sequences here; an exchange empties one.
    lengths = np.array([6, 5, 5, 4])
    assert len(set(improve(lengths, np.array([0, 1, 2, 0]), 10).tolist())) == 2
    assert len(set(improve(np.array([7, 4, 5, 4]), np.array([0, 1, 1, 2]), 10).tolist())) <= 3


def test_any_two_pieces_may_be_exchanged():
    # Only the last two pieces of the sparsest sequence fit, in exchange for one of 50.
    lengths = np.array([4] * 8 + [26, 27] + [47, 50] * 29)
    place = np.r_[np.zeros(10, int), np.repeat(np.arange(1, 30), 2)]
    better = np.bincount(improve(lengths, place, 100), lengths)
    assert better.max() == 100 and better.sum() == lengths.sum()


def fewest_sequences(lengths, size):
    """By trying every order: for each set of pieces the fewest sequences, then the least fill of the last one."""
    best = [(1, 0)] + [(len(lengths) + 1, 0)] * (2 ** len(lengths) - 1)
    for chosen in range(1, len(best)):
        for i, n in enumerate(lengths):
            if chosen >> i & 1:
                count, fill = best[chosen ^ 1 << i]
                best[chosen] = min(best[chosen], (count, fill + n) if fill + n <= size else (count + 1, n))
    return best[-1][0]


def test_small_cases_are_close_to_the_best_packing():
    rng = np.random.default_rng(7)
    extra = []
    for _ in range(60):
        lengths = rng.integers(2, 14, 10)
        place = improve(lengths, best_fit(lengths, 20), 20)
        extra.append(len(np.unique(place)) - fewest_sequences(lengths.tolist(), 20))
    assert min(extra) == 0 and max(extra) <= 1 and np.mean(extra) <= 0.1
