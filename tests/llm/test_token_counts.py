"""Token counts equal the lengths of the tokenizer's own encodings."""

import random

import pytest
from tokenizers import Tokenizer

from wardflow.llm.token_counts import TokenCounter, count_tokens
from wardflow.llm.tokens import tokenizer_text


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_text(None, "byte_bpe_50k.json")


def made_up(rng):
    letters = rng.choice(["abcdefghijklmnopqrstuvwxyz", "eainot ", "0123456789", "éèüß ñ", "你好 世界\U0001f600", " \n\t.,'!s-", "aA"])
    return "".join(rng.choices(letters, k=rng.randint(1, 60)))


def test_counts_equal_the_encodings(tokenizer):
    rng, direct = random.Random(1), Tokenizer.from_str(tokenizer)
    direct.encode_special_tokens = True
    texts = ["", "x" * 3000, " the<|endoftext|>the", "don't 'S", *("".join(made_up(rng) for _ in range(rng.randint(1, 8))) for _ in range(6000))]
    texts += [direct.id_to_token(i) for i in range(0, 50_000, 7)]
    counted = TokenCounter(tokenizer, limit=5000).count_all(texts)
    wanted = [len(e.ids) for e in direct.encode_batch(texts, add_special_tokens=False)]
    assert [n for _, n in counted] == wanted


def test_count_tokens(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, 1), (3, "", None), (1, "a b", 1)], "doc_id long, text string, N_tokens int")
    assert sorted((r.doc_id, r.n_pretokens, r.n_tokens) for r in count_tokens(docs, tokenizer).collect()) == [(1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0)]
    assert count_tokens(docs.limit(0), tokenizer).count() == 0
