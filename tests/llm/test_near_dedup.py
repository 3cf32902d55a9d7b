"""Near-duplicate classes against comparing all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from wardflow.llm import near_dedup
from wardflow.llm.near_dedup import BANDS, SLOTS, Weights, band_keys, drop_near_duplicates, near_duplicate_classes, shingle_shares, shingles, similarity

SCHEMA = "doc_id long, text string, class_id string"


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def corpus():
    """Made up for the test: originals with copies edited more and more, a passage in many texts, odd texts."""
    rng, texts = random.Random(8), []
    passage = [f"shared{i}" for i in range(60)]
    for length in (8, 30, 80, 200, 600):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(length)]
            texts += [base] + [edited(rng, base, length * k // 200 + (k > 0)) for k in range(0, 8)]
    texts += [passage + [f"w{rng.randrange(5000)}" for _ in range(60)] for _ in range(40)]
    base = [f"v{rng.randrange(5000)}" for _ in range(150)]
    texts += [base] + [edited(rng, base, k // 12) for k in range(80)]
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one", "one ", "two words", "a b c d", "a b c d e", "again " * 5000, "again " * 4800]
    rng.shuffle(texts)
    return [(3 * i + 1, t, "x") for i, t in enumerate(texts)]


def by_all_pairs(rows):
    """Classes from plain counts of word windows, each weighed by 1 / (1 + its share of the texts)."""
    counts = []
    for _, text, _ in rows:
        words = (text or "").split()
        counts.append(Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))))
    held = Counter(shingle for bag in counts for shingle in bag)
    bags = [{s: n / (1 + held[s] / len(rows)) for s, n in bag.items()} for bag in counts]

    def similarity(a, b):
        shared = sum(min(w, b.get(s, 0)) for s, w in a.items())
        return shared / max(sum(a.values()) + sum(b.values()) - shared, 1e-9)

    label = {i: i for i, _, _ in rows}
    for x, (i, a, _) in enumerate(rows):
        for y, (j, b, _) in enumerate(rows[:x]):
            if label[i] != label[j] and ((a or "").split() == (b or "").split() or similarity(bags[x], bags[y]) >= 0.8):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("few, block", [(16, 256), (1, 16), (1000, 1)])
def test_classes_equal_all_pairs(spark, monkeypatch, few, block):
    monkeypatch.setattr(near_dedup, "FEW", few)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r["class_id"] for r in found} == by_all_pairs(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.kept}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_partitions_and_repeated_rows_change_nothing(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    shares = shingle_shares(docs.repartition(1))
    assert (shares == shingle_shares(docs.repartition(40))).all() and 0.1 < shares.max() <= 1
    thrice = docs.union(docs).union(docs)
    once = {r.doc_id: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    found = near_duplicate_classes(thrice).collect()
    assert len(found) == 3 * len(rows) and all(once[r.doc_id] == r["class_id"] for r in found)
    assert sorted(r.doc_id for r in drop_near_duplicates(thrice).collect()) == sorted(set(once.values()))


def test_shingles_follow_the_words():
    texts = ["a b c d e f", "a  b\tc\nd e f ", "a b c d e f g", "ab c d e f", "x " * 9, "a b", ""]
    hashes = [set(shingles(t.encode())[0].tolist()) for t in texts]
    assert hashes[0] == hashes[1] and len(hashes[0]) == 2 and hashes[0] < hashes[2] and not hashes[0] & hashes[3]
    assert [len(h) for h in hashes[4:]] == [1, 1, 0] and shingles(b"x " * 9)[1].tolist() == [5]


def test_samples_agree_as_often_as_texts_are_similar():
    rng, weights, met = np.random.default_rng(2), Weights(np.zeros(SLOTS)), []
    for _ in range(300):
        words = [f"w{x}" for x in rng.integers(0, 10**6, 200)]
        a, b = " ".join(words).encode(), " ".join(words[:-18] + [f"u{x}" for x in rng.integers(0, 10**6, 18)]).encode()
        assert 0.82 < similarity(weights.bag(a), weights.bag(b)) < 0.86
        met.append((band_keys(*weights.bag(a)) == band_keys(*weights.bag(b))).mean())
    assert abs(np.mean(met) - 0.84**5) < 0.05 and min(met) > 0 and len(met) * BANDS
