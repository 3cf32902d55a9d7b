"""Scores are exact, and the negatives are those of a comparison of all rows in plain integers."""

import random

import numpy as np
import pytest

from wardflow.llm import hard_negatives as module
from wardflow.llm.hard_negatives import exact_products, hard_negatives, primes_for

SCHEMA = "vec_id long, embedding array<float>, label int"


def plainly(rows, every, positives, negatives):
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]) for i, vector, label in rows}
    found = []
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, other[1])), i) for i, other in whole.items() if i != anchor)
        for score, positive in [r for r in ranked if whole[r[1]][0] == label][:positives]:
            fits = [r for r in ranked if whole[r[1]][0] != label and 30 * -score <= 100 * -r[0] <= 90 * -score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 300, 2**30])
def test_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 3)) for n in (7, 11))
    a[0] = b[0] = -largest
    assert (exact_products(a, b) == a @ b.T).all()


def test_no_residue_product_leaves_float32():
    for dims in (1, 64, 4096):
        primes = primes_for(dims, 1 << 61)
        assert len(set(primes)) == len(primes) and dims * (max(primes) // 2) ** 2 <= module.EXACT
        assert np.prod([float(p) for p in primes]) > 2.0**62


def test_negatives_equal_a_comparison_of_all(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHORS", 7)
    monkeypatch.setattr(module, "ROWS", 32)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.2, 0.3) for _ in range(6)], rng.choice((0, 0, 1, 2))) for i in range(400)]
    rows += [(400 + i, rows[10][1], 1) for i in range(200)]  # many equal vectors
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), every=20, positives=3, negatives=4)
    wanted = plainly(rows, 20, 3, 4)
    assert wanted and sorted(map(tuple, found.collect())) == wanted


def test_rows_that_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2), (3, [0.4], 3)]
    odd = [(4, None, 2), (5, [0.5, None], 2), (6, [0.5, float("nan")], 2), (7, [float("inf"), 0.0], 2), (8, [0.5, 0.0], None), (None, [0.5, 0.0], 2)]
    odd += [(9, [1e30, 0.0], 2), (10, [], 2)]
    found = hard_negatives(spark.createDataFrame(good + odd, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 256 * 102)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
