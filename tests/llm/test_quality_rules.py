"""Text measures against a plain count, and host rates that shrink."""

import re
from collections import Counter

import numpy as np
import pytest

from wardflow.llm.quality_rules import _measure, host_rates, judge, keep_good, measure


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n ", "é è |", "a\x1cb c", "\n".join(["same line"] * 9)]
    texts += [" ".join(rng.choice(list("abc#é"), n)) for n in (4, 5, 6, 9, 30, 200, 3000) for _ in range(8)]
    texts += ["\n".join(rng.choice(["a b", "c", " ", "d e f"], 40)) for _ in range(8)]
    for text in texts:
        assert _measure(None if text is None else text.encode()) == plain(text)


GOOD = " ".join(f"word{i}" for i in range(40))
MARKED = " ".join(f"w{i}##" for i in range(40))  # made up for the test: too many symbols


def corpus(spark):
    rows = [(i, MARKED if i % 5 else GOOD, "bad", 1) for i in range(50)]
    rows += [(100 + i, MARKED if i == 0 else GOOD, f"host{i // 40}", 1) for i in range(400)]
    rows += [(600, MARKED, "tiny", 1), (601, None, None, 1), (602, GOOD, None, 1), (603, "few words", "host1", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, N_words int")


def test_host_verdicts(spark):
    docs = corpus(spark)
    measured = measure(docs)
    rates = {r.host: r.host_rate for r in host_rates(measured).collect()}
    assert rates["bad"] > 0.7 and rates["host3"] < 0.02 and 0.0 < rates["tiny"] < 1.0
    kept = {r.doc_id for r in judge(measured, host_rates(measured)).filter("kept").collect()}
    assert {i for i in range(50) if i % 5 == 0} == {i for i in kept if i < 50}
    assert 100 in kept and 602 in kept and 601 not in kept and 603 not in kept
    good = keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept


def test_alike_hosts_and_no_rows(spark):
    docs = corpus(spark)
    alike = host_rates(measure(docs.filter("source = 'host3'"))).collect()
    assert [r.host_rate for r in alike] == pytest.approx([0.0])
    assert keep_good(docs.limit(0)).count() == 0
