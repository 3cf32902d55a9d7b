"""Secret patterns against their plain form, and the network on findings held out from training."""

import hashlib
import random
import re

import numpy as np

from wardflow.llm.secret_scan import KINDS, known_secrets, labelled_findings, redact, scan, secret_spans, train

WORDS = "the of token secret password api_key apikey = : \" ' , and x AKIA AKIAB api key".split(" ")


def plain(text):
    found = []
    for order, (pattern, group, least) in enumerate(KINDS.values()):
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def made_up(rng, least=8, gaps=("", " ", " ", "\n")):
    """A random text with strings made up for the test that look like credentials, addresses and numbers."""

    def token(letters, n):
        return "".join(rng.choices(letters, k=n))

    parts = [
        lambda: rng.choice(WORDS), lambda: token("0123456789abcdef", rng.randint(least, 40)), lambda: "AKIA" + token("ABCDEFG234567", rng.randint(least, 20)),
        lambda: f"password={token('abcXYZ0189', rng.randint(least, 20))}", lambda: f'Token = "{token("0123456789abcdef", 40)}"',
        lambda: ".".join(str(rng.randint(100, 255)) for _ in range(4)), lambda: f"{token('ghijklm', 8)}.{rng.randint(10, 99)}@mail.example.com",
    ]
    return "".join(rng.choice(parts)() + rng.choice(gaps) for _ in range(rng.randint(0, 60)))


def test_patterns_match_their_plain_form():
    rng = random.Random(3)
    for text in ["ſecret=abcdefghijklmnop", "secret=token: abcdefghijklmnop", "É" * 9 + "SECRET:abcdefghijkl"] + [made_up(rng) for _ in range(400)]:
        assert known_secrets(text) == plain(text)


def test_network_finds_held_out_secrets_and_spares_addresses(spark):
    rng = random.Random(4)
    texts = [made_up(rng, 16, (" " + "plain words stand between " * 2, "\n" + "and other words here too " * 2)) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, Spans string, n_chars int")
    windows, labels = labelled_findings(docs)
    used = [hashlib.md5(w.encode()).digest()[0] % 4 > 0 for w in windows]
    net = train([w for w, u in zip(windows, used) if u], [y for y, u in zip(labels, used) if u])
    likely = net.probabilities([w for w, u in zip(windows, used) if not u]) >= net.threshold
    truth = np.array([y for y, u in zip(labels, used) if not u])
    assert likely[truth].mean() > 0.9 and likely[~truth].mean() < 0.1

    rows = scan(docs, net).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        known, spans = secret_spans(text, net)
        assert set(known) <= set(spans) and r.n_hex == sum(k == 2 for _, k, _ in known)
        named = ",".join(f"{list(KINDS)[k]}:{s}:{e}" for s, k, e in known)
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest() and set(named.split(",")) <= {*r.spans.split(","), ""}

    clean = redact(docs, net)
    assert clean.columns == docs.columns
    for r in clean.collect():
        assert (r.text is None) == (texts[r.doc_id] is None)
        if r.text:
            assert not known_secrets(r.text) and (r.n_chars == len(r.text) or r.text == texts[r.doc_id])


def test_without_findings(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    net = train(*labelled_findings(docs))
    assert min(net.recall.values()) >= 0.95 and max(net.false_alarms.values()) <= 0.01
    assert [(r.n_assign, r.n_access, r.n_hex, r.spans) for r in scan(docs, net).collect()] == [(0, 0, 0, "")] * 2
    assert scan(docs.limit(0), net).count() == 0


def test_ordinary_strings_are_no_secrets(spark):
    net = train([], [])
    # Made up for the test.
    plain = [
        "id 123e4567-e89b-12d3-a456-426614174000 is", "call +1-202-555-0143 now", "isbn 978-3-16-148410-0.", "at 2021-03-15T14:22:33Z", "see IMG_20210315_142233.jpg",
        "in src/components/Header2/index.tsx", "bill INV-2023-000123-A", "url(data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUA" + "x7Rk2Q" * 40 + ")",
    ]
    assert [secret_spans(text, net)[1] for text in plain] == [[]] * len(plain)
    docs = spark.createDataFrame([(t,) for t in plain], "text string")
    assert [r.text for r in redact(docs, net).collect()] == plain
    rng = random.Random(6)
    keys = ["".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40)) for _ in range(200)]
    assert np.mean([bool(secret_spans(f"use {key} here", net)[1]) for key in keys]) >= 0.95


class MarkReader:
    """Takes a window for a secret if it holds the mark."""

    threshold = 0.5

    def probabilities(self, windows):
        return np.array([float("Zq9" in w) for w in windows])


def test_all_of_a_candidate_is_read():
    # Addresses and keys made up for the test.
    for length in range(12, 200):
        for at in (0, length // 2, length - 3):
            word = "a1" + "x" * length
            word = word[:at] + "Zq9" + word[at + 3 :]
            assert secret_spans(f"see {word} there", MarkReader())[1] == [(4, len(KINDS), 4 + len(word))]
    assert secret_spans("see " + "a1" * 40 + " Zq9", MarkReader())[1], "the text after a long one counts too"


def test_rest_beside_a_known_secret_is_read():
    access, key = "AKIA" + "ABCDEFGH23456777", "wJalrZq9" + "kLmNoPqRsTuV/x7" * 2  # made up for the test
    for text, rest in ((f"{access}={key}", (20, 3, 21 + len(key))), (f"{key}/{access}", (0, 3, len(key) + 1))):
        known, spans = secret_spans(text, MarkReader())
        assert len(known) == 1 and set(spans) == {*known, rest}


def test_keys_of_unknown_forms_are_not_taught_as_clean(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def key():  # made up for the test
        return rng.choice(["glpat-", "ghp_", "", "eyJhbGciOiJIUzI1NiJ9."]) + "".join(rng.choices(letters, k=36))

    def address():
        return rng.choice([".".join(str(rng.randint(100, 255)) for _ in range(4)), f"{rng.choice(WORDS[:4])}.{rng.randint(10, 99)}@mail.example.com"])

    def prose():
        return " ".join(rng.choices("some plain words that stand before and after it in a text from here for all to see".split(), k=10))

    texts = [f"{prose()} {key()} {prose()} {address()} {prose()} token={key()}" for _ in range(400)]
    windows, labels = labelled_findings(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert not any("ghp_" in w[24:28] for w, y in zip(windows, labels) if not y)
    net = train(windows, labels)
    assert min(net.recall.values()) >= 0.95

    def found(strings):
        return np.mean([bool(secret_spans(f"{prose()} {s} {prose()}", net)[1]) for s in strings])

    assert found([key() for _ in range(200)]) > 0.95 and found([address() for _ in range(200)]) < 0.1
