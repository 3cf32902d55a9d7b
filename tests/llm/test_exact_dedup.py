"""Exact duplicate groups against a plain grouping, with odd rows and forced hash collisions."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from wardflow.llm.exact_dedup import drop_duplicates, duplicate_groups

# Made up for the test: texts that differ in white space only, in other blanks, or not at all.
ROWS = [
    (7, "a b", "x"), (3, "a  \n b", "x"), (5, "a b", None), (9, None, "x"), (8, "", "x"), (4, " ", "x"),
    (6, "b a", "x"), (11, "a b ", "x"), (12, "long " * 50_000, "x"), (2, "long  " * 50_000, "x"), (13, "A b", "x"), (14, "\x1ca b", "x"),
]
SCHEMA = "doc_id long, text string, hash string"


def expected(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(F.unhex(F.md5(text)), 1, 0), lambda text: F.length(text) % 2])
def test_groups(spark, digest):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = duplicate_groups(docs, **({"digest": digest} if digest else {}))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(ROWS) and set(rows) == expected(ROWS)


def test_kept_rows_keep_their_columns(spark):
    kept = drop_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "hash"]
    assert {r.doc_id for r in kept.collect()} == {e[1] for e in expected(ROWS)}


def test_repeated_and_no_rows(spark):
    twice = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], SCHEMA)
    assert [(r.keep_id, r.group_size, r.kept) for r in duplicate_groups(twice).collect()] == [(1, 2, True)] * 2
    thrice = twice.union(spark.createDataFrame([(1, "a", "y"), (2, "a", "x"), (3, "b", "x"), (None, "c", "x")], SCHEMA))
    assert sorted(str(r.doc_id) for r in drop_duplicates(thrice).collect()) == ["1", "3", "None"]
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
