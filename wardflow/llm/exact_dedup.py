"""Exact duplicates: documents whose text is equal apart from white space.

Documents are grouped by a 128-bit hash of the normalised text.  The texts of
a group are then compared byte by byte: the text itself is the second grouping
key, so two texts that share a hash stay two groups.  Copies are combined
before the shuffle, so a text that a third of all documents share crosses the
network once per input split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import normalised, read_table, rows_once, without_ids
from wardflow.operators.runtime import materialize


def content_hash(text: Column) -> Column:
    """128 bits of ``text`` as binary."""
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among documents with the same normalised
    text.  A null text counts as empty, and all empty texts are equal.  Rows
    that repeat an id and its text are all reported and counted, and an id is
    kept or dropped as a whole.  Other columns are ignored.  No rows give no
    rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    texts = texts.withColumn("hash", digest(F.col("body")))
    distinct = texts.groupBy("hash", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    hashes = materialize(
        distinct.groupBy("hash").agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts")
        )
    )
    marked = texts.withColumn("text_sha256", F.sha2("body", 256))
    found = marked.drop("body").join(hashes.filter("texts = 1").drop("texts"), "hash")
    shared = hashes.filter("texts > 1").select("hash")
    if not shared.isEmpty():  # different texts with one hash: tell them apart by their bytes
        found = found.unionByName(
            marked.join(distinct.join(shared, "hash", "left_semi"), ["hash", "body"]).drop("body")
        )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the smallest id, and one row of it if it has several."""
    return rows_once(without_ids(docs, duplicate_groups(docs, id_col, text_col).filter("not kept"), id_col), id_col, text_col)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document of the ``documents`` table with the document that stands for its text."""
    return duplicate_groups(read_table(spark, source, "documents"))
