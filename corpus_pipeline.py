"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage reads the whole table that the stage before it wrote and returns a
DataFrame, so a run that stops can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import exact_dedup, near_dedup, packing, quality_rules, secret_scan
from wardflow.llm.common import read_table
from wardflow.llm.tokens import tokenizer_text
from wardflow.operators.runtime import scratch_folder


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return secret_scan.redact(docs, secret_scan.train(*secret_scan.labelled_findings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, with ids, in sequences of 2048 tokens."""
    tokenizer = tokenizer_text(None, "word_bpe_49k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; return the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
