"""Quality rules for documents, judged together with the host they come from.

Some rules are certain: a document that breaks one goes.  Others only raise
suspicion, because good documents break them too.  How far to trust a
suspicion depends on the host: its share of documents that break any rule is
drawn towards the average of all hosts by a beta prior fitted to the hosts
themselves, so a host with three documents is not condemned for one of them.
Where the drawn share is above a limit, suspicious documents go as well;
documents that break no rule always stay.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import add_columns, read_table, sized
from wardflow.operators.runtime import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

MEASURES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
)


def _repeat_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    one = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    # Number the distinct windows of 2, 4 and then 5 words; equal numbers mean equal windows.
    two = np.unique(one[:-1] * len(known) + one[1:], return_inverse=True)[1]
    four = np.unique(two[:-2] * len(words) + two[2:], return_inverse=True)[1]
    _, five, counts = np.unique(four[:-1] * len(words) + one[WINDOW - 1 :], return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[five] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()  # of bytes: at exactly the six ASCII white space characters
    lines = [x for x in text.split(b"\n") if x.strip()]
    letters = b"".join(words)
    return (
        len(words),
        len(letters.decode("utf-8", "replace")),
        len(letters) - len(letters.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeat_words(words),
    )


def measure(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts of the whole text, and the rules it breaks.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated
    five-word windows.  ``suspicious``: over 10 symbols per 100 characters, or
    over 30 % repeated lines.  A null text has no words.
    """
    counted = add_columns(docs, [text_col], MEASURES, lambda columns: list(zip(*map(_measure, columns[0]))) or [[]] * len(MEASURES), [] if keep_text else [text_col])
    return counted.withColumns(
        {
            "base_failed": F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
            "suspicious": F.expr("100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 30 * n_lines"),
        }
    )


def host_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """One row per host: documents, those that break a rule, and their share after shrinking (``host_rate``).

    The prior's mean is the share over all documents; its weight comes from
    how much hosts differ beyond chance (the moments of the beta-binomial
    distribution).  Hosts that differ no more than chance all get the mean.
    Documents without a host count as one host.
    """
    hosts = materialize(
        measured.groupBy(F.col(host_col).alias("host")).agg(
            F.count("*").alias("host_docs"), F.count_if(F.expr("base_failed OR suspicious")).alias("host_failed")
        )
    )
    total = hosts.agg(
        F.count("*").alias("k"), F.sum("host_docs").alias("n"), F.sum("host_failed").alias("x"),
        F.sum(F.expr("double(host_docs) * host_docs")).alias("nn"),
        F.sum(F.expr("double(host_failed) * host_failed / host_docs")).alias("xx"),
    ).first()
    mean, weight = 0.0, float("inf")
    if total.n:
        mean = total.x / total.n
        chance = mean * (1 - mean)
        room = chance * (total.n - total.nn / total.n - (total.k - 1))
        alike = (total.xx - total.n * mean**2 - chance * (total.k - 1)) / room if room > 0 else 0.0
        weight = 1 / alike - 1 if 0 < alike < 1 else float("inf") if alike <= 0 else 0.0
    rate = F.lit(mean) if weight == float("inf") else (F.col("host_failed") + F.lit(weight * mean)) / (F.col("host_docs") + F.lit(weight))
    return hosts.withColumn("host_rate", rate)


def judge(measured: DataFrame, hosts: DataFrame, host_col: str = "source", max_rate: float = 0.25) -> DataFrame:
    """``measured`` with ``host_rate`` and ``kept``.

    Only hosts above ``max_rate`` are joined back, as all others change no
    verdict; their documents show a null ``host_rate``.
    """
    bad = sized(hosts.filter(F.col("host_rate") > max_rate).select(F.col("host").alias("__host"), "host_rate"))
    joined = measured.drop("host_rate", "kept").join(bad, F.col(host_col).eqNullSafe(F.col("__host")), "left").drop("__host")
    return joined.withColumn("kept", ~F.col("base_failed") & ~(F.col("suspicious") & F.col("host_rate").isNotNull()))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``.

    The texts are measured twice, once to rate the hosts and once to decide:
    that costs less than writing or shuffling every text in between.
    """
    narrow = measure(docs.select(text_col, host_col), text_col, keep_text=False)
    kept = judge(measure(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(host_col).alias("source"))), host_rates(narrow, host_col))
    return kept.filter("kept").select("row.*")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The verdict on every document of the ``documents`` table, with the counts behind it."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    measured = materialize(measure(docs, keep_text=False))
    return judge(measured, host_rates(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "suspicious", "source", "host_rate"
    )
