"""URL filters: allow and block rules looked up by their rarest word.

A rule is an address such as ``example.org/news/`` and fits that host, all its
subdomains, and every path that starts like the rule's.  ``*`` stands for any
characters.  Rules compile to regular expressions, but a URL is tried against
few of them: each rule is filed under the word of its text that the fewest
URLs contain, and the words of a URL fetch the rules filed under them.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import BROADCAST_ROWS, read_table

#: Addresses with a fixed verdict; the longest that fits decides.
ADDRESS_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: For URLs that no address rule fits: names that spam hosts carry.
NAME_RULES = [(f"{name}.", "block") for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")]

WORD = "[A-Za-z0-9]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A to Z in lower case) and path; both empty for null and for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def whole_words(rule: str) -> list[str]:
    """The words that every URL which fits ``rule`` contains whole; not one at an open end."""
    return [m[0] for m in re.finditer(WORD, rule) if rule[m.end() : m.end() + 1] not in ("", "*") and rule[m.start() - 1 : m.start()] != "*"]


def _as_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    table = spark.range(1).select(F.inline(parsed))
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def judge_urls(
    urls: DataFrame,
    address_rules: list[tuple[str, str]] = ADDRESS_RULES,
    name_rules: list[tuple[str, str]] = NAME_RULES,
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``name_rule`` in place of the URL.

    The longest fitting address rule decides; without one, the longest fitting
    name rule, and without that ``default``.  ``rule`` and ``name_rule`` name
    the one that decided.  Rows without a URL get the default, repeated rows
    repeated verdicts, and no rows give no rows.  Columns of ``urls`` that have
    the name of a new one are replaced, and all others come back as they are.
    """
    spark = urls.sparkSession
    # Later rules win: name rules before address rules, and short ones before long ones.
    ranked = sorted(name_rules, key=lambda r: (len(r[0]), r)) + sorted(address_rules, key=lambda r: (len(r[0]), r))
    new = ("host", "path", "rule", "verdict", "name_rule", url_col.lower())
    others = [c for c in urls.columns if c.lower() not in new]
    host, path = host_and_path(F.col(url_col))
    # All other columns travel as one, so that none can clash with a name used here.
    parts = urls.select(F.struct(F.lit(0).alias("0"), *(F.col(f"`{c}`") for c in others)).alias("others"), host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    words = F.array_distinct(F.regexp_extract_all(address, F.lit(WORD), F.lit(0)))

    known = sorted({w for rule, _ in ranked for w in whole_words(rule)})
    in_rules = _as_table(spark, [{"word": w} for w in known], "word: string")
    seen = parts.select(F.explode(words).alias("word")).join(in_rules, "word").groupBy("word").count()
    count = {r["word"]: r["count"] for r in seen.collect()}  # at most one row for each word of the rules

    index = [
        {
            "word": min(whole_words(rule), key=lambda w: (count.get(w, 0), w), default=""),
            "pattern": r"(?s)\A(?:[^/]*\.)?" + ".*".join(map(re.escape, rule.split("*"))),
            "rank": k,
        }
        for k, (rule, _) in enumerate(ranked, 1)
    ]
    tried = (
        parts.withColumn("row", F.monotonically_increasing_id())
        .withColumn("word", F.explode(F.array_append(words, F.lit(""))))  # rules without a whole word are filed under ""
        .join(_as_table(spark, index, "word: string, pattern: string, rank: int"), "word", "left")
    )
    fits = F.when(F.expr("concat(host, path) RLIKE pattern"), F.col("rank")).otherwise(0)
    best = tried.groupBy("row").agg(F.max(fits).alias("rank"), *(F.first(c).alias(c) for c in ("others", "host", "path")))
    verdicts = [
        {"rank": k, "found": rule, "says": says, "by_name": k <= len(name_rules)} for k, (rule, says) in enumerate(ranked, 1)
    ]
    told = best.join(_as_table(spark, verdicts, "rank: int, found: string, says: string, by_name: boolean"), "rank", "left")
    return told.select(
        *(F.col(f"others.`{c}`") for c in others),
        "host",
        "path",
        F.expr("CASE WHEN NOT by_name THEN found END").alias("rule"),
        F.coalesce("says", F.lit(default)).alias("verdict"),
        F.expr("CASE WHEN by_name THEN found END").alias("name_rule"),
    )


def read_rules(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The rules of a text file: ``allow`` or ``block`` and an address on each line; other lines are comments."""
    words = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("w")).filter("size(w) = 2 AND w[0] IN ('allow', 'block')")
    return [(r.w[1], r.w[0]) for r in words.distinct().collect()]


def page_verdicts(spark: SparkSession, source: str, name_rules: str | None = None) -> DataFrame:
    """Whether each page of the ``pages`` table may be used, by its address; ``name_rules`` is a file of more rules for what no address rule fits."""
    names = NAME_RULES + (read_rules(spark, name_rules) if name_rules else [])
    return judge_urls(read_table(spark, source, "pages").select("page_id", "url"), name_rules=names)
