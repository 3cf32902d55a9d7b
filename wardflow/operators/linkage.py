"""Match records of people by names and a date in spite of typing errors.

Candidates agree in one value and are at most one typing error apart in another;
they meet through hashed keys, so no group of records is compared in one task.
How much an agreement says is fitted: how often unrelated records agree is counted
from the values of both lists, how often records of one person do is found by
expectation maximisation over the candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.runtime import materialize

#: How two values compare.
DIFFERENT, NEAR, EQUAL = 0, 1, 2
ROUNDS = 100


def without_one_letter(text: Column) -> Column:
    """``text`` and all that is left of it without one letter; texts one typing error apart share one of them."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), lambda k: F.concat(text.substr(F.lit(1), k - 1), text.substr(k + 1, F.length(text)))))


def without_one_digit(date: Column) -> Column:
    """The eight digits of a ``yyyyMMdd`` text with one of them hidden."""
    return F.transform(F.sequence(F.lit(1), F.lit(8)), lambda k: F.concat(date.substr(F.lit(1), k - 1), F.lit("?"), date.substr(k + 1, F.lit(8))))


NEARBY = {"first": without_one_letter, "last": without_one_letter, "born": without_one_digit}
#: Which other value must be near where one is equal: every pair with an equal value and at most one error in each other is met.
BLOCKS = {"born": "last", "last": "born", "first": "born"}


def _values(df: DataFrame, key: str, first: str, last: str, born: str) -> DataFrame:
    names = [F.lower(F.trim(F.coalesce(c, F.lit("")))).alias(to) for c, to in ((first, "first"), (last, "last"))]
    return df.select(F.col(key).alias("key"), *names, F.coalesce(F.date_format(born, "yyyyMMdd"), F.lit("")).alias("born"))


def _people(values: DataFrame) -> DataFrame:
    """One row per different values, with the smallest key and the number of records; so repeated people meet once."""
    return values.groupBy(*NEARBY).agg(F.min("key").alias("key"), F.count("*").alias("n"))


def _blocks(people: DataFrame, side: str) -> DataFrame:
    def keys_of(equal: str, near: str) -> Column:
        return F.transform(NEARBY[near](F.col(near)), lambda v: F.xxhash64(F.lit(equal), F.col(equal), v))

    keys = [keys_of(equal, near) for equal, near in BLOCKS.items()]
    return people.select(F.explode(F.array_distinct(F.concat(*keys))).alias("block"), F.struct("key", *NEARBY).alias(side))


def candidates(a: DataFrame, b: DataFrame) -> DataFrame:
    """The pairs of people that share a key.

    Each row has about 25 keys, which size estimates leave out: without the hint a long list would be broadcast.
    """
    return _blocks(a, "a").hint("merge").join(_blocks(b, "b"), "block").select("a", "b").distinct()


def _level(name: str) -> Column:
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    near = F.arrays_overlap(NEARBY[name](a), NEARBY[name](b))
    return F.when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT).alias(name)


def chance_agreement(a: DataFrame, b: DataFrame) -> np.ndarray:
    """For each value, the share of all pairs of records that are different, near and equal in it."""

    def values(people: DataFrame, side: str) -> DataFrame:
        each = F.explode(F.array(*(F.struct(F.lit(k).alias("field"), F.col(c).alias(side), near(F.col(c)).alias("near")) for k, (c, near) in enumerate(NEARBY.items()))))
        counted = people.select(each.alias("v"), "n").select("v.*", "n").groupBy("field", side, "near").agg(F.sum("n").alias(f"n_{side}"))
        return counted.withColumn("near", F.explode("near"))

    pairs = values(a, "a").hint("merge").join(values(b, "b"), ["field", "near"]).drop("near").distinct()
    pairs = pairs.groupBy("field", (F.col("a") == F.col("b")).alias("equal")).agg(F.sum(F.col("n_a").cast("double") * F.col("n_b")).alias("n"))
    every = float(a.agg(F.sum("n")).first()[0] or 1) * float(b.agg(F.sum("n")).first()[0] or 1)
    chance = np.full((len(NEARBY), 3), 1 / every)  # what never happened may still happen once
    for row in pairs.collect():  # two rows for each value
        chance[row.field, EQUAL if row.equal else NEAR] += row.n / every
    chance[:, DIFFERENT] = np.maximum(1 - chance[:, NEAR] - chance[:, EQUAL], 1 / every)
    return chance


def match_probabilities(levels: np.ndarray, counts: np.ndarray, chance: np.ndarray, pairs: float, people: float) -> np.ndarray:
    """The probability that candidates are the same person, for each row of ``levels`` (met ``counts`` times).

    ``chance`` says how unrelated records compare; ``pairs`` is the number of all pairs and ``people`` a first guess of the matches.
    """
    fields = np.arange(levels.shape[1])
    same = np.tile([0.02, 0.49, 0.49], (len(fields), 1))
    unrelated = chance[fields, levels].prod(axis=1)
    matches = people
    for _ in range(ROUNDS):
        likely = matches / pairs * same[fields, levels].prod(axis=1)
        probability = likely / (likely + (1 - matches / pairs) * unrelated)
        weight = probability * counts
        matches = min(weight.sum() + 1, pairs / 2)
        for f in fields:
            seen = np.bincount(levels[:, f], weight, 3) + 0.01
            same[f] = seen / seen.sum()
    return probability


def match_people(records: DataFrame, known: DataFrame, key: str, known_key: str, first: str, last: str, born: str, certainty: float = 0.9) -> DataFrame:
    """``key`` and ``known_key`` for each of ``records`` that is one of the ``known`` people with at least ``certainty``.

    Case and outer spaces do not matter, and missing values equal each other.
    Of known people with equal values the smallest key is named; a record that
    fits several different people equally well has no row.
    """
    values = _values(records, key, first, last, born)
    a, b = (materialize(_people(v)) for v in (values, _values(known, known_key, first, last, born)))
    met = materialize(candidates(a, b).select("a.first", "a.last", "a.born", F.col("b.key").alias("found"), F.struct(*map(_level, NEARBY)).alias("levels")))
    seen = met.groupBy("levels").count().collect()  # at most 27 rows
    if not seen:
        return records.select(key).join(known.select(known_key), F.lit(False))
    sizes = [float(people.agg(F.sum("n")).first()[0]) for people in (a, b)]
    levels = np.array([tuple(r.levels) for r in seen])
    found = match_probabilities(levels, np.array([r["count"] for r in seen]), chance_agreement(a, b), sizes[0] * sizes[1], min(sizes))

    likely = F.lit(0.0)
    for row, probability in zip(levels.tolist(), found.tolist()):
        same = [F.col(f"levels.{name}") == level for name, level in zip(NEARBY, row)]
        likely = F.when(same[0] & same[1] & same[2], F.lit(probability)).otherwise(likely)
    scored = met.withColumn("likely", likely).filter(F.col("likely") >= certainty)
    ranked = scored.groupBy(*NEARBY, "likely").agg(F.count("*").alias("n"), F.min("found").alias("found"))
    best = ranked.groupBy(*NEARBY).agg(F.max(F.struct("likely", "n", "found")).alias("best")).filter("best.n = 1")
    return values.join(best, list(NEARBY)).select(F.col("key").alias(key), F.col("best.found").alias(known_key))
