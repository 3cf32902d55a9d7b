"""Hard negatives: for an anchor and one of its positives, the closest rows of other labels that are clearly less alike.

Scores are exact whole numbers, although they are computed in float32: the
vectors are reduced modulo several small primes, each pair of residue matrices
is multiplied where no sum can exceed what float32 holds exactly, and the
Chinese remainder theorem gives the signed score back.  As many primes are
used as the longest vectors of two blocks need.

Vectors travel in blocks.  Each block of anchors visits each group of row
blocks by a join on the group's number, so neither side is ever collected or
broadcast, and a label that a third of the rows have changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.runtime import default_parallelism, materialize

ANCHORS, ROWS = 512, 4096

#: float32 holds every whole number up to this one.
EXACT = 1 << 24


def primes_for(dims: int, largest: int) -> list[int]:
    """Primes, largest first, for vectors of ``dims`` components and scores from ``-largest`` to ``largest``.

    Residues lie around zero, so that ``dims`` products of two stay within ``EXACT``.
    """
    candidate, product, found = 2 * int((EXACT / max(dims, 1)) ** 0.5) + 1, 1, []
    while product <= 2 * largest:
        if candidate < 3:
            raise ValueError(f"vectors of {dims} components are too long for float32 products")
        if all(candidate % k for k in range(2, int(candidate**0.5) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    return ((vectors + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two integer matrices, exact for products within 63 bits.

    The residues are combined one prime at a time into mixed-radix digits, so
    that no step leaves 64 bits.
    """
    length = [int(np.ceil(np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)))) + 1 for m in (a, b)]
    scores, radix = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes_for(a.shape[1], length[0] * length[1]):
        residue = (_residues(a, prime) @ _residues(b, prime).T).astype(np.int64)
        digit = (residue - scores) % prime * pow(radix, -1, prime) % prime
        digit -= prime * (digit > prime // 2)  # digits around zero give signed scores
        scores += digit * np.int64(radix)
        radix *= prime
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest allowed scores of each row; of equal scores the first columns."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > most:
        cut = np.partition(scores, -most, axis=1)[:, -most, None]
        above, level = scores > cut, scores == cut
        taken = above | (level & (np.cumsum(level, axis=1) <= most - above.sum(1, keepdims=True)))
        allowed = allowed & taken
    return np.nonzero(allowed)


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per ``vec_id`` that takes part: its label and its components as ``floor(scale * x)``.

    Rows with a null id, label, vector or component, a component that is not
    finite, or a vector too long for 64-bit scores (its squares add up to over 2 ** 61) take no part.  Rows that share an id count as
    one, the smallest.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**31 / scale))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    usable = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(finite).withColumn("vector", whole)
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) <= 2.0**61
    one = usable.filter(short).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one"))
    return one.select("vec_id", "one.label", "one.vector")


def blocks(rows: DataFrame, size: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` packed ``size`` at a time, by ascending id: ids, labels and vectors as bytes, and ``carried`` lists of numbers.

    Vectors of different lengths get zeros at their end.
    """

    def pack(batch: pa.Table) -> pa.RecordBatch:
        ids, labels = (batch[c].to_numpy() for c in ("vec_id", "label"))
        vectors = batch["vector"].to_pylist()
        matrix = np.zeros((len(ids), max(map(len, vectors), default=0)), np.int32)
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = vector
        extra = [np.array(batch[c].to_pylist(), np.int64).tobytes() for c in carried]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (ids.tobytes(), labels.tobytes(), matrix.tobytes(), *extra)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            while count >= size:
                table = pa.Table.from_batches(held)
                yield pack(table.slice(0, size))
                held, count = table.slice(size).to_batches(), count - size
        if count:
            yield pack(pa.Table.from_batches(held))

    names = ["ids", "labels", "vectors", *carried]
    ordered = rows.sortWithinPartitions("vec_id").select("vec_id", "label", "vector", *carried)
    return ordered.mapInArrow(run, ", ".join(f"{c} binary" for c in names))


def _visits(anchors: DataFrame, rows: DataFrame, choose: Callable, columns: list[str]) -> DataFrame:
    """What ``choose`` picks from each block of ``anchors`` and each block of ``rows``, as rows of whole numbers."""
    groups = max(1, min(default_parallelism(anchors.sparkSession), rows.count()))
    every = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), *(F.col(c).alias(f"a_{c}") for c in anchors.columns))
    number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + F.spark_partition_id()
    dealt = rows.withColumn("group", (number % groups).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i].as_buffer() for c in batch.schema.names}
                read = {c: np.frombuffer(b, np.int32 if c.endswith("vectors") else np.int64) for c, b in block.items()}
                sides = {c: read[c].reshape(len(read[c.replace("vectors", "ids")]), -1) for c in ("a_vectors", "vectors")}
                width = max(m.shape[1] for m in sides.values())
                a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(np.int64) for m in sides.values())
                chosen = choose(read, exact_products(a, b))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in chosen], columns)

    # A given number of partitions, as adaptive execution would put these few but costly rows into one.
    joined = every.repartition(groups, "group").hint("merge").join(dealt.repartition(groups, "group"), "group").drop("group")
    return joined.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _first(found: DataFrame, of: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives: the highest-scoring rows of other labels within a window of scores.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``.  Their
    positives are the ``positives`` other rows of the same label with the
    highest scores; a negative scores from ``low`` to ``high`` percent of the
    positive.  All rows are compared; of equal scores the smaller id comes first.
    See ``scaled`` for the rows that take no part.  A positive without negatives has no row.
    """
    rows = materialize(scaled(vectors, scale))
    packed = materialize(blocks(rows, ROWS))
    anchors = rows.filter(F.col("vec_id") % every == 0)
    anchors = anchors.repartition(anchors.count() // ANCHORS + 1)

    def alike(read: dict, scores: np.ndarray) -> tuple:
        same = (read["a_labels"][:, None] == read["labels"]) & (read["a_ids"][:, None] != read["ids"])
        a, b = highest(scores, same, positives)
        return read["a_ids"][a], read["ids"][b], scores[a, b]

    near = _visits(blocks(anchors, ANCHORS), packed, alike, ["anchor_id", "positive_id", "positive_score"])
    best = materialize(_first(near, ["anchor_id"], "positive_score", "positive_id", positives))
    # A list of as many positives as wanted; -1 in ``there`` marks places that stay empty.
    listed = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("p"))
    padded = F.concat(F.col("p.positive_score"), F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("p")))
    known = anchors.join(listed.select(F.col("anchor_id").alias("vec_id"), padded.alias("wanted")), "vec_id")

    def less_alike(read: dict, scores: np.ndarray) -> tuple:
        other = read["a_labels"][:, None] != read["labels"]
        found = []
        for place, wanted in enumerate(read["a_wanted"].reshape(-1, positives).T[:, :, None]):
            # Rounded quotients say the same as products and stay within 64 bits.
            least, most = _ceil_share(wanted, low), _floor_share(wanted, high)
            a, b = highest(scores, other & (scores >= least) & (scores <= most) & (wanted >= 0), negatives)
            found.append((read["a_ids"][a], np.full(len(a), place + 1), read["ids"][b], scores[a, b]))
        return tuple(map(np.concatenate, zip(*found)))

    far = _visits(blocks(known, ANCHORS, ("wanted",)), packed, less_alike, ["anchor_id", "place", "negative_id", "negative_score"])
    chosen = _first(far, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    named = best.select("anchor_id", F.col("rank").cast("long").alias("place"), "positive_id", "positive_score")
    return chosen.join(named, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _floor_share(score: np.ndarray, percent: int) -> np.ndarray:
    """``score * percent / 100``, rounded down, without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _ceil_share(score: np.ndarray, percent: int) -> np.ndarray:
    return -_floor_share(-score, percent)
