"""Near duplicates: documents that share most of their five-word shingles.

Two documents are near duplicates when the weighted Jaccard similarity of
their shingles is 0.8 or more.  A shingle weighs its count in the document, and
less the more documents hold it: half as much if all do.  The logarithm that is usual for
this would weigh what thousands of near copies share so low that a few
edited words tear them apart.  Links are transitive: a class is a connected component.

1. Equal texts are one text from here on.
2. Each text is sampled by improved consistent weighted sampling (Ioffe, ICDM
   2010).  Shingles are dealt into bins by hash and one is drawn in each bin,
   so a shingle costs one draw whatever the number of samples; an empty bin
   takes the sample of another one, in an order fixed for all texts.
3. Texts that agree on all samples of a band meet in a bucket.  There each is
   compared with the first one, which links the many variants of one original
   in as many comparisons; only texts of a bucket that are then still in
   different classes are compared with each other.
4. Every pair that meets is compared on its whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, rows_once, sized, slices, sum_tables, without_ids
from wardflow.operators.components import connected_components
from wardflow.operators.runtime import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # texts with similarity 0.8 miss each other in all bands once in 10,000 times
BINS = BANDS * ROWS
#: Buckets of more than ``FEW`` texts are compared in blocks of about ``BLOCK``.
FEW, BLOCK = 16, 256
#: Frequencies are counted in this many slots, which travel in so many pieces.
SLOTS, PIECES = 1 << 19, 32

_draw = np.random.default_rng(20)
_BYTES = _draw.integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
_PLACES = _draw.integers(0, 2**63, 4096, dtype=np.uint64) * 2 + 1
_SALTS = _draw.integers(0, 2**63, 16, dtype=np.uint64) * 2 + 1
_TURNS = _draw.permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different five-word shingles of ``text`` as 64-bit hashes, and their counts.

    A text of one to four words is one shingle; one without words has none.
    """
    characters = np.frombuffer(text, np.uint8)
    inside = (characters != 32) & ((characters < 9) | (characters > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    words = _mix(np.add.reduceat(_BYTES[characters[inside]] * _PLACES[place % len(_PLACES)], starts))
    width = min(WORDS, len(words))
    windows = sum(words[j : len(words) - width + j + 1] * _SALTS[j] for j in range(width))
    return np.unique(_mix(windows), return_counts=True)


def shingle_shares(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The share of all documents that hold a shingle of each slot.

    Every shingle of every document counts.  The table has ``SLOTS`` places whatever the number of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS + PIECES, np.int64)  # each piece starts with the number of documents
        table = counts.reshape(PIECES, -1)
        for batch in slices(batches):
            for text in batch.column(0).cast(pa.binary()):
                slots = np.unique(shingles(text.as_py() or b"")[0] % np.uint64(SLOTS)).astype(np.int64)
                counts[slots + slots // (SLOTS // PIECES) + 1] += 1
            table[:, 0] += batch.num_rows
        held = np.flatnonzero(table[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array([table[k].tobytes() for k in held], pa.binary())], ["piece", "sums"])

    shares = np.zeros((PIECES, SLOTS // PIECES), np.float32)
    for row in sum_tables(docs.select(text_col).mapInArrow(run, "piece int, sums binary")).collect():  # at most PIECES rows
        total, *_ = sums = np.frombuffer(row.sums, np.int64)
        shares[row.piece] = sums[1:] / total
    return shares.ravel()


class Weights:
    """Weighted shingles of texts; the weight of a shingle is its count times 1 / (1 + its share of documents)."""

    def __init__(self, shares: np.ndarray):
        self.inverse = 1 / (1 + shares)

    def bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingles(text)
        return hashes, counts * self._of(hashes)

    def _of(self, hashes: np.ndarray) -> np.ndarray:
        return self.inverse[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(float)

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """As ``bag``, with one hash for each time that a shingle occurs, so that shared weight is a plain sum."""
        hashes, counts = shingles(text)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(hashes, counts) + nth.astype(np.uint64) * _SALTS[13], np.repeat(self._of(hashes), counts)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-9))


def band_keys(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; texts with equal keys agree on all samples of a band."""
    if not len(hashes):
        return np.empty(0, np.int64)
    u = [(_mix(hashes * _SALTS[5 + k]) >> np.uint64(11)) * 2.0**-53 + 2.0**-54 for k in range(5)]
    r, c, beta = -np.log(u[0] * u[1]), -np.log(u[2] * u[3]), u[4]
    t = np.floor(np.log(weights) / r + beta)
    order = np.argsort(np.log(c) - r * (t - beta) - r, kind="stable")
    bins, first = np.unique((_mix(hashes * _SALTS[10]) % np.uint64(BINS))[order], return_index=True)
    drawn, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    chosen = order[first]
    bins = bins.astype(np.int64)
    drawn[bins] = _mix(hashes[chosen] + t[chosen].astype(np.int64).astype(np.uint64) * _SALTS[11])
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    drawn[empty] = drawn[_TURNS[empty, filled[_TURNS[empty]].argmax(1)]]
    keys = (drawn.reshape(BANDS, ROWS) * _SALTS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _SALTS[12]
    return _mix(keys).view(np.int64)


def signatures(docs: DataFrame, weights: Weights, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``content`` (a 128-bit hash of the words) and ``bands`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known: dict[bytes, np.ndarray] = {}
            content = []
            for text in batch.column(1).cast(pa.binary()):
                text = text.as_py() or b""
                content.append(hashlib.md5(b" ".join(text.split())).digest())
                if content[-1] not in known:
                    known[content[-1]] = band_keys(*weights.bag(text))
            bands = pa.array([known[c] for c in content], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(content, pa.binary()), bands], ["id", "content", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, content binary, bands array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, weights: Weights, least: float) -> DataFrame:
    """The rows ``src, dst`` of ``pairs`` whose texts are similar enough."""
    wanted = sized(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    texts = texts.join(wanted, "id", "left_semi")
    both = pairs.join(texts.select(F.col("id").alias("dst"), F.col("text").alias("b")), "dst")
    both = both.join(texts.select(F.col("id").alias("src"), F.col("text").alias("a")), "src").select("src", "dst", "a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bag = lru_cache(maxsize=32)(weights.bag)  # rows with one ``src`` come together
        for batch in slices(batches):
            a, b = (batch.column(k).cast(pa.binary()) for k in (2, 3))
            keep = [similarity(bag(a[k].as_py()), weights.bag(b[k].as_py())) >= least for k in range(len(a))]
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.mapInArrow(run, both.select("src", "dst").schema).distinct())


def _similar_in_blocks(rest: DataFrame, texts: DataFrame, weights: Weights, least: float) -> DataFrame:
    """Links between texts of different classes that share a large bucket, as ``src, dst``.

    ``rest`` has ``band, id, class, n``.  Of two texts in different classes one
    at least is outside the bucket's largest class.  So a bucket is cut into blocks of about
    ``BLOCK`` texts, and its texts outside that class into others, and each
    pair of blocks is compared as matrices: one stray text visits every block
    of a large bucket, and the others stay where they are.  No row is made for
    a pair that is not similar, and no task holds a whole bucket.
    """
    sizes = rest.groupBy("band", "class").count().groupBy("band").agg(F.max(F.struct("count", "class")).alias("top"))
    ranked = rest.join(sizes, "band")
    blocks, strays = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("top.count")) / BLOCK)
    every = F.explode(F.sequence(F.lit(0), strays - 1)).alias("x"), F.pmod(F.xxhash64("id"), blocks).alias("y")
    stray = F.pmod(F.xxhash64("id", F.lit(1)), strays).alias("x"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("y")
    columns = ("band", "id", "class")
    dealt = ranked.select(*columns, *every).unionByName(ranked.filter("class <> top.class").select(*columns, *stray)).distinct()
    held = texts.join(sized(rest.select("id").distinct()), "id", "left_semi")

    def run(table: pa.Table) -> pa.Table:
        ids, classes = (table.column(c).to_numpy() for c in ("id", "class"))
        bags = [weights.features(t.as_py() or b"") for t in table.column("text").cast(pa.binary())]
        owner = np.repeat(np.arange(len(bags)), [len(f) for f, _ in bags])
        totals = np.array([w.sum() for _, w in bags])
        _, first, feature, times = np.unique(np.concatenate([f for f, _ in bags]), return_index=True, return_inverse=True, return_counts=True)
        weight = np.concatenate([w for _, w in bags])[first]
        common = np.flatnonzero(times > 1)  # only these can be shared
        number = np.full(len(times), -1)
        number[common] = np.arange(len(common))
        order = np.argsort(number[feature], kind="stable")
        column = number[feature][order]
        shared = np.zeros((len(bags), len(bags)))
        for low in range(0, len(common), 4096):
            part = slice(*np.searchsorted(column, (low, low + 4096)))
            holds = np.zeros((len(bags), min(4096, len(common) - low)), np.float32)
            holds[owner[order[part]], column[part] - low] = 1
            shared += (holds * weight[common[low : low + 4096]].astype(np.float32)) @ holds.T
        similar = shared >= least * np.maximum(totals[:, None] + totals - shared, 1e-9)
        a, b = np.nonzero(similar & (ids[:, None] < ids) & (classes[:, None] != classes))
        return pa.table({"src": ids[a], "dst": ids[b]})

    kind = texts.schema["id"].dataType.simpleString()
    return dealt.join(held, "id").groupBy("band", "x", "y").applyInArrow(run, f"src {kind}, dst {kind}").distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``class_id``, the smallest id of its class, and ``kept``, true for that one.

    A document without near duplicates is a class of its own.  Texts that are
    equal apart from white space are in one class; so are all texts without
    words, null ones included.  Ids must not be null; rows that repeat an id
    and its text repeat its verdict.  No rows give no rows.
    """
    weights = Weights(shingle_shares(docs, text_col))
    signed = materialize(signatures(docs, weights, id_col, text_col))
    texts = materialize(signed.groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    words = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not signed.groupBy("id").count().filter("count > 1").isEmpty():
        words = words.dropDuplicates(["id"])

    banded = texts.select("id", F.explode("bands").alias("band"))
    buckets = materialize(banded.groupBy("band").agg(F.min("id").alias("src"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    met = materialize(banded.join(buckets, "band").select("band", "src", F.col("id").alias("dst")))
    pairs = met.filter("src <> dst").select("src", "dst").distinct()
    links = _similar(pairs, words, weights, least)
    classes = connected_components(links)

    # Texts of a bucket that are not in one class yet: compare those that have not been compared.
    labelled = met.join(classes.withColumnRenamed("node", "dst"), "dst", "left").select(
        "band", F.col("dst").alias("id"), F.coalesce("component", "dst").alias("class")
    )
    mixed = labelled.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
    rest = materialize(labelled.join(materialize(mixed.filter("low < high").select("band", "n")), "band"))
    a, b = (rest.filter(F.col("n") <= FEW).select("band", F.col("id").alias(i), F.col("class").alias(f"{i}_class")) for i in ("src", "dst"))
    late = a.join(b, "band").filter("src < dst AND src_class <> dst_class").select("src", "dst").distinct()
    more = _similar(late.join(pairs, ["src", "dst"], "left_anti"), words, weights, least)
    more = materialize(more.unionByName(_similar_in_blocks(rest.filter(F.col("n") > FEW), words, weights, least)))
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))

    named = texts.select("content", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = materialize(named.select("content", F.coalesce("component", "id").alias("class_id")))
    return signed.join(named, "content").select(F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id, and one row of it if it has several."""
    return rows_once(without_ids(docs, near_duplicate_classes(docs, id_col, text_col).filter("not kept"), id_col), id_col, text_col)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(read_table(spark, source, "documents"))
