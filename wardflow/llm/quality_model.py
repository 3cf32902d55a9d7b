"""A learned quality score for documents: word vectors by random indexing, pooled per document, and a small network.

Every word has a fixed random index vector with a few entries of plus or minus
one.  The vector of a word is the sum of the index vectors of its neighbours
in the whole corpus, so words used alike lie close together, also rare ones.
Words are hashed into a table of fixed size.  That bounds what is sent to all
tasks, however many different words a corpus holds; words that share a place
share a vector.

A document is the mean of its words' vectors, the length of that mean, and how alike
neighbouring words are.  A network with one hidden layer learns from labelled
documents which of them are good, and a temperature fitted to labelled documents kept out of training turns
its output into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.common import add_columns, read_table, slices, sum_tables

#: Letters and digits, or signs: "fine!!" is two words.
WORD = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")

PLACES, DIMS, ENTRIES, REACH = 1 << 15, 32, 2, 2

#: The table of word sums travels in so many pieces.
PIECES = 32

#: A text is read in parts of about so many characters, cut at white space.
PART = 1 << 20


class Places(dict):
    """From a word to its place in the table."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = place = zlib.crc32(word.encode("utf-8", "replace")) % PLACES
        return place


@lru_cache(maxsize=1)
def _places() -> Places:
    """One cache per worker process."""
    return Places()


def word_places(text: str | None) -> Iterator[np.ndarray]:
    """The places of the words of ``text``, part by part."""
    at, text, places = 0, text or "", _places()
    while at < len(text):
        cut = re.compile(r"\s").search(text, at + PART) if len(text) - at > PART else None
        end = cut.start() if cut else len(text)
        yield np.array([places[w] for w in WORD.findall(text, at, end)], np.int64)
        at = end


@lru_cache(maxsize=1)
def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each place, which entries of its index vector are not zero, and their signs; all zero for the place after the last."""
    rng = np.random.default_rng(20)
    at, sign = rng.integers(0, DIMS, (PLACES + 1, ENTRIES)), rng.choice([-1, 1], (PLACES + 1, ENTRIES))
    sign[PLACES] = 0
    return at, sign


def neighbour_sums(places: np.ndarray) -> np.ndarray:
    """For each place, the sum of the index vectors of its neighbours, and how often it occurs."""
    at, sign = index_vectors()
    sums = np.zeros((PLACES + 1) * DIMS)
    for apart in range(1, REACH + 1):
        for word, near in ((places[apart:], places[:-apart]), (places[:-apart], places[apart:])):
            for k in range(ENTRIES):
                sums += np.bincount(word * DIMS + at[near, k], sign[near, k], len(sums))
    counts = np.bincount(places, minlength=PLACES + 1)
    return np.column_stack([sums.reshape(-1, DIMS), counts])[:PLACES].astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One vector of length one for each place, from all words of all texts of ``docs``, with the common direction of all words taken out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, count = np.zeros((PLACES, DIMS + 1), np.int64), [], 0
        gap = np.full(REACH, PLACES)  # keeps the words of two texts apart
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                for part in word_places(text):
                    held.append(part)
                    count += len(part)
                    if count > 1 << 20:
                        words = np.concatenate(held)
                        held, count = [words[-REACH:]], 0
                        total += neighbour_sums(words) - neighbour_sums(held[0])
                held.append(gap)
        if held:
            total += neighbour_sums(np.concatenate(held))
        if total[:, DIMS].any():
            parts = [p.tobytes() for p in np.split(total, PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PIECES, dtype=np.int32)), pa.array(parts)], ["piece", "sums"])

    sums = np.zeros((PLACES, DIMS + 1))
    for row in sum_tables(docs.select(text_col).mapInArrow(run, "piece int, sums binary")).collect():  # at most PIECES rows
        sums[row.piece * (PLACES // PIECES) :][: PLACES // PIECES] = np.frombuffer(row.sums, np.int64).reshape(-1, DIMS + 1)
    vectors, counts = _to_length_one(sums[:, :DIMS]), sums[:, DIMS:]
    return _to_length_one(vectors - (vectors * counts).sum(0) / max(counts.sum(), 1)).astype(np.float32)


def _to_length_one(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The features of a text; all zero without words."""
    total, alike, count, last = np.zeros(DIMS), 0.0, 1, np.zeros((0, DIMS), np.float32)
    for places in word_places(text):
        of_words = vectors[places]
        joined = np.concatenate([last, of_words])
        total += of_words.sum(0, dtype=np.float64)
        alike += float(np.einsum("ij,ij->", joined[1:], joined[:-1]))
        count, last = count + len(places), joined[-1:]
    return np.r_[total / count, np.linalg.norm(total / count), alike / count]


class QualityNetwork:
    """Features to the probability of being good; ``fit`` learns it, and without labels of both kinds it is the share of good ones."""

    def __init__(self, hidden: int = 32, seed: int = 3):
        self.rng = np.random.default_rng(seed)
        size = DIMS + 2
        self.mean, self.spread = np.zeros(size), np.ones(size)
        self.weights = [self.rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        self.temperature = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        into, offset, out, shift = self.weights
        return np.tanh((features - self.mean) / self.spread @ into + offset) @ out + shift

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))

    def fit(self, features: np.ndarray, good: np.ndarray, epochs: int = 60, rate: float = 0.003) -> QualityNetwork:
        """Learn from four fifths of the rows, and choose the temperature by the others."""
        if len(set(good)) < 2:
            share = (good.sum() + 1) / (len(good) + 2)
            self.weights[3][:] = np.log(share / (1 - share))
            return self
        order = self.rng.permutation(len(good))
        kept_out, used = order[: len(order) // 5], order[len(order) // 5 :]
        self.mean, self.spread = features[used].mean(0), features[used].std(0) + 1e-9
        scaled = (features - self.mean) / self.spread
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        steps = 0
        for _ in range(epochs):
            self.rng.shuffle(used)
            for start in range(0, len(used), 64):
                some, steps = used[start : start + 64], steps + 1
                into, offset, out, shift = self.weights
                inner = np.tanh(scaled[some] @ into + offset)
                error = (1 / (1 + np.exp(-np.clip(inner @ out + shift, -500, 500))) - good[some]) / len(some)
                back = np.outer(error, out) * (1 - inner**2)
                slopes = [scaled[some].T @ back + 1e-4 * into, back.sum(0), inner.T @ error + 1e-4 * out, error.sum(keepdims=True)]
                for weight, slope, mean, square in zip(self.weights, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= rate * mean / (1 - 0.9**steps) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
        if len(kept_out):
            logits, truth = self.logits(features[kept_out]), good[kept_out]
            self.temperature = min(np.geomspace(0.25, 16, 61), key=lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean())
        return self


def _features(docs: DataFrame, vectors: np.ndarray, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [pooled(t, vectors).tolist() for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", text_col).mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("features", T.ArrayType(T.DoubleType()))]))


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, text_col: str = "text", most: int = 20_000) -> QualityNetwork:
    """A network for the documents that ``labels`` (``doc_id, quality``, 1 for good) marks.

    At most ``most`` labelled documents are used, chosen by the hash of their ids.  Null labels count as
    none; a document labelled both ways is no good one.
    """
    marked = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    made = _features(docs.join(chosen, "doc_id", "left_semi"), vectors, text_col).groupBy("doc_id").agg(F.min("features").alias("features"))
    rows = made.join(chosen, "doc_id").orderBy("doc_id").collect()
    features = np.array([r.features for r in rows]).reshape(len(rows), DIMS + 2)
    return QualityNetwork().fit(features, np.array([r.quality for r in rows], float))


def score(docs: DataFrame, vectors: np.ndarray, network: QualityNetwork, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the probability of being good, and ``predicted``, 1 from ``least`` on, instead of the text.

    Every whole text is scored; null and empty ones as texts without words.
    """

    def compute(columns: list[list]) -> list[np.ndarray]:
        features = [pooled(t and t.decode("utf-8", "replace"), vectors) for t in columns[0]]
        return [network.probabilities(np.array(features).reshape(len(features), DIMS + 2))]

    scored = add_columns(docs, [text_col], T.StructType([T.StructField("score", T.DoubleType())]), compute, [text_col])
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores for all of ``documents``, learned from ``labels`` without a fifth that is held out for measuring."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    vectors = word_vectors(docs)
    network = train(docs, read_table(spark, source, "labels").filter(~held_out), vectors)
    return score(docs, vectors, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")
