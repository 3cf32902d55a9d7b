"""Documents held out from training get the right verdict; odd texts and labels have defined results."""

import os
import zlib

import numpy as np

from tests.conftest import data_root
from wardflow.llm import quality_model
from wardflow.llm.quality_model import DIMS, PLACES, REACH, document_scores, index_vectors, neighbour_sums, score, train, word_places, word_vectors


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = document_scores(spark, folder).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in found)
    tested = [(r.score, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]
    assert np.mean([(s >= 0.3) == good for s, good in tested]) > 0.98
    assert np.mean([s < 0.3 for s, good in tested if not good]) > 0.9
    assert abs(np.mean([s - good for s, good in tested])) < 0.02  # calibrated


def test_neighbour_sums_equal_a_plain_sum():
    places = np.random.default_rng(1).integers(0, 5, 40)
    at, sign = index_vectors()
    wanted = np.zeros((PLACES, DIMS + 1), np.int64)
    for i, word in enumerate(places):
        wanted[word, DIMS] += 1
        for j in range(max(0, i - REACH), min(len(places), i + REACH + 1)):
            if j != i:
                np.add.at(wanted[word], at[places[j]], sign[places[j]])
    assert (neighbour_sums(places) == wanted).all()


def test_long_texts_and_partitions_change_nothing(spark, monkeypatch):
    texts = [(i, f"word{i % 7} and, word{i % 3} " * (i % 5)) for i in range(300)] + [(300, "a long text! " * 5000), (301, None), (302, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert (word_vectors(docs.repartition(1)) == word_vectors(docs.repartition(7))).all()
    whole = np.concatenate(list(word_places(texts[300][1])))
    monkeypatch.setattr(quality_model, "PART", 100)
    assert (np.concatenate(list(word_places(texts[300][1]))) == whole).all()


def test_missing_labels_texts_and_rows(spark):
    docs = spark.createDataFrame([(1, "good words", 5), (2, None, 6), (None, "", 7), (1, "good words", 5)], "doc_id long, text string, score long")
    vectors = word_vectors(docs)
    for labels, least, most in (([], 0.5, 0.5), ([(1, 1), (2, 1), (3, None)], 0.7, 0.8), ([(1, 1), (1, 0)], 0.3, 0.4)):
        network = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"), vectors)
        rows = score(docs, vectors, network).collect()
        assert len(rows) == 4 and all(least <= r.score <= most for r in rows)
    assert score(docs.limit(0), word_vectors(docs.limit(0)), network).count() == 0
