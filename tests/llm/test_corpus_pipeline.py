"""The pipeline's stages keep clean documents and pack what is left."""

from corpus_pipeline import STAGES, run


def test_pipeline(spark, tmp_path):
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(words[100 * k : 100 * k + 90]) for k in range(30)]
    # Made up for the test: two copies, a near copy, a password, and texts that are too short.
    texts += [texts[3], texts[4] + " ", texts[5].replace("w550", "x"), " ".join(words[4000:4060]) + " password=0123456789abcdef01", "short", None]
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(30), 33}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = STAGES[3][1](spark, docs, str(tmp_path)).filter("doc_id = 33").first()
    assert "0123456789" not in clean.text and clean.n_chars == len(clean.text)
    for _, stage in STAGES[:4]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
