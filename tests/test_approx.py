"""Approximate summaries stay inside their stated error bounds against exact answers."""

import math

import pytest

from tests.compare import duckdb_over
from wardflow.plans import reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_patients_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(
        ((d, m.isoformat()), n)
        for d, m, n in duckdb_over(path)
        .execute(
            "SELECT doctor_id, CAST(date_trunc('month', date_time) AS DATE), count(DISTINCT patient_id) "
            "FROM appointments GROUP BY 1, 2"
        )
        .fetchall()
    )
    got = {(r.doctor_id, r.month.isoformat()): r.patients for r in reports.approx_distinct_patients_per_doctor(spark, path).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items() if n > 0]
    assert all(got[k] == n for k, n in exact.items() if n <= 1)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stay_quantiles_are_near_exact_ranks(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb_over(path)
    stays = {}
    for t, h in con.execute(
        "SELECT r.room_type, (epoch_us(x.discharge_date) - epoch_us(x.admission_date)) / 3600000000.0 "
        "FROM (SELECT DISTINCT * FROM admissions) x JOIN rooms r ON x.room_id = r.room_id "
        "WHERE x.admission_date IS NOT NULL AND x.discharge_date IS NOT NULL AND x.discharge_date >= x.admission_date"
    ).fetchall():
        stays.setdefault(t, []).append(h)
    got = {r.room_type: r for r in reports.approx_stay_hours_quantiles(spark, path).collect()}
    assert set(got) == set(stays)
    for t, values in stays.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[t], col)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, f"{v} is not a stay of type {t}"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_words_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    import re

    rows = duckdb_over(path).execute("SELECT DISTINCT * FROM admissions").fetchall()
    texts = [r[3] for r in rows if r[3] is not None]
    counts = {}
    for text in texts:
        for w in set(re.findall(r"[^\W\d_]+", text.lower())):
            counts[w] = counts.get(w, 0) + 1
    total = len(texts)
    got = {r.word: r.admissions for r in reports.approx_top_diagnosis_words(spark, path).collect()}
    assert len(got) == 20
    for w, est in got.items():
        assert abs(est - counts.get(w, 0)) <= 0.01 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    for w, n in counts.items():
        if n > twentieth + 0.02 * total:
            assert w in got


def test_distinct_patients_large_groups(spark):
    from pyspark.sql import functions as F

    # Made-up appointments: doctor d sees 5,000 * d distinct patients in January, each twice.
    ids = spark.range(0, 80000).select(
        (F.col("id") % 4 + 1).alias("doctor_id"), (F.floor(F.col("id") / 4) + 1).alias("patient_id")
    ).filter(F.col("patient_id") <= F.col("doctor_id") * 5000)
    rows = ids.unionByName(ids).select(
        F.monotonically_increasing_id().alias("appointment_id"),
        F.lit("2023-01-15 10:00:00").cast("timestamp_ntz").alias("date_time"),
        F.lit("Completada").alias("status"),
        "patient_id",
        "doctor_id",
        F.lit("2023-01-01 10:00:00").cast("timestamp_ntz").alias("recorded_at"),
    )
    got = {r.doctor_id: r.patients for r in reports.approx_distinct_patients_per_doctor(spark, {"appointments": rows}).collect()}
    for d, est in got.items():
        assert abs(est - 5000 * d) <= 0.05 * 5000 * d
