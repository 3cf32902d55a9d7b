"""Models learn a planted signal (held-out quality) and score the right rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.plans import models
from wardflow.sources.tables import Tables

APPT = "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz"
PAT = "patient_id long, dni string, first_name string, last_name string, birth_date date, gender string, email string"
DOC = "doctor_id long, first_name string, last_name string, license_number string, hire_date date, department_id long"
UPD = "appointment_id long, status string, changed_at timestamp_ntz, recorded_at timestamp_ntz"


def _source(spark, n=3000):
    rng = random.Random(3)
    base = dt.datetime(2023, 1, 1, 8)
    appts = []
    for i in range(1, n + 1):
        lead = rng.uniform(0, 60)
        when = base + dt.timedelta(hours=rng.randint(0, 8000))
        # Made-up rule for the test: long lead times are cancelled far more often.
        cancelled = rng.random() < (0.9 if lead > 30 else 0.1)
        status = "Cancelada" if cancelled else "Completada"
        if i % 10 == 0:
            status = "Programada"
        appts.append((i, when, status, 1 + i % 50, 1 + i % 5, when - dt.timedelta(days=lead)))
    pats = [(p, f"DNI-{p}", "A", "B", dt.date(1960 + p % 40, 1, 1), "MF"[p % 2], None) for p in range(1, 51)]
    docs = [(d, "C", "D", f"LIC-{d}", dt.date(2010, 1, 1), d) for d in range(1, 6)]
    return {
        "appointments": spark.createDataFrame(appts, APPT),
        "patients": spark.createDataFrame(pats, PAT),
        "doctors": spark.createDataFrame(docs, DOC),
        "appointment_updates": spark.createDataFrame([], UPD),
    }


def test_cancellation_model_learns_lead_time(spark):
    source = _source(spark)
    feats = models.appointment_features(Tables(spark, source))
    _, auc = models.train_cancellation_model(feats)
    assert auc > 0.8
    scored = models.cancellation_risk_model(spark, source)
    assert scored.count() == 300
    probs = [r.cancel_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_stay_model_learns_room_type(spark):
    rng = random.Random(5)
    rooms = [(1, "H-1", "General", Decimal("100.00")), (2, "H-2", "UCI", Decimal("400.00"))]
    adm = []
    for i in range(1, 1501):
        room = 1 + i % 2
        start = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randint(0, 8000))
        # Made-up rule for the test: intensive care stays are about ten times longer.
        hours = (240 if room == 2 else 24) * rng.uniform(0.8, 1.2)
        end = None if i % 20 in (0, 1) else start + dt.timedelta(hours=hours)
        adm.append((i, start, end, "obs", 1 + i % 50, room, 1 + i % 5))
    source = _source(spark, 100)
    source["rooms"] = spark.createDataFrame(rooms, "room_id long, room_number string, room_type string, daily_rate decimal(10,2)")
    source["admissions"] = spark.createDataFrame(
        adm,
        "admission_id long, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, patient_id long, room_id long, doctor_id long",
    )
    out = models.stay_length_model(spark, source)
    assert out.count() == 150
    assert out.first().holdout_rmse_log_hours < 0.4
    by_room = {r.room_id: r.h for r in out.groupBy("room_id").agg(F.avg("predicted_stay_hours").alias("h")).collect()}
    assert by_room[2] > 5 * by_room[1]


def test_models_run_on_sample_tables(spark, sf001):
    assert models.cancellation_risk_model(spark, sf001).count() > 0
    assert models.stay_length_model(spark, sf001).count() > 0


def test_later_rows_do_not_change_booking_features(spark):
    source = _source(spark, 200)
    features = models.appointment_features(Tables(spark, source)).drop("status")
    later = spark.createDataFrame([(1, "Cancelada", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))], UPD)
    more = source["appointments"].unionByName(source["appointments"].withColumn("appointment_id", F.col("appointment_id") + 1000))
    grown = source | {"appointment_updates": later, "appointments": more}
    again = models.appointment_features(Tables(spark, grown)).drop("status").filter("appointment_id <= 1000")
    assert features.count() == again.count() and features.exceptAll(again).isEmpty()


def test_forecast_is_close_and_ignores_later_rows(spark, sf001):
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("appointments", "doctors", "departments")}
    out = models.appointment_demand_forecast(spark, tables)
    expected = {(r.department_id, r.day): r.expected for r in out.collect()}
    assert len(expected) == 28 * tables["departments"].count() and min(expected.values()) >= 0

    seen = tables["appointments"].distinct().join(tables["doctors"], "doctor_id").groupBy("department_id", F.to_date("date_time").alias("day"))
    actual = {(r.department_id, r.day): r["count"] for r in seen.count().collect()}
    known = tables["appointments"].filter("recorded_at < '2023-11-01'")
    recent = known.filter("date_time >= '2023-08-03' AND date_time < '2023-11-01'").distinct().join(tables["doctors"], "doctor_id")
    mean = {r.department_id: r["count"] / 90 for r in recent.groupBy("department_id").count().collect()}
    error = sum(abs(v - actual.get(k, 0)) for k, v in expected.items())
    assert error <= 0.9 * sum(abs(mean.get(k[0], 0) - actual.get(k, 0)) for k in expected)

    again = models.appointment_demand_forecast(spark, tables | {"appointments": known})
    assert {(r.department_id, r.day): r.expected for r in again.collect()} == expected


def test_forecast_adds_bookings_to_what_usually_comes_later(spark):
    at = dt.datetime
    # Two past appointments a day: one recorded ten days ahead, one on the day itself.
    past = [(2 * d + k, 1, at(2023, 10, 1, 9) + dt.timedelta(days=d), at(2023, 10, 1, 8) + dt.timedelta(days=d - 10 * k)) for d in range(20) for k in (0, 1)]
    booked = [(100 + k, 1, at(2023, 10, 21, 9), at(2023, 10, 5)) for k in range(5)]
    unseen = [(200, 1, at(2023, 10, 22, 9), at(2023, 10, 21)), (201, 9, at(2023, 10, 22, 9), at(2023, 10, 5))]
    tables = {
        "appointments": spark.createDataFrame([(i, time, None, 1, doctor, seen) for i, doctor, time, seen in past + booked + booked[:1] + unseen], APPT),
        "doctors": spark.createDataFrame([(1, "a", "b", "c", None, 1), (9, "a", "b", "c", None, 77)], DOC),
        "departments": spark.createDataFrame([(1, "a", None, True), (2, "b", None, True)], "department_id long, name string, location string, is_active boolean"),
    }
    rows = models.appointment_demand_forecast(spark, tables, dt.date(2023, 10, 21), days=12, history=20).collect()
    found = {(r.department_id, r.day.day if r.day.month == 10 else 31 + r.day.day): r.expected for r in rows}
    assert len(found) == 24 and all(found[2, d] == 0 for d in range(21, 33))
    assert abs(found[1, 21] - 6) < 0.05 and abs(found[1, 22] - 1) < 0.05 and abs(found[1, 32] - 2) < 0.05
