"""Loading jobs: SQL statements, CSV round trips, failing loads, keys and defaults."""

import datetime as dt
import os

import pytest

from tests.compare import  rows_of_spark
from wardflow.plans import loading
from wardflow.sources.csv import read_csv, write_csv
from wardflow.sources.store import TableStore

JOBS = {
    "load_hospital_tables": loading.load_hospital_tables,
    "load_all_or_nothing": loading.load_all_or_nothing,
    "csv_export": loading.csv_export,
    "truncate_reload": loading.truncate_reload,
    "assign_serial_keys": loading.assign_patient_keys,
    "apply_defaults": loading.apply_defaults,
    "incremental_appointment_load": loading.incremental_appointment_load,
}


PATIENT_SCHEMA = (
    "patient_id long, dni string, first_name string, last_name string, birth_date date, gender string, email string"
)


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up patients with commas, quotes, line breaks, outer spaces and empty strings.
    rows = [
        (1, "DNI-1", " Ana ", "Pérez, Gómez", dt.date(2000, 2, 29), None, ""),
        (2, 'DNI-"2"', "Line\nbreak", "O'Neil", dt.date(1950, 1, 1), "F", None),
        (3, "dni-3 ", "ÉLODIE", "x" * 60, dt.date(2030, 12, 31), "X", "a@b@c"),
    ]
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    folder = os.path.join(scratch_dir, "csv-patients")
    write_csv(df, folder)
    back = read_csv(spark, folder, df.schema)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_csv_timestamps_round_trip(spark, scratch_dir):
    rows = [(1, dt.datetime(2023, 1, 1, 8, 0), dt.datetime(2023, 1, 1, 8, 0, 0, 123456), "d", 1, 1, 1),
            (2, None, dt.datetime(2023, 1, 1, 9, 30), None, 1, 1, 1)]
    schema = ("admission_id long, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, "
              "patient_id long, room_id long, doctor_id long")
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch_dir, "csv-adm")
    write_csv(df.coalesce(1), folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert "2023-01-01 08:00:00," in text and "2023-01-01 08:00:00.123456" in text and "NULL" in text
    assert rows_of_spark(read_csv(spark, folder, df.schema)) == rows_of_spark(df)


@pytest.mark.parametrize("line", ["1,DNI-1,A,B,2000-01-01,M\n", "x,DNI-1,A,B,2000-01-01,M,NULL\n", "1,DNI-1,A,B,notadate,M,NULL\n"])
def test_bulk_load_fails_whole_load_on_bad_line(spark, scratch_dir, line):
    folder = os.path.join(scratch_dir, f"bad-csv-{abs(hash(line))}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("2,DNI-2,C,D,2001-01-01,F,NULL\n" + line)
    target = os.path.join(scratch_dir, f"bad-target-{abs(hash(line))}")
    with pytest.raises(Exception):
        loading.csv_bulk_load(spark, folder, "patients", target=target)
    assert not TableStore(spark, target).has("patients")


def test_all_or_nothing_writes_when_clean(spark, scratch_dir):
    dep = spark.createDataFrame([(1, "Cardio", "Edificio A", True)], "department_id long, name string, location string, is_active boolean")
    doc = spark.createDataFrame([(1, "A", "B", "LIC-1", dt.date(2020, 1, 1), 1)],
                                "doctor_id long, first_name string, last_name string, license_number string, hire_date date, department_id long")
    pat = spark.createDataFrame([(1, "DNI-1", "C", "D", dt.date(1990, 1, 1), "M", None)], PATIENT_SCHEMA)
    room = spark.createDataFrame([], "room_id long, room_number string, room_type string, daily_rate decimal(10,2)")
    appt = spark.createDataFrame([(1, dt.datetime(2023, 1, 1), None, 1, 1, dt.datetime(2023, 1, 1))],
                                 "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz")
    adm = spark.createDataFrame([], "admission_id long, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, patient_id long, room_id long, doctor_id long")
    source = {"departments": dep, "doctors": doc, "patients": pat, "rooms": room, "appointments": appt, "admissions": adm}
    target = os.path.join(scratch_dir, "aon-clean")
    out = loading.load_all_or_nothing(spark, source, target=target)
    assert {r.status for r in out.collect()} == {"written"}
    assert TableStore(spark, target).read("appointments").count() == 1


def test_all_or_nothing_raises_and_writes_nothing(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "aon-dirty")
    with pytest.raises(loading.LoadRejected):
        loading.load_all_or_nothing(spark, sf001, target=target, strict=True)
    assert TableStore(spark, target).current_version() == 0


def test_defaults_keep_explicit_null(spark):
    from wardflow.operators.keys import with_defaults
    from wardflow.schema import APPOINTMENTS

    batch = spark.createDataFrame([(1, None)], "request_id long, status string")
    assert with_defaults(batch, APPOINTMENTS).select("status").first()[0] is None
    omitted = spark.createDataFrame([(1,)], "request_id long")
    assert with_defaults(omitted, APPOINTMENTS).select("status").first()[0] == "Programada"


def test_serial_keys_ignore_partitioning(spark, sf001):
    from pyspark.sql import functions as F

    from wardflow.operators.keys import assign_serial_keys

    reqs = spark.read.parquet(f"{sf001}/intake_requests.parquet")
    a = assign_serial_keys(reqs.repartition(1), [F.col("received_at"), F.col("request_id")], "k", 100)
    b = assign_serial_keys(reqs.repartition(7), [F.col("received_at"), F.col("request_id")], "k", 100, partitions=3)
    assert rows_of_spark(a.select("request_id", "k")) == rows_of_spark(b.select("request_id", "k"))
    ks = sorted(r.k for r in a.collect())
    assert ks == list(range(100, 100 + len(ks)))


def test_incremental_rerun_changes_nothing(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "incr")
    rows = spark.read.parquet(f"{sf001}/appointments.parquet")
    store = TableStore(spark, target)
    mid = dt.datetime(2023, 7, 1)
    first = rows_of_spark(loading.incremental_load(spark, rows, store, mid))
    again = rows_of_spark(loading.incremental_load(spark, rows, store, mid))
    assert first == again
    final = loading.incremental_load(spark, rows, store, dt.datetime(2100, 1, 1))
    assert final.count() == rows.select("appointment_id").distinct().count()


def test_incremental_with_compaction_matches_one_run(spark, sf001, scratch_dir):
    rows = spark.read.parquet(f"{sf001}/appointments.parquet")
    one = TableStore(spark, os.path.join(scratch_dir, "incr-one"))
    whole = rows_of_spark(loading.incremental_load(spark, rows, one, dt.datetime(2100, 1, 1)))
    many = TableStore(spark, os.path.join(scratch_dir, "incr-many"))
    bounds = loading.period_bounds(rows, 2)
    out = None
    for i, b in enumerate(bounds):
        out = loading.incremental_load(spark, rows, many, b, compact_every=3)
        if i % 2 == 0:
            out = loading.incremental_load(spark, rows, many, b, compact_every=3)
    assert rows_of_spark(out) == whole
    assert many.has(loading.BASE)


def test_csv_with_chosen_columns(spark, sf001, scratch_dir):
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("appointments", "patients", "doctors")}
    top = tables["appointments"].agg({"appointment_id": "max"}).first()[0]

    def load(name, lines, columns):
        folder = f"{scratch_dir}/chosen-{name}"
        os.makedirs(folder)
        with open(f"{folder}/part.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        return loading.load_csv_columns(spark, tables, folder, "appointments", columns, f"{scratch_dir}/chosen-store")

    line = "2024-01-05 10:00:00.250000,1,2"  # made up for the test
    new = load("good", [line, line, "2024-01-06 11:00:00,3,1"], ["date_time", "patient_id", "doctor_id"])
    assert sorted(r.appointment_id for r in new.collect()) == [top + 1, top + 2, top + 3]
    assert {(r.status, r.recorded_at) for r in new.collect()} == {("Programada", None)}
    assert sorted(r.date_time for r in new.collect())[:2] == [dt.datetime(2024, 1, 5, 10, 0, 0, 250000)] * 2

    named = load("null", ["NULL,2024-01-06 11:00:00,3,1"], ["status", "date_time", "patient_id", "doctor_id"])
    assert [(r.appointment_id, r.status) for r in named.collect()] == [(top + 4, None)]
    stored = TableStore(spark, f"{scratch_dir}/chosen-store").read("appointments").count()
    for name, bad in {"short": "2024-01-06 11:00:00,3", "text": "2024-01-06 11:00:00,x,1", "orphan": "2024-01-06 11:00:00,-5,1", "missing": "NULL,3,1"}.items():
        with pytest.raises(Exception):
            load(name, [line, bad], ["date_time", "patient_id", "doctor_id"])
    assert TableStore(spark, f"{scratch_dir}/chosen-store").read("appointments").count() == stored == 4
