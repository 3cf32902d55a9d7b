"""Feeds that arrive in pieces, late or twice, and writes that stop half way, lose and repeat nothing."""

import contextlib
import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from wardflow.plans import generate
from wardflow.plans.loading import incremental_load
from wardflow.schema import APPOINTMENT_UPDATES_SCHEMA, APPOINTMENTS
from wardflow.sources.store import TableStore, Transaction
from wardflow.streaming import jobs


def appointments(spark, sf001):
    return spark.read.parquet(f"{sf001}/appointments.parquet")


def test_one_file_per_micro_batch(spark, sf001, tmp_path):
    rows = appointments(spark, sf001)
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    rows.repartition(4).write.parquet(feed)
    jobs.stream_monthly_appointment_counts(spark, feed, out, f"{tmp_path}/a", max_files_per_trigger=1)
    distinct = rows.select("appointment_id").distinct().count()
    counts = jobs.monthly_counts_table(spark, out)
    assert counts.agg(F.sum("appointments")).first()[0] == distinct

    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("patients", "doctors")]
    jobs.stream_quarantine_appointments(spark, feed, *tables, out, f"{tmp_path}/b", max_files_per_trigger=1)
    assert jobs.quarantine_decisions(spark, out).count() == distinct


def test_stops_at_any_commit_lose_and_repeat_nothing(spark, sf001, tmp_path, monkeypatch):
    rows = appointments(spark, sf001)
    changes = spark.read.parquet(f"{sf001}/appointment_updates.parquet")
    lookups = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("patients", "doctors")]
    changes.repartition(3).write.parquet(f"{tmp_path}/changes")
    rows.repartition(3).write.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    commit = Transaction.commit

    def run_all(stop_at: int, after: bool) -> list:
        """Run each stream with one stop before or after its commit number ``stop_at``, and then to its end."""
        out, checkpoints = f"{tmp_path}/out-{stop_at}-{after}", f"{tmp_path}/at-{stop_at}-{after}"
        streams = [
            lambda: jobs.stream_status_updates(spark, f"{tmp_path}/changes", rows, out, checkpoints, max_files_per_trigger=1),
            lambda: jobs.stream_cancellation_audit(spark, f"{tmp_path}/changes", rows, out, checkpoints, max_files_per_trigger=1),
            lambda: jobs.stream_quarantine_appointments(spark, f"{tmp_path}/rows", *lookups, out, checkpoints, max_files_per_trigger=1),
        ]
        for stream in streams:
            calls = iter(range(100))

            def stopping(tx):
                if next(calls) == stop_at:
                    if after:
                        commit(tx)
                    raise RuntimeError("stopped for the test")
                return commit(tx)

            with monkeypatch.context() as patch:
                patch.setattr(Transaction, "commit", stopping)
                with contextlib.suppress(Exception):
                    stream()
            stream()
        tables = [jobs.stored_appointments(spark, out), jobs.cancellation_audit_table(spark, out), jobs.quarantine_decisions(spark, out)]
        return [rows_of_spark(t) for t in tables]

    whole = run_all(99, False)
    assert len(whole[2]) == rows.select("appointment_id").distinct().count()
    assert run_all(1, False) == run_all(1, True) == run_all(2, False) == whole


def test_incremental_load_of_a_source_that_grows(spark, sf001, tmp_path):
    rows, store = appointments(spark, sf001), TableStore(spark, str(tmp_path / "store"))
    early = rows.filter("recorded_at < '2023-06-01'")
    end = dt.datetime(2030, 1, 1)
    incremental_load(spark, early, store, end)
    assert incremental_load(spark, rows, store, end).count() == rows.select("appointment_id").distinct().count()


def test_generated_keys_do_not_depend_on_the_number_of_rows(spark):
    first = [generate.doctors(spark, n, 5, 1, dt.date(2024, 1, 1)).filter("doctor_id = 1").first() for n in (10, 90_000, 90_001)]
    assert first[0] == first[1] == first[2]
    assert generate.patients(spark, 3, 1, dt.date(2024, 1, 1)).agg(F.min("dni")).first()[0] == "DNI-10000"


def test_quarantine_keeps_no_state_for_each_appointment(spark, sf001, tmp_path):
    rows, lookups = appointments(spark, sf001), [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("patients", "doctors")]
    for part in range(2):  # all rows arrive twice
        rows.write.parquet(f"{tmp_path}/feed/part={part}")
        query = jobs.stream_quarantine_appointments(spark, f"{tmp_path}/feed", *lookups, f"{tmp_path}/out", f"{tmp_path}/at")
        assert not query.lastProgress["stateOperators"]
        assert jobs.quarantine_decisions(spark, f"{tmp_path}/out").count() == rows.select("appointment_id").distinct().count()


def test_only_new_changes_write_the_appointments_again(spark, tmp_path):
    day = dt.datetime(2023, 5, 1)
    given = spark.createDataFrame([(i, day, "Programada", 1, 1, day) for i in range(1, 4)], APPOINTMENTS.schema)
    store = TableStore(spark, f"{tmp_path}/out/updates")

    def arrive(part: int, changes: list, rows) -> dict:
        spark.createDataFrame(changes, APPOINTMENT_UPDATES_SCHEMA).write.parquet(f"{tmp_path}/feed/part={part}")
        jobs.stream_status_updates(spark, f"{tmp_path}/feed", rows, f"{tmp_path}/out", f"{tmp_path}/at")
        store._log = None
        return {r.appointment_id: r.status for r in jobs.stored_appointments(spark, f"{tmp_path}/out").collect()}

    def change(key: int, status: str, hour: int) -> tuple:
        named = {"appointment_id": key, "status": status, "changed_at": day + dt.timedelta(hours=hour), "recorded_at": day + dt.timedelta(hours=hour)}
        return tuple(named[f.name] for f in APPOINTMENT_UPDATES_SCHEMA.fields)

    assert arrive(1, [change(1, "Cancelada", 5)], given) == {1: "Cancelada", 2: "Programada", 3: "Programada"}
    written = store.version_of("appointments")
    assert arrive(2, [change(1, "Cancelada", 5), change(1, "Completada", 4)], given)[1] == "Cancelada"
    assert store.version_of("appointments") == written  # a repeated and an older change
    more = given.union(spark.createDataFrame([(4, day, "Programada", 1, 1, day)], APPOINTMENTS.schema))
    assert arrive(3, [change(2, "Completada", 6), change(4, "Cancelada", 6)], more) == {1: "Cancelada", 2: "Completada", 3: "Programada", 4: "Cancelada"}
