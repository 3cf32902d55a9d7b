"""Table-change jobs against their SQL statements, and their laws."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same, duckdb_over, rows_of_spark
from wardflow.plans import changes, sql_text

CHANGES = [
    "audit_cancelled_appointments",
    "insert_new_rooms",
    "upsert_rooms",
    "cancel_by_building",
    "delete_cancelled_by_building",
    "raise_room_rates",
    "rewrite_email_domain",
    "cancel_after_icu_admission",
    "delete_unreferenced_patients",
    "deactivate_department",
    "archive_old_appointments",
    "apply_change_script",
]


@pytest.mark.parametrize("name", CHANGES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(changes, name)(spark, path)
    assert_same(df, duckdb_over(path), sql_text(name))


def test_budget_projection_matches_sql(spark, sf001):
    df = changes.budget_projection(spark, sf001, Decimal("0.16"))
    assert_same(df, duckdb_over(sf001), sql_text("budget_projection"))


def test_budget_projection_needs_rate(spark, sf001):
    with pytest.raises(TypeError):
        changes.budget_projection(spark, sf001)


def test_raise_rates_examples(spark):
    rooms = spark.createDataFrame(
        [(1, "A", "General", Decimal("120.00")), (2, "B", "Privada", Decimal("250.50")), (3, "C", "UCI", Decimal("250.50"))],
        "room_id long, room_number string, room_type string, daily_rate decimal(10,2)",
    )
    got = {r.room_id: r.daily_rate for r in changes.raise_room_rates(spark, {"rooms": rooms}).collect()}
    assert got == {1: Decimal("126.00"), 2: Decimal("275.55"), 3: Decimal("288.08")}


def test_archive_conserves_rows(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/archive-law"
    archive = changes.archive_old_appointments(spark, sf001, target=target)
    from wardflow.sources.store import TableStore

    live = TableStore(spark, target).read("appointments")
    total = spark.read.parquet(f"{sf001}/appointments.parquet").distinct().count()
    assert archive.count() + live.count() == total
    assert live.join(archive.select("appointment_id"), "appointment_id", "left_semi").count() == 0


def test_upsert_is_idempotent(spark, sf001, scratch_dir):
    from wardflow.sources.tables import Tables

    once = changes.upsert_rooms(spark, sf001, target=f"{scratch_dir}/upsert-1")
    source = {"rooms": once, "room_updates": Tables(spark, sf001)["room_updates"]}
    twice = changes.upsert_rooms(spark, source, target=f"{scratch_dir}/upsert-2")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_insert_conflict_writes_nothing(spark, sf001):
    rooms = spark.read.parquet(f"{sf001}/rooms.parquet")
    existing = rooms.orderBy("room_id").first()
    with pytest.raises(changes.RoomNumberConflict):
        changes.insert_rooms(spark, sf001, [(existing.room_number, "General", Decimal("1.00"))], strict=True)


def test_explicit_null_status_kept_by_archive(spark):
    appts = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1), None, 1, 1, dt.datetime(2023, 1, 1)),
         (2, dt.datetime(2023, 1, 1), "Completada", 1, 1, dt.datetime(2023, 1, 1))],
        "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz",
    )
    archive = changes.archive_old_appointments(spark, {"appointments": appts})
    assert [r.appointment_id for r in archive.collect()] == [2]
