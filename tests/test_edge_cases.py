"""Hand-built edge cases for the reports, changes and workflows."""

import datetime as dt
from decimal import Decimal

import pytest

from wardflow.plans import changes, reports, workflows

DEP = "department_id long, name string, location string, is_active boolean"
DOC = "doctor_id long, first_name string, last_name string, license_number string, hire_date date, department_id long"
PAT = "patient_id long, dni string, first_name string, last_name string, birth_date date, gender string, email string"
ROOM = "room_id long, room_number string, room_type string, daily_rate decimal(10,2)"
APPT = "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz"
ADM = ("admission_id long, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, "
       "patient_id long, room_id long, doctor_id long")
T0 = dt.datetime(2023, 3, 1, 8, 0)


@pytest.fixture
def base(spark):
    return {
        "departments": spark.createDataFrame([(1, "Cardio", "Edificio A", True), (2, "Empty", "Edificio B", True)], DEP),
        "doctors": spark.createDataFrame([(1, "Ana", "Ruiz", "LIC-1", dt.date(2020, 1, 1), 1)], DOC),
        "patients": spark.createDataFrame(
            [(1, "DNI-1", "Ana", "Ruiz", dt.date(2004, 2, 29), "F", "a@b@c"),
             (2, "DNI-2", "Ana", "Ruiz", dt.date(1990, 1, 1), "M", "a@"),
             (3, "DNI-3", "Luis", "Paz", dt.date(1990, 1, 1), None, "abc"),
             (4, "DNI-4", "Eva", "Sol", dt.date(1990, 1, 1), None, None)], PAT),
        "rooms": spark.createDataFrame([(1, "H-100", "General", Decimal("100.00")), (2, "H-101", "UCI", Decimal("450.00"))], ROOM),
        "appointments": spark.createDataFrame([], APPT),
        "admissions": spark.createDataFrame(
            [(1, T0, T0 + dt.timedelta(hours=23), "x", 1, 1, 1),
             (2, T0, T0 + dt.timedelta(hours=47), "x", 2, 1, 1),
             (3, T0, None, "x", 3, 1, 1)], ADM),
    }


def test_revenue_counts_whole_days_and_empty_department_last(spark, base):
    rows = [tuple(r) for r in reports.report_department_revenue(spark, base).collect()]
    assert rows == [("Cardio", "Edificio A", 0, "$100.00"), ("Empty", "Edificio B", 0, "$.00")]


def test_single_room_type_not_above_average(spark, base):
    assert reports.report_rooms_above_average(spark, base).count() == 0


def test_busy_doctor_threshold_is_strict(spark, base):
    appts = [(i, T0, "Completada", 1, 1, T0) for i in range(1, 4)]
    source = dict(base, appointments=spark.createDataFrame(appts, APPT))
    assert reports.report_busy_doctors(spark, source, threshold=3).count() == 0
    assert reports.report_busy_doctors(spark, source, threshold=2).count() == 1


def test_directory_keeps_doctor_and_patient_with_same_name(spark, base):
    rows = {tuple(r) for r in reports.report_people_directory(spark, base).collect()}
    assert ("Ana", "Ruiz", "Doctor") in rows and ("Ana", "Ruiz", "Paciente") in rows
    assert len([r for r in rows if r[:2] == ("Ana", "Ruiz")]) == 2


@pytest.mark.parametrize("born,group", [(dt.date(2006, 1, 1), "Pediátrico"), (dt.date(2005, 1, 1), "Adulto"),
                                        (dt.date(1958, 1, 1), "Adulto"), (dt.date(1957, 1, 1), "Tercera Edad (Riesgo)")])
def test_age_group_boundaries(spark, born, group):
    pats = spark.createDataFrame([(1, "D", "A", "B", born, None, None)], PAT)
    row = reports.report_age_groups(spark, {"patients": pats}, as_of=dt.date(2023, 12, 31)).first()
    assert row.age_group == group


def test_leap_day_birthday(spark, base):
    age = reports.report_age_groups(spark, base, as_of=dt.date(2023, 2, 28)).filter("patient_id = 1").first().age
    assert age == 18
    assert reports.report_age_groups(spark, base, as_of=dt.date(2023, 3, 1)).filter("patient_id = 1").first().age == 19


def test_monthly_share_end_is_midnight(spark):
    appts = spark.createDataFrame(
        [(1, dt.datetime(2023, 12, 31, 0, 0), None, 1, 1, T0), (2, dt.datetime(2023, 12, 31, 10, 0), "Programada", 1, 1, T0)], APPT)
    rows = [tuple(r) for r in reports.report_monthly_share(spark, {"appointments": appts}).collect()]
    assert rows == [(12, "December", 1, Decimal("100.00"))]


def test_email_domains(spark, base):
    got = {r.patient_id: r.domain for r in reports.report_email_domains(spark, base).collect()}
    assert got == {1: "b@c", 2: "", 3: None, 4: None}


def test_upsert_keeps_id_and_inserts_new(spark, base):
    ups = spark.createDataFrame(
        [(1, "H-100", "Privada", Decimal("180.00"), T0), (2, "H-105", "General", Decimal("180.00"), T0),
         (3, "H-100", "General", Decimal("-5.00"), T0 + dt.timedelta(days=1))],
        "change_id long, room_number string, room_type string, daily_rate decimal(10,2), received_at timestamp_ntz")
    got = {r.room_number: (r.room_id, r.room_type, r.daily_rate) for r in changes.upsert_rooms(spark, dict(base, room_updates=ups)).collect()}
    assert got["H-100"] == (1, "Privada", Decimal("180.00"))
    assert got["H-105"] == (3, "General", Decimal("180.00"))


def test_delete_keeps_patient_with_admission_only(spark, base):
    kept = {r.patient_id for r in changes.delete_unreferenced_patients(spark, base).collect()}
    assert kept == {1, 2, 3}


INTAKE = ("request_id long, dni string, first_name string, last_name string, birth_date date, gender string, email string, "
          "requested_room_id long, doctor_id long, appointment_time timestamp_ntz, diagnosis string, received_at timestamp_ntz")


def test_fallback_room_keeps_patient(spark, base):
    reqs = spark.createDataFrame([(1, "DNI-9", "Nueva", "Paciente", dt.date(1990, 1, 1), "F", None, 99999, 1, T0, "x", T0)], INTAKE)
    row = workflows.admit_with_fallback(spark, dict(base, intake_requests=reqs)).first()
    assert (row.patient_added, row.room_id, row.used_fallback) == (True, 1, True)


def test_unknown_doctor_rejects_both(spark, base):
    reqs = spark.createDataFrame(
        [(1, "DNI-9", "Nueva", "Paciente", dt.date(1990, 1, 1), "F", None, None, -999, T0, "x", T0),
         (2, "DNI-1", "Otra", "Persona", dt.date(1990, 1, 1), "F", None, None, 1, T0, "x", T0)], INTAKE)
    got = {r.request_id: (r.accepted, r.reason) for r in workflows.register_and_book(spark, dict(base, intake_requests=reqs)).collect()}
    assert got == {1: (False, "foreign_key"), 2: (False, "other")}


def test_unknown_appointment_is_rejected(spark, base):
    reqs = spark.createDataFrame([(1, 12345, "x", T0)], "request_id long, appointment_id long, diagnosis string, received_at timestamp_ntz")
    row = workflows.close_and_admit(spark, dict(base, closing_requests=reqs)).first()
    assert (row.accepted, row.reason, row.room_id) == (False, "unknown_appointment", None)


def test_room_totals_without_admissions_keep_the_total_row(spark, base):
    got = [tuple(r) for r in reports.consistent_room_totals(spark, base, since=dt.datetime(2030, 1, 1)).collect()]
    assert got == [(None, True, None, 0)]


def test_room_totals_agree(spark, sf001):
    rows = reports.consistent_room_totals(spark, sf001).collect()
    total = [r for r in rows if r.is_total][0]
    parts = [r for r in rows if not r.is_total]
    assert sum(r.total_rate for r in parts) == total.total_rate
    assert sum(r.admissions for r in parts) == total.admissions
