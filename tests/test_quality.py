"""Data-quality jobs against their SQL statements, plus hand-built edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from wardflow.plans import quality

CHECKS = [
    "check_not_null",
    "check_unique",
    "check_foreign_key",
    "check_predicate",
    "check_types",
    "check_restrict_delete",
    "validate_table",
    "validate_all_tables",
    "quarantine_appointments",
    "dedupe_repeated_rows",
]


def test_predicates_null_passes(spark):
    patients = spark.createDataFrame(
        [(1, "DNI-1", "A", "B", dt.date(2000, 1, 1), None, None), (2, "DNI-2", "A", "B", dt.date(2000, 1, 1), "X", None)],
        "patient_id long, dni string, first_name string, last_name string, birth_date date, gender string, email string",
    )
    rooms = spark.createDataFrame(
        [(1, "H-1", "General", Decimal("-1.00")), (2, "H-2", "General", Decimal("0.00"))],
        "room_id long, room_number string, room_type string, daily_rate decimal(10,2)",
    )
    admissions = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 1), "x", 1, 1, 1)],
        "admission_id long, admission_date timestamp_ntz, discharge_date timestamp_ntz, diagnosis string, "
        "patient_id long, room_id long, doctor_id long",
    )
    empty = {
        "departments": spark.createDataFrame([], "department_id long, name string, location string, is_active boolean"),
        "doctors": spark.createDataFrame(
            [], "doctor_id long, first_name string, last_name string, license_number string, hire_date date, department_id long"
        ),
        "appointments": spark.createDataFrame(
            [],
            "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz",
        ),
    }
    got = quality.check_predicate(spark, {"patients": patients, "rooms": rooms, "admissions": admissions, **empty})
    assert sorted(tuple(r) for r in got.collect()) == [("chk_dates", 1), ("chk_patient_gender", 2), ("chk_room_price", 1)]
