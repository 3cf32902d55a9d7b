"""Batch request workflows: many requests, one decision each, several outputs.

Each workflow reads a batch of requests, resolves them against the stored
tables with joins, decides every request once (a reason column, NULL when
accepted) and derives every output from that single decision: the changed
tables, the new rows with fresh keys, and the rejected requests.  All outputs
of one batch are written in one commit of a ``TableStore``, so they change
together or not at all, and a rejected request changes nothing.

A later batch into the same ``target`` goes on from there: it sees the rows
that earlier batches changed or added, and its keys follow theirs.

Lookups of single values (the intensive care room, the fallback room, the
admitting doctor) are single values read once and passed to the plan as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import local_ts
from wardflow.operators.keys import assign_serial_keys, next_key
from wardflow.operators.runtime import distinct_rows, materialize, scratch_folder
from wardflow.plans.changes import DEFAULT_RUN_AT
from wardflow.schema import (
    ADMISSIONS,
    APPOINTMENT_STATUSES,
    APPOINTMENTS,
    APPOINTMENTS_ARCHIVE,
    COMPLETED,
    GENDERS,
    GENERAL_ROOM,
    ICU_ROOM,
    PATIENTS,
    SCHEDULED,
    TableSpec,
)
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables

# Diagnoses recorded for admissions of newly registered patients: the requested
# room ("preferential observation") or the fallback General room ("standard observation").
PREFERRED_DIAGNOSIS = "Observación Preferencial"
FALLBACK_DIAGNOSIS = "Observación Estándar (Fallback)"

# Tables kept beside appointments: the change that set each status, and the changes that were refused.
APPLIED_CHANGES = "appointment_updates_applied"
QUARANTINED_CHANGES = "appointment_updates_quarantine"


def _store(spark: SparkSession, target: str | None, name: str) -> TableStore:
    return TableStore(spark, target or scratch_folder(spark, name))


def first_reason(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule that holds, else NULL."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _lowest(df: DataFrame, key: str, cond: Column | None = None):
    """The lowest ``key`` among rows where ``cond`` holds (None when there is none): a single value."""
    rows = df if cond is None else df.filter(cond)
    return rows.agg(F.min(key)).first()[0]


def _current(store: TableStore, tables: Tables, spec: TableSpec) -> DataFrame:
    """The table as earlier batches into ``store`` left it."""
    gone = APPOINTMENTS_ARCHIVE.name if spec is APPOINTMENTS else None
    return store.over(tables[spec.name], spec.name, spec.key, gone)


def _next_key(store: TableStore, tables: Tables, spec: TableSpec) -> int:
    """The first key that neither the source nor an earlier batch into ``store`` uses."""
    names = [spec.name] + [APPOINTMENTS_ARCHIVE.name] * (spec is APPOINTMENTS)
    stored = [store.read(name) for name in names if store.has(name)]
    return max(next_key(rows, spec.key) for rows in [tables[spec.name], *stored])


def close_and_admit(
    spark: SparkSession, source, run_at: dt.datetime = DEFAULT_RUN_AT, target: str | None = None
) -> DataFrame:
    """Complete each requested appointment and open an intensive care admission for its patient and doctor.

    Reasons, first applying: unknown_appointment, no_uci_room, fk_adm_patient,
    fk_adm_doctor, nn_diagnosis.  Accepted requests set every row of their
    appointment to 'Completada' and add one admission each (admitted at
    ``run_at``, not discharged, in the lowest-numbered 'UCI' room).
    """
    t, store = Tables(spark, source), _store(spark, target, "close-admit")
    appts = _current(store, t, APPOINTMENTS)
    wanted = t["closing_requests"].select("appointment_id").distinct()
    per_appt = appts.join(wanted, "appointment_id", "left_semi").groupBy("appointment_id").agg(
        F.min("patient_id").alias("a_patient"), F.min("doctor_id").alias("a_doctor"), F.lit(True).alias("_appt")
    )
    icu = _lowest(t["rooms"], "room_id", F.col("room_type") == ICU_ROOM)
    patients = _current(store, t, PATIENTS).select(F.col("patient_id").alias("a_patient"), F.lit(True).alias("_pat"))
    doctors = t["doctors"].select(F.col("doctor_id").alias("a_doctor"), F.lit(True).alias("_doc"))
    resolved = (
        t["closing_requests"]
        .join(per_appt, "appointment_id", "left")
        .withColumn("icu_room", F.lit(icu).cast("bigint"))
        .join(patients.distinct(), "a_patient", "left")
        .join(doctors.distinct(), "a_doctor", "left")
    )
    reason = first_reason(
        ("unknown_appointment", F.col("_appt").isNull()),
        ("no_uci_room", F.col("icu_room").isNull()),
        ("fk_adm_patient", F.col("_pat").isNull()),
        ("fk_adm_doctor", F.col("_doc").isNull()),
        ("nn_diagnosis", F.col("diagnosis").isNull()),
    )
    decided = materialize(resolved.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    result = decided.select(
        "request_id",
        ok.alias("accepted"),
        "reason",
        F.when(ok, F.col("a_patient")).alias("patient_id"),
        F.when(ok, F.col("a_doctor")).alias("doctor_id"),
        F.when(ok, F.col("icu_room")).alias("room_id"),
    )
    closed = decided.filter(ok).select("appointment_id").distinct().withColumn("_closed", F.lit(True))
    new_appts = (
        appts.join(closed, "appointment_id", "left")
        .withColumn("status", F.when(F.col("_closed"), F.lit(COMPLETED)).otherwise(F.col("status")))
        .select(*APPOINTMENTS.columns)
    )
    new_adm = assign_serial_keys(
        decided.filter(ok).select(
            "request_id",
            local_ts(run_at).alias("admission_date"),
            F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
            "diagnosis",
            F.col("a_patient").alias("patient_id"),
            F.col("icu_room").alias("room_id"),
            F.col("a_doctor").alias("doctor_id"),
        ),
        [F.col("request_id")],
        "admission_id",
        _next_key(store, t, ADMISSIONS),
    ).select(*ADMISSIONS.columns)
    tx = store.begin()
    tx.write(APPOINTMENTS.name, new_appts)
    tx.write(ADMISSIONS.name, new_adm, append=True)
    tx.write("closing_requests_rejected", decided.filter(~ok).select("request_id", "appointment_id", "reason"))
    written = tx.write("closing_request_results", result)
    tx.commit()
    return written


def _patient_request_reason(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Requests with ``patient_reason``: why the new patient is invalid, NULL when valid."""
    known = patients.select("dni").distinct().withColumn("_known", F.lit(True))
    shared = requests.groupBy("dni").agg(F.count(F.lit(1)).alias("_same_dni"))
    r = requests.join(known, "dni", "left").join(shared, "dni", "left")
    reason = first_reason(
        ("dni_registered", F.col("_known")),
        ("dni_repeated_in_batch", F.col("_same_dni") > 1),
        ("nn_first_name", F.col("first_name").isNull()),
        ("nn_last_name", F.col("last_name").isNull()),
        ("nn_birth_date", F.col("birth_date").isNull()),
        ("len_first_name", F.length("first_name") > PATIENTS.lengths["first_name"]),
        ("len_last_name", F.length("last_name") > PATIENTS.lengths["last_name"]),
        ("chk_patient_gender", F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS)),
        ("nn_dni", F.col("dni").isNull()),
    )
    return r.withColumn("patient_reason", reason).drop("_known", "_same_dni")


def _new_patients(decided: DataFrame, ok: Column, start: int) -> DataFrame:
    keyed = assign_serial_keys(
        decided.filter(ok), [F.col("received_at"), F.col("request_id")], "patient_id", start
    )
    return keyed


def admit_with_fallback(
    spark: SparkSession, source, run_at: dt.datetime = DEFAULT_RUN_AT, target: str | None = None
) -> DataFrame:
    """Register each valid new patient and admit them to the requested room, or to a General room.

    An invalid patient adds nothing.  A valid one is always added; its
    admission uses the requested room when it exists ('Observación
    Preferencial'), else the lowest-numbered 'General' room ('Observación
    Estándar (Fallback)').  The admitting doctor is the lowest doctor_id.
    """
    t, store = Tables(spark, source), _store(spark, target, "fallback")
    decided = _patient_request_reason(t["intake_requests"], _current(store, t, PATIENTS))
    rooms = t["rooms"].select(F.col("room_id").alias("requested_room_id"), F.lit(True).alias("_room_ok"))
    general = _lowest(t["rooms"], "room_id", F.col("room_type") == GENERAL_ROOM)
    doctor = _lowest(t["doctors"], "doctor_id")
    decided = decided.join(rooms.distinct(), "requested_room_id", "left").withColumns(
        {"_fallback_room": F.lit(general).cast("bigint"), "_doctor": F.lit(doctor).cast("bigint")}
    )
    decided = materialize(decided)
    added = F.col("patient_reason").isNull()
    fallback = F.col("_room_ok").isNull()
    decided = decided.withColumns(
        {
            "_adm_room": F.when(fallback, F.col("_fallback_room")).otherwise(F.col("requested_room_id")),
            "_adm_diag": F.when(fallback, F.lit(FALLBACK_DIAGNOSIS)).otherwise(F.lit(PREFERRED_DIAGNOSIS)),
        }
    )
    result = decided.select(
        "request_id",
        added.alias("patient_added"),
        F.when(added, F.col("_adm_room")).alias("room_id"),
        F.when(added, F.col("_adm_diag")).alias("diagnosis"),
        (added & fallback).alias("used_fallback"),
    )
    new_pat = _new_patients(decided, added, _next_key(store, t, PATIENTS))
    new_adm = assign_serial_keys(
        new_pat.select(
            "request_id",
            local_ts(run_at).alias("admission_date"),
            F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
            F.col("_adm_diag").alias("diagnosis"),
            "patient_id",
            F.col("_adm_room").alias("room_id"),
            F.col("_doctor").alias("doctor_id"),
        ),
        [F.col("request_id")],
        "admission_id",
        _next_key(store, t, ADMISSIONS),
    ).select(*ADMISSIONS.columns)
    tx = store.begin()
    tx.write(PATIENTS.name, new_pat.select(*PATIENTS.columns), append=True)
    tx.write(ADMISSIONS.name, new_adm, append=True)
    written = tx.write("intake_results", result)
    tx.commit()
    return written


def admit_by_natural_key(
    spark: SparkSession, source, run_at: dt.datetime = DEFAULT_RUN_AT, target: str | None = None
) -> DataFrame:
    """Add admissions ordered by room number and national ID, resolving both exactly to keys.

    Reasons, first applying: unknown_room, unknown_patient, ambiguous_patient
    (several patients share the dni), unknown_doctor.  Rooms and patients are
    only read.
    """
    t, store = Tables(spark, source), _store(spark, target, "natural-key")
    orders = t["admission_orders"]
    rooms = t["rooms"].groupBy("room_number").agg(
        F.min("room_id").alias("room_id"), F.min_by("daily_rate", "room_id").alias("daily_rate")
    )
    wanted = orders.select("dni").distinct()
    by_dni = (
        _current(store, t, PATIENTS)
        .join(wanted, "dni", "left_semi")
        .groupBy("dni")
        .agg(F.count(F.lit(1)).alias("_matches"), F.min("patient_id").alias("_patient"))
    )
    doctors = t["doctors"].select("doctor_id").distinct().withColumn("_doc", F.lit(True))
    resolved = (
        orders.join(rooms, "room_number", "left")
        .join(by_dni, "dni", "left")
        .join(doctors, "doctor_id", "left")
    )
    reason = first_reason(
        ("unknown_room", F.col("room_id").isNull()),
        ("unknown_patient", F.col("_matches").isNull()),
        ("ambiguous_patient", F.col("_matches") > 1),
        ("unknown_doctor", F.col("_doc").isNull()),
    )
    decided = materialize(resolved.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    single = F.col("_matches") == 1
    result = decided.select(
        "order_id",
        ok.alias("accepted"),
        "reason",
        "room_id",
        "daily_rate",
        F.when(single, F.col("_patient")).alias("patient_id"),
    )
    new_adm = assign_serial_keys(
        decided.filter(ok).select(
            "order_id",
            "ordered_at",
            local_ts(run_at).alias("admission_date"),
            F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
            "diagnosis",
            F.col("_patient").alias("patient_id"),
            "room_id",
            "doctor_id",
        ),
        [F.col("ordered_at"), F.col("order_id")],
        "admission_id",
        _next_key(store, t, ADMISSIONS),
    ).select(*ADMISSIONS.columns)
    tx = store.begin()
    tx.write(ADMISSIONS.name, new_adm, append=True)
    tx.write("admission_orders_rejected", decided.filter(~ok).select("order_id", "room_number", "dni", "reason"))
    written = tx.write("admission_order_results", result)
    tx.commit()
    return written


def register_and_book(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Add each new patient with a first appointment, or neither.

    The reason is NULL when accepted, 'other' when the patient part breaks a
    rule, and 'foreign_key' when only the appointment's doctor is missing.
    """
    t, store = Tables(spark, source), _store(spark, target, "register")
    decided = _patient_request_reason(t["intake_requests"], _current(store, t, PATIENTS))
    doctors = t["doctors"].select("doctor_id").distinct().withColumn("_doc", F.lit(True))
    decided = materialize(decided.join(doctors, "doctor_id", "left"))
    reason = F.when(F.col("patient_reason").isNotNull(), F.lit("other")).when(
        F.col("_doc").isNull(), F.lit("foreign_key")
    )
    decided = decided.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    result = decided.select("request_id", ok.alias("accepted"), "reason")
    new_pat = _new_patients(decided, ok, _next_key(store, t, PATIENTS))
    new_appt = assign_serial_keys(
        new_pat.select(
            "request_id",
            F.col("appointment_time").alias("date_time"),
            F.lit(SCHEDULED).alias("status"),
            "patient_id",
            "doctor_id",
            F.col("received_at").alias("recorded_at"),
        ),
        [F.col("request_id")],
        "appointment_id",
        _next_key(store, t, APPOINTMENTS),
    ).select(*APPOINTMENTS.columns)
    tx = store.begin()
    tx.write(PATIENTS.name, new_pat.select(*PATIENTS.columns), append=True)
    tx.write(APPOINTMENTS.name, new_appt, append=True)
    tx.write("intake_requests_rejected", decided.filter(~ok).select("request_id", "dni", "doctor_id", "reason"))
    written = tx.write("registration_results", result)
    tx.commit()
    return written


def valid_changes(updates: DataFrame, appointments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantined changes with a reason) of a status change feed."""
    ids = appointments.select("appointment_id").distinct().withColumn("_known", F.lit(True))
    checked = updates.distinct().join(ids, "appointment_id", "left")
    reason = first_reason(
        ("chk_app_status", ~F.coalesce(F.col("status").isin(*APPOINTMENT_STATUSES), F.lit(False))),
        ("fk_app_appointment", F.col("_known").isNull()),
    )
    checked = checked.withColumn("reason", reason).drop("_known")
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per appointment, the winning change: greatest changed_at, then recorded_at, then status."""
    return changes.groupBy("appointment_id").agg(F.max(F.struct("changed_at", "recorded_at", "status")).alias("w"))


def merge_latest_status(appointments: DataFrame, winners: DataFrame) -> DataFrame:
    """Distinct appointment rows with the status of their winning change, where one exists."""
    return with_latest_status(distinct_rows(appointments, "appointment_id"), winners)


def with_latest_status(appointments: DataFrame, winners: DataFrame) -> DataFrame:
    """``appointments`` with the status of their winning change, where one exists."""
    return (
        appointments.join(winners, "appointment_id", "left")
        .withColumn("status", F.when(F.col("w").isNotNull(), F.col("w.status")).otherwise(F.col("status")))
        .select(*APPOINTMENTS.columns)
    )


def apply_appointment_updates(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge the status change feed: each appointment takes the status of its latest valid change.

    Invalid and orphan changes are quarantined.  The winner is chosen by
    content only and stored beside the table, so applying the feed twice, or
    in pieces in any order, gives the same table.
    """
    t, store = Tables(spark, source), _store(spark, target, "updates")
    appts = _current(store, t, APPOINTMENTS)
    good, bad = valid_changes(t["appointment_updates"], appts)
    if store.has(APPLIED_CHANGES):
        good = good.unionByName(store.read(APPLIED_CHANGES))
        bad = bad.unionByName(store.read(QUARANTINED_CHANGES)).distinct()
    tx = store.begin()
    winners = tx.write(APPLIED_CHANGES, latest_changes(good).select("appointment_id", "w.*"))
    latest = winners.select("appointment_id", F.struct("changed_at", "recorded_at", "status").alias("w"))
    written = tx.write(APPOINTMENTS.name, merge_latest_status(appts, latest))
    tx.write(QUARANTINED_CHANGES, bad)
    tx.commit()
    return written
