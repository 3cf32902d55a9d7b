"""Table-change jobs: audit copy, inserts, upsert, updates, deletes and archive.

Each job reads the current tables, computes the new version of the changed
table(s) with set-based DataFrame operations, writes the result as one commit
of a ``TableStore`` (``target``; a new scratch folder under the checkpoint
folder when not given) and returns what it wrote, read back from the store.

Time-dependent jobs take ``run_at`` (the moment stamped on new rows) as a
parameter so a rerun of the same job writes the same rows.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import full_name, local_ts, round_money
from wardflow.operators.changes import delete_by_keys, split, update_by_keys, update_where
from wardflow.operators.keys import assign_serial_keys, next_key
from wardflow.operators.quality import conflicts_with_stored
from wardflow.operators.runtime import materialize, scratch_folder
from wardflow.operators.snapshots import compare_copies
from wardflow.schema import (
    APPOINTMENTS,
    APPOINTMENTS_ARCHIVE,
    AUDIT_CANCELLED,
    BUDGET_PROJECTIONS,
    CANCELLED,
    COMPLETED,
    ICU_ROOM,
    PRIVATE_ROOM,
    ROOM_TYPES,
    ROOMS,
    SCHEDULED,
)
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables

# The run time stamped on new rows when the caller does not pass one.
DEFAULT_RUN_AT = dt.datetime(2024, 1, 1, 0, 0, 0)


def _store(spark: SparkSession, target: str | None, name: str) -> TableStore:
    return TableStore(spark, target or scratch_folder(spark, name))


def _existing(store: TableStore, name: str) -> DataFrame | None:
    return store.read(name) if store.has(name) else None


def _write_one(store: TableStore, name: str, df: DataFrame, schema=None) -> DataFrame:
    store.commit({name: df})
    return store.read(name, schema)


def audit_cancelled_appointments(
    spark: SparkSession,
    source,
    cutoff: dt.datetime = dt.datetime(2023, 6, 1),
    run_at: dt.datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Copy cancelled appointments scheduled before ``cutoff`` into the audit table, with full names.

    Appointments are read, never changed.  A row whose patient or doctor full
    name exceeds the audit column's 100 characters is written to
    ``audit_cancelled_appointments_rejected`` instead.  New ``audit_id`` values
    continue after the stored audit table's largest, in appointment order.
    """
    t = Tables(spark, source)
    patients = t["patients"].select("patient_id", full_name("first_name", "last_name").alias("patient_full_name"))
    doctors = t["doctors"].select("doctor_id", full_name("first_name", "last_name").alias("doctor_full_name"))
    rows = (
        t["appointments"]
        .distinct()
        .filter((F.col("status") == CANCELLED) & (F.col("date_time") < local_ts(cutoff)))
        .join(patients, "patient_id")
        .join(doctors, "doctor_id")
        .select(
            F.col("appointment_id").alias("original_appt_id"),
            local_ts(run_at).alias("cancel_date"),
            "patient_full_name",
            "doctor_full_name",
            F.col("date_time").alias("scheduled_date"),
        )
    )
    too_long = (F.length("patient_full_name") > AUDIT_CANCELLED.lengths["patient_full_name"]) | (
        F.length("doctor_full_name") > AUDIT_CANCELLED.lengths["doctor_full_name"]
    )
    rejected, accepted = split(rows, too_long)
    store = _store(spark, target, "audit")
    existing = _existing(store, AUDIT_CANCELLED.name)
    keyed = assign_serial_keys(
        accepted,
        [F.col("original_appt_id"), F.col("scheduled_date"), F.col("patient_full_name"), F.col("doctor_full_name")],
        "audit_id",
        next_key(existing, "audit_id"),
    ).select(*AUDIT_CANCELLED.columns)
    store.commit(
        {
            AUDIT_CANCELLED.name: keyed,
            f"{AUDIT_CANCELLED.name}_rejected": rejected.withColumn("reason", F.lit("name_too_long")),
        },
        mode={AUDIT_CANCELLED.name: "append", f"{AUDIT_CANCELLED.name}_rejected": "append"},
    )
    return store.read(AUDIT_CANCELLED.name, AUDIT_CANCELLED.schema)


# The five rooms added by one insert: number, type, daily rate.
NEW_ROOMS = [
    ("F-101", "General", Decimal("120.00")),
    ("F-102", "General", Decimal("120.00")),
    ("F-103", "Privada", Decimal("250.50")),
    ("F-104", "UCI", Decimal("450.00")),
    ("F-105", "UCI", Decimal("450.00")),
]


class RoomNumberConflict(Exception):
    """An inserted room number already exists; nothing was written."""


def insert_rooms(
    spark: SparkSession, source, rows: list[tuple], target: str | None = None, strict: bool = False
) -> DataFrame:
    """Add ``rows`` (number, type, rate) to rooms in one statement, with new keys in listed order.

    All or nothing: if any number already exists, nothing is written and the
    unchanged table is returned (``strict`` raises ``RoomNumberConflict``).
    """
    rooms = Tables(spark, source)["rooms"]
    new = spark.createDataFrame(
        [(i, n, ty, r) for i, (n, ty, r) in enumerate(rows)],
        "_ord long, room_number string, room_type string, daily_rate decimal(10,2)",
    )
    conflicts = conflicts_with_stored(new, rooms, "room_number")
    clash = [r[0] for r in conflicts.limit(len(rows)).collect()]
    if clash:
        message = f"room numbers already exist: {sorted(clash)}"
        if strict:
            raise RoomNumberConflict(message)
        warnings.warn(message, stacklevel=2)
        return rooms
    start = next_key(rooms, "room_id")
    added = new.select((F.lit(start) + F.col("_ord")).cast("bigint").alias("room_id"), "room_number", "room_type", "daily_rate")
    store = _store(spark, target, "rooms")
    return _write_one(store, ROOMS.name, rooms.unionByName(added), ROOMS.schema)


def insert_new_rooms(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Add the five listed rooms (F-101 to F-105) in one statement."""
    return insert_rooms(spark, source, NEW_ROOMS, target)


def budget_projection(spark: SparkSession, source, tax_rate: Decimal, target: str | None = None) -> DataFrame:
    """Project each room's base rate, tax (rounded half away from zero) and total into budget_projections."""
    if tax_rate is None:
        raise ValueError("tax_rate is required")
    rooms = Tables(spark, source)["rooms"]
    tax = round_money(F.col("daily_rate") * F.lit(Decimal(str(tax_rate))))
    rows = rooms.select(
        "room_id",
        "room_number",
        F.col("daily_rate").alias("base_rate"),
        tax.alias("tax_amount"),
    ).withColumn("total_estimated", (F.col("base_rate") + F.col("tax_amount")).cast("decimal(10,2)"))
    store = _store(spark, target, "budget")
    keyed = assign_serial_keys(
        rows, [F.col("room_id"), F.col("room_number")], "projection_id", next_key(_existing(store, BUDGET_PROJECTIONS.name), "projection_id")
    ).select(*BUDGET_PROJECTIONS.columns)
    store.commit({BUDGET_PROJECTIONS.name: keyed}, mode={BUDGET_PROJECTIONS.name: "append"})
    return store.read(BUDGET_PROJECTIONS.name, BUDGET_PROJECTIONS.schema)


# Tax rate for the projection when run as a standing job.
EXAMPLE_TAX_RATE = Decimal("0.16")


def budget_projection_at_example_rate(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """``budget_projection`` at a 16% tax rate."""
    return budget_projection(spark, source, EXAMPLE_TAX_RATE, target)


def room_update_reasons() -> Column:
    """Sorted reasons a room offer is invalid: unknown type, missing or negative rate, over-long number."""
    rules = [
        ("invalid_daily_rate", F.col("daily_rate").isNull() | (F.col("daily_rate") < 0)),
        ("invalid_room_type", ~F.coalesce(F.col("room_type").isin(*ROOM_TYPES), F.lit(False))),
        ("len_room_number", F.length("room_number") > ROOMS.lengths["room_number"]),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))


def upsert_rooms(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge room offers into rooms by exact room number; the last valid offer per number wins.

    Known rooms keep their room_id and take the winning type and rate; new
    numbers get room_ids above every existing one, in room-number order.
    Invalid offers go to ``room_updates_quarantine`` with their reasons.
    Applying the same batch twice gives the same table.
    """
    t = Tables(spark, source)
    rooms, updates = t["rooms"], t["room_updates"]
    checked = updates.withColumn("reasons", room_update_reasons())
    valid = checked.filter(F.size("reasons") == 0)
    winners = valid.groupBy("room_number").agg(
        F.max(F.struct("received_at", "change_id", "room_type", "daily_rate")).alias("w")
    )
    merged = rooms.join(winners, "room_number", "full_outer")
    known = merged.filter(F.col("room_id").isNotNull()).select(
        "room_id",
        "room_number",
        F.when(F.col("w").isNotNull(), F.col("w.room_type")).otherwise(F.col("room_type")).alias("room_type"),
        F.when(F.col("w").isNotNull(), F.col("w.daily_rate")).otherwise(F.col("daily_rate")).alias("daily_rate"),
    )
    fresh = merged.filter(F.col("room_id").isNull()).select(
        "room_number", F.col("w.room_type").alias("room_type"), F.col("w.daily_rate").alias("daily_rate")
    )
    keyed = assign_serial_keys(fresh, [F.col("room_number")], "room_id", next_key(rooms, "room_id"))
    new_rooms = known.unionByName(keyed.select(*ROOMS.columns))
    store = _store(spark, target, "upsert")
    store.commit({ROOMS.name: new_rooms, "room_updates_quarantine": checked.filter(F.size("reasons") > 0)})
    return store.read(ROOMS.name, ROOMS.schema)


def _doctors_in_building(t: Tables, building: str) -> DataFrame:
    located = t["departments"].filter(F.col("location") == building).select("department_id")
    return t["doctors"].join(located, "department_id", "left_semi").select("doctor_id")


def cancel_by_building(spark: SparkSession, source, building: str = "Edificio C", target: str | None = None) -> DataFrame:
    """Cancel scheduled appointments of doctors whose department is in ``building``."""
    t = Tables(spark, source)
    new = update_by_keys(
        t["appointments"].distinct(),
        _doctors_in_building(t, building),
        "doctor_id",
        F.col("status") == SCHEDULED,
        {"status": F.lit(CANCELLED)},
    ).select(*APPOINTMENTS.columns)
    return _write_one(_store(spark, target, "appointments"), APPOINTMENTS.name, new, APPOINTMENTS.schema)


def delete_cancelled_by_building(
    spark: SparkSession, source, building: str = "Edificio D", target: str | None = None
) -> DataFrame:
    """Remove cancelled appointments of doctors whose department is in ``building``."""
    t = Tables(spark, source)
    new = delete_by_keys(
        t["appointments"].distinct(), _doctors_in_building(t, building), "doctor_id", F.col("status") == CANCELLED
    ).select(*APPOINTMENTS.columns)
    return _write_one(_store(spark, target, "appointments"), APPOINTMENTS.name, new, APPOINTMENTS.schema)


# Rate increase per room type; any other type gets the default.
RATE_INCREASE = {ICU_ROOM: Decimal("1.15"), PRIVATE_ROOM: Decimal("1.10")}
DEFAULT_RATE_INCREASE = Decimal("1.05")


def raise_room_rates(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Raise daily rates by type (UCI 15%, Privada 10%, others 5%), rounded half away from zero."""
    rooms = Tables(spark, source)["rooms"]
    factor = F.lit(DEFAULT_RATE_INCREASE)
    for room_type, f in reversed(list(RATE_INCREASE.items())):
        factor = F.when(F.col("room_type") == room_type, F.lit(f)).otherwise(factor)
    new = rooms.withColumn("daily_rate", round_money(F.col("daily_rate") * factor))
    return _write_one(_store(spark, target, "rooms"), ROOMS.name, new, ROOMS.schema)


def rewrite_email_domain(
    spark: SparkSession,
    source,
    old: str = "@example.com",
    new: str = "@hospital-central.org",
    target: str | None = None,
) -> DataFrame:
    """Move emails ending exactly in ``old`` to ``new`` (every occurrence replaced); idempotent."""
    patients = Tables(spark, source)["patients"]
    changed = update_where(
        patients, F.col("email").endswith(old), {"email": F.replace(F.col("email"), F.lit(old), F.lit(new))}
    )
    return _write_one(_store(spark, target, "patients"), "patients", changed, patients.schema)


def cancel_after_icu_admission(
    spark: SparkSession, source, as_of: dt.date = dt.date(2023, 11, 1), target: str | None = None
) -> DataFrame:
    """Cancel scheduled appointments of patients admitted to an intensive care room after as_of minus one month."""
    t = Tables(spark, source)
    cut = F.add_months(F.lit(as_of), -1).cast("timestamp_ntz")
    icu = t["rooms"].filter(F.col("room_type") == ICU_ROOM).select("room_id")
    patients = (
        t["admissions"].filter(F.col("admission_date") > cut).join(icu, "room_id", "left_semi").select("patient_id")
    )
    new = update_by_keys(
        t["appointments"].distinct(), patients, "patient_id", F.col("status") == SCHEDULED, {"status": F.lit(CANCELLED)}
    ).select(*APPOINTMENTS.columns)
    return _write_one(_store(spark, target, "appointments"), APPOINTMENTS.name, new, APPOINTMENTS.schema)


def delete_unreferenced_patients(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Remove patients referenced by neither an appointment nor an admission."""
    t = Tables(spark, source)
    used = t["appointments"].select("patient_id").unionByName(t["admissions"].select("patient_id")).distinct()
    kept = t["patients"].join(used, "patient_id", "left_semi")
    return _write_one(_store(spark, target, "patients"), "patients", kept, t["patients"].schema)


def deactivate_department(
    spark: SparkSession, source, department_id: int = 10, target: str | None = None
) -> DataFrame:
    """Flag one department inactive (its doctors untouched) and list the departments still active."""
    departments = Tables(spark, source)["departments"]
    new = update_where(departments, F.col("department_id") == department_id, {"is_active": F.lit(False)})
    written = _write_one(_store(spark, target, "departments"), "departments", new, departments.schema)
    return written.filter(F.col("is_active") == F.lit(True))


def archive_old_appointments(
    spark: SparkSession,
    source,
    cutoff: dt.datetime = dt.datetime(2023, 4, 1),
    run_at: dt.datetime = DEFAULT_RUN_AT,
    target: str | None = None,
) -> DataFrame:
    """Move completed and cancelled appointments before ``cutoff`` to the archive, stamped ``run_at``.

    The live table and the archive are written in one commit, so both change
    or neither; together they hold each distinct input row exactly once, also
    after further runs into the same ``target``.
    """
    store = _store(spark, target, "archive")
    given = Tables(spark, source)["appointments"]
    appts = materialize(store.over(given, APPOINTMENTS.name, APPOINTMENTS.key, APPOINTMENTS_ARCHIVE.name).distinct())
    moved, live = split(
        appts, (F.col("date_time") < local_ts(cutoff)) & F.col("status").isin(COMPLETED, CANCELLED)
    )
    archive = moved.select(
        "appointment_id", "date_time", "status", "patient_id", "doctor_id", local_ts(run_at).alias("archived_at")
    )
    store.commit(
        {APPOINTMENTS.name: live, APPOINTMENTS_ARCHIVE.name: archive}, mode={APPOINTMENTS_ARCHIVE.name: "append"}
    )
    return store.read(APPOINTMENTS_ARCHIVE.name, APPOINTMENTS_ARCHIVE.schema)


def apply_change_script(spark: SparkSession, source, run_at: dt.datetime = DEFAULT_RUN_AT, target: str | None = None) -> DataFrame:
    """Run all changes in order, each on the tables that the one before left in ``target``.

    Audit, new rooms, room offers, cancellations by building, room rates,
    email domain, cancellations after intensive care, unreferenced patients,
    deletions by building, department 10, archive.  Returns the last status of
    every appointment, and whether it is now live, deleted or archived.
    """
    target = target or scratch_folder(spark, "script")
    given = Tables(spark, source)

    def current() -> dict[str, DataFrame]:
        store = TableStore(spark, target)
        names = ("departments", "doctors", "patients", "rooms", "appointments", "admissions", "room_updates")
        return {n: store.read(n) if store.has(n) else given[n] for n in names}

    audit_cancelled_appointments(spark, current(), run_at=run_at, target=target)
    changes = [insert_new_rooms, upsert_rooms, cancel_by_building, raise_room_rates, rewrite_email_domain]
    for change in (*changes, cancel_after_icu_admission, delete_unreferenced_patients):
        change(spark, current(), target=target)
    before = current()["appointments"]
    deleted = before.join(delete_cancelled_by_building(spark, current(), target=target), "appointment_id", "left_anti")
    deactivate_department(spark, current(), target=target)
    archived = archive_old_appointments(spark, current(), run_at=run_at, target=target)
    ended = {"live": current()["appointments"], "deleted": deleted, "archived": archived}
    live, *others = (rows.select("appointment_id", "status", F.lit(place).alias("place")) for place, rows in ended.items())
    return live.unionByName(others[0]).unionByName(others[1])


#: The column that tells the records of a table apart between two copies.
RECORD_KEYS = {"appointments": "appointment_id", "patients": "patient_id", "departments": "department_id", "rooms": "room_number"}


def changes_between(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], target: str | None = None) -> DataFrame:
    """Records inserted, updated and deleted between two copies of the hospital tables.

    For each table the store at ``target`` gets ``<table>_changes``, the changed
    records with their new values (NULL for deleted ones).  ``keys_left_out`` in
    the store lists keys that several different rows of one copy share.
    """
    tx = TableStore(spark, target or scratch_folder(spark, "snapshots")).begin()
    found = []
    for name, key in RECORD_KEYS.items():
        changed = tx.write(f"{name}_changes", compare_copies(before[name], after[name], key))
        found.append(changed.select(F.lit(name).alias("table_name"), "record_key", "change", "changed_columns"))
    listed = reduce(DataFrame.unionByName, found)
    tx.write("keys_left_out", listed.filter("change = 'ambiguous'").select("table_name", "record_key"))
    tx.commit()
    return listed.filter("change <> 'ambiguous'")
