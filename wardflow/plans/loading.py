"""Loading jobs: validated bulk loads, CSV exchange, appends, reloads and keys.

Loads read every table with its declared schema and validate the declared
rules before anything becomes visible.  Tables are written parents first (the
foreign-key order of ``wardflow.schema.load_order``), and a whole load is
published by one commit of a ``TableStore``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions import local_ts
from wardflow.operators import quality as q
from wardflow.operators.keys import assign_serial_keys, next_key, with_defaults
from wardflow.operators.runtime import materialize, scratch_folder
from wardflow.schema import APPOINTMENTS, DEPENDENT_TABLES, SPECS, load_order
from wardflow.sources.csv import read_csv, write_csv
from wardflow.sources.store import TableStore, Transaction
from wardflow.sources.tables import Tables

REJECTED = "rejected_rows"


class LoadRejected(Exception):
    """An all-or-nothing load found violations; nothing was written."""


def _store(spark: SparkSession, target: str | None, name: str) -> TableStore:
    return TableStore(spark, target or scratch_folder(spark, name))


def validate_load(
    spark: SparkSession, source, tx: Transaction | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Validate the six tables parents first; returns (accepted, decided) per table.

    ``decided`` holds each distinct row with its ``reasons``.  A row is
    rejected when it breaks a rule of its own table, shares a key value with a
    different row, or references a parent row that is missing or rejected.
    With ``tx`` the accepted rows are staged table by table, and children are
    checked against the staged parents; otherwise each level is checkpointed.
    """
    t = Tables(spark, source)
    accepted: dict[str, DataFrame] = {}
    decided: dict[str, DataFrame] = {}
    for name in load_order():
        spec = SPECS[name]
        annotated = q.annotate(t[name], spec, accepted)
        annotated = tx.write(f"_decided_{name}", annotated) if tx else materialize(annotated)
        ok = annotated.filter(F.size(q.REASONS) == 0).select(*spec.columns)
        accepted[name] = tx.write(name, ok) if tx else ok
        decided[name] = annotated
    return accepted, decided


def _rejected_rows(decided: dict[str, DataFrame]) -> DataFrame:
    return q.union_all(
        [
            df.filter(F.size(q.REASONS) > 0).select(
                F.lit(name).alias("table_name"),
                F.col(SPECS[name].key).cast("bigint").alias("row_key"),
                F.col(q.REASONS).alias("rules"),
            )
            for name, df in decided.items()
        ]
    )


def load_hospital_tables(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load the six tables with declared schemas; write accepted rows and quarantine rejected ones.

    Returns one row per table: rows_read (every input row), rows_accepted
    (distinct rows written) and rows_rejected (distinct rows quarantined).
    """
    t = Tables(spark, source)
    store = _store(spark, target, "load")
    tx = store.begin()
    _, decided = validate_load(spark, source, tx)
    tx.write(REJECTED, _rejected_rows(decided))
    tx.commit()
    zero = F.lit(0).cast("bigint")
    parts = []
    for name in load_order():
        parts.append(t[name].select(F.lit(name).alias("table_name"), F.lit(1).cast("bigint").alias("r"), zero.alias("a"), zero.alias("x")))
        ok = F.size(q.REASONS) == 0
        parts.append(
            decided[name].select(
                F.lit(name).alias("table_name"),
                zero.alias("r"),
                F.when(ok, 1).otherwise(0).cast("bigint").alias("a"),
                F.when(ok, 0).otherwise(1).cast("bigint").alias("x"),
            )
        )
    return (
        q.union_all(parts)
        .groupBy("table_name")
        .agg(
            F.sum("r").cast("bigint").alias("rows_read"),
            F.sum("a").cast("bigint").alias("rows_accepted"),
            F.sum("x").cast("bigint").alias("rows_rejected"),
        )
    )


def load_all_or_nothing(spark: SparkSession, source, target: str | None = None, strict: bool = False) -> DataFrame:
    """Write all six tables only if no row breaks a rule; otherwise write nothing.

    Validation runs before any write.  The result lists each table with
    status 'written' or 'rolled_back' and its number of violating rows;
    ``strict`` raises ``LoadRejected`` after a roll-back instead of returning.
    """
    accepted, decided = validate_load(spark, source)
    counts = q.union_all(
        [
            df.agg(F.count(F.when(F.size(q.REASONS) > 0, 1)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.col("violations").cast("bigint")
            )
            for name, df in decided.items()
        ]
    )
    counts = counts.cache()
    total = counts.agg(F.sum("violations")).first()[0] or 0
    if total == 0:
        store = _store(spark, target, "load")
        t = Tables(spark, source)
        store.commit({name: t[name].distinct() for name in load_order()})
        status = "written"
    else:
        status = "rolled_back"
        if strict:
            raise LoadRejected(f"{total} violating rows; nothing written")
    return counts.select("table_name", F.lit(status).alias("status"), "violations")


def csv_export(spark: SparkSession, source, table: str = "admissions", target: str | None = None) -> DataFrame:
    """Write ``table`` as headerless CSV ready for bulk loading and return the files read back."""
    df = Tables(spark, source)[table]
    folder = f"{target or scratch_folder(spark, 'csv')}/{table}"
    write_csv(df, folder)
    return read_csv(spark, folder, SPECS[table].schema if table in SPECS else df.schema)


def csv_bulk_load(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Load headerless CSV files into ``table``'s declared columns; a malformed line fails the whole load.

    The files are parsed in full before anything is written, so a failure
    leaves the target untouched.
    """
    spec = SPECS[table]
    rows = read_csv(spark, folder, spec.schema)
    store = _store(spark, target, "csv-load")
    tx = store.begin()
    loaded = tx.write(table, rows)
    tx.commit()
    return loaded


def load_csv_columns(
    spark: SparkSession, source, folder: str, table: str, columns: list[str], target: str | None = None
) -> DataFrame:
    """Append headerless CSV files that hold only ``columns`` of ``table``; returns the new rows.

    Columns that the files lack get new keys and declared defaults; a NULL in
    a file stays NULL.  Keys go on from, and parents are looked up in, ``source``
    and what ``target`` holds already.  A line that does not convert, or a row that breaks a declared rule, fails
    the load before anything is written.
    """
    spec, t, store = SPECS[table], Tables(spark, source), _store(spark, target, "csv-load")
    stored, *parents = (store.over(t[n], n, SPECS[n].key) for n in (table, *(fk.parent for fk in spec.foreign_keys)))
    types = {f.name: f for f in spec.schema.fields}
    rows = with_defaults(read_csv(spark, folder, T.StructType([types[c] for c in columns])), spec)
    if spec.key not in columns:
        rows = assign_serial_keys(rows, [F.col(c) for c in columns], spec.key, next_key(stored, spec.key))
    rows = rows.withColumns({c: F.lit(None).cast(f.dataType) for c, f in types.items() if c not in rows.columns})
    checked = materialize(q.annotate(rows.select(*spec.columns), spec, {fk.parent: p for fk, p in zip(spec.foreign_keys, parents)}))
    bad = checked.filter(F.size(q.REASONS) > 0).count()
    bad += sum(q.conflicts_with_stored(checked, stored, c).count() for c in (spec.key, *spec.unique) if c in columns)
    if bad:
        raise LoadRejected(f"{bad} rows or keys of {table} break a rule; nothing written")
    new = checked.select(*spec.columns)
    store.commit({table: new}, mode={table: "append"})
    return new


def append_batch(spark: SparkSession, store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``table`` in one write: new files only, stored files are not rewritten."""
    store.commit({table: batch}, mode={table: "append"})
    return store.read(table, batch.schema)


def truncate_reload(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Replace the six tables by the given rows (repeats once), empty their dependants, restart keys.

    Tables are written parents before children in one commit, together with
    the key counters, which restart after each reloaded table's largest key.
    Returns the rows stored per table, dependants included.
    """
    t = Tables(spark, source)
    store = _store(spark, target, "reload")
    tx = store.begin()
    stored: dict[str, DataFrame] = {}
    for name in load_order():
        stored[name] = tx.write(name, t[name].distinct())
    for spec in DEPENDENT_TABLES:
        stored[spec.name] = tx.write(spec.name, spark.createDataFrame([], spec.schema))
    counters = q.union_all(
        [
            df.agg((F.coalesce(F.max(SPECS[n].key), F.lit(0)) + 1).cast("bigint").alias("next_key")).select(
                F.lit(n).alias("table_name"), "next_key"
            )
            for n, df in stored.items()
        ]
    )
    tx.write("_key_counters", counters)
    tx.commit()
    return q.union_all(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
            for n, df in stored.items()
        ]
    )


def assign_patient_keys(spark: SparkSession, source) -> DataFrame:
    """Give each intake request a new patient_id after the largest stored one, in arrival order.

    Requests are ordered by received_at, then request_id; ids rise by one
    without gaps and do not depend on how the data is split.
    """
    t = Tables(spark, source)
    requests = t["intake_requests"].select("request_id", "dni", "received_at")
    keyed = assign_serial_keys(
        requests, [F.col("received_at"), F.col("request_id")], "patient_id", next_key(t["patients"], "patient_id")
    )
    return keyed.select("request_id", "dni", "patient_id")


def booked_appointments(intake_requests: DataFrame) -> DataFrame:
    """The batch of first appointments booked by intake requests, without a status column."""
    return intake_requests.select("request_id", F.col("appointment_time").alias("date_time"), "doctor_id")


def apply_defaults(spark: SparkSession, source) -> DataFrame:
    """New appointments from intake requests with the declared defaults filled into omitted columns."""
    batch = booked_appointments(Tables(spark, source)["intake_requests"])
    return with_defaults(batch, APPOINTMENTS).select("request_id", "date_time", "doctor_id", "status")


HIGH_WATER = "_high_water"
BASE = "appointments_base"
DELTA = "appointments_delta"


def _latest_per_id(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("appointment_id").agg(
        F.max(F.struct("recorded_at", "date_time", "status", "patient_id", "doctor_id")).alias("r")
    )
    return latest.select("appointment_id", "r.date_time", "r.status", "r.patient_id", "r.doctor_id", "r.recorded_at")


def incremental_table(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stored appointments: the compacted base with every loaded delta upserted by appointment_id.

    Only rows whose id occurs in a delta are regrouped; the rest of the base
    passes through an anti join against the (small) set of changed ids.
    """
    schema = APPOINTMENTS.schema
    base = store.read(BASE, schema) if store.has(BASE) else spark.createDataFrame([], schema)
    if not store.has(DELTA):
        return base
    delta = store.read(DELTA, schema)
    changed = delta.select("appointment_id").distinct()
    untouched = base.join(changed, "appointment_id", "left_anti")
    merged = _latest_per_id(base.join(changed, "appointment_id", "left_semi").unionByName(delta))
    return untouched.unionByName(merged.select(*APPOINTMENTS.columns))


def incremental_load(
    spark: SparkSession, rows: DataFrame, store: TableStore, bound: dt.datetime, compact_every: int = 12
) -> DataFrame:
    """Load rows recorded after the stored high-water mark and at most ``bound``; upsert by appointment_id.

    A run appends only its new rows to the delta and moves the mark to the
    latest of them, so rows that reach the source later are still loaded.  Both
    are one commit, so a stopped run leaves the previous state and a rerun of the same
    bound finds nothing new.  Every ``compact_every`` runs the deltas are
    folded into the base.  Per appointment the row with the greatest
    recorded_at wins.
    """
    mark = store.read(HIGH_WATER).agg(F.max("recorded_at")).first()[0] if store.has(HIGH_WATER) else None
    if mark is not None and mark >= bound:
        return incremental_table(spark, store)
    window = F.col("recorded_at") <= local_ts(bound)
    if mark is not None:
        window = window & (F.col("recorded_at") > local_ts(mark))
    fresh = rows.filter(window).select(*APPOINTMENTS.columns)
    latest = fresh.agg(F.max("recorded_at")).first()[0]
    if latest is None:
        return incremental_table(spark, store)
    new_mark = spark.createDataFrame([(latest,)], "recorded_at timestamp_ntz")
    store.commit({DELTA: fresh, HIGH_WATER: new_mark}, mode={DELTA: "append"})
    if len(store.parts(DELTA, store.version_of(DELTA))) >= compact_every:
        compact_incremental(spark, store)
    return incremental_table(spark, store)


def compact_incremental(spark: SparkSession, store: TableStore) -> None:
    """Fold the loaded deltas into a new base and start an empty delta, in one commit."""
    table = incremental_table(spark, store)
    store.commit({BASE: table, DELTA: spark.createDataFrame([], APPOINTMENTS.schema)})


def period_bounds(rows: DataFrame, months: int = 3, column: str = "recorded_at") -> list[dt.datetime]:
    """Bounds of a backfill in steps of ``months`` calendar months, the last one the greatest ``column``."""
    lo, hi = rows.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return []
    bounds = []
    y, m = lo.year, lo.month
    while True:
        m += months
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
        b = dt.datetime(y, m, 1)
        if b > hi:
            bounds.append(hi)
            return bounds
        bounds.append(b)


def incremental_appointment_load(
    spark: SparkSession,
    source,
    bounds: list[dt.datetime] | None = None,
    months: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Backfill appointments with the incremental load in steps of ``months``; returns the final stored table."""
    rows = Tables(spark, source)["appointments"]
    store = _store(spark, target, "incremental")
    out = None
    for bound in bounds or period_bounds(rows, months):
        out = incremental_load(spark, rows, store, bound)
    return out if out is not None else rows.limit(0)


__all__ = [
    "LoadRejected",
    "append_batch",
    "apply_defaults",
    "assign_patient_keys",
    "csv_bulk_load",
    "csv_export",
    "incremental_appointment_load",
    "incremental_load",
    "load_all_or_nothing",
    "load_hospital_tables",
    "truncate_reload",
]
