"""Repeatable synthetic hospital data, generated on the executors.

Every value is drawn from a hash of (seed, column, row id), so the data is
the same however it is partitioned, and any row can be produced
independently of the others.  Sizes come from a named profile (small, medium,
large; an unknown name means small) or from explicit counts, and foreign keys
always point at generated parents, so the output passes every declared rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import local_ts
from wardflow.plans.quality import validate_all_tables
from wardflow.schema import APPOINTMENT_STATUSES, GENDERS, ROOM_TYPES, SPECS, load_order
from wardflow.sources.tables import Tables

# Row counts of the three standard sizes.
PROFILES: dict[str, dict[str, int]] = {
    "small": {"departments": 10, "rooms": 20, "doctors": 15, "patients": 50, "appointments": 100, "admissions": 30},
    "medium": {"departments": 20, "rooms": 100, "doctors": 50, "patients": 5000, "appointments": 15000, "admissions": 2000},
    "large": {
        "departments": 50,
        "rooms": 500,
        "doctors": 200,
        "patients": 100000,
        "appointments": 1000000,
        "admissions": 200000,
    },
}

# Invented name parts and specialties for generated rows.
FIRST_NAMES = ["Ana", "Luis", "Marta", "Jorge", "Elena", "Raúl", "Sofía", "Pablo", "Lucía", "Diego", "Carmen", "Tomás"]
LAST_NAMES = ["García", "López", "Martínez", "Sánchez", "Pérez", "Gómez", "Ruiz", "Díaz", "Moreno", "Muñoz", "Álvarez", "Romero"]
SPECIALTIES = ["Cardiología", "Neurología", "Oncología", "Pediatría", "Traumatología", "Dermatología", "Urología", "Geriatría"]
DIAGNOSIS_WORDS = ["dolor", "agudo", "crónico", "fiebre", "fractura", "control", "infección", "leve", "severo", "reposo"]

#: A task makes so many rows at most, unless the caller sets the number of tasks.
ROWS_PER_TASK = 250_000

START = dt.datetime(2023, 1, 1, 8, 0)
MINUTES_PER_YEAR = 525600


def _draw(seed: int, column: str, *ids: Column) -> Column:
    """A non-negative 64-bit draw fixed by (seed, column, ids)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(column), *ids) % F.lit(1 << 62))


def _pick(words: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (draw % len(words) + 1).cast("int"))


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    partitions = partitions or max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "_id")


def departments(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Unique names, five buildings in rotation, all active."""
    i = F.col("_id")
    return _ids(spark, n, partitions).select(
        i.alias("department_id"),
        F.concat(_pick(SPECIALTIES, i - 1), F.lit(" "), i.cast("string")).alias("name"),
        F.concat(F.lit("Edificio "), F.char(F.lit(65) + (i - 1) % 5)).alias("location"),
        F.lit(True).alias("is_active"),
    )


def rooms(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Numbers from H-100 upward, a uniform type and a daily rate of 50.00 to 500.00."""
    i = F.col("_id")
    cents = F.lit(5000) + _draw(seed, "rate", i) % 45001
    return _ids(spark, n, partitions).select(
        i.alias("room_id"),
        F.concat(F.lit("H-"), (i + 99).cast("string")).alias("room_number"),
        _pick(list(ROOM_TYPES), _draw(seed, "room_type", i)).alias("room_type"),
        (cents / 100).cast("decimal(10,2)").alias("daily_rate"),
    )


def doctors(spark: SparkSession, n: int, n_departments: int, seed: int, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    """Names, unique licence numbers, hired within ten years, a random department."""
    i = F.col("_id")
    licence = F.concat(F.lit("LIC-"), (i + 9999).cast("string"))
    return _ids(spark, n, partitions).select(
        i.alias("doctor_id"),
        _pick(FIRST_NAMES, _draw(seed, "doc_first", i)).alias("first_name"),
        _pick(LAST_NAMES, _draw(seed, "doc_last", i)).alias("last_name"),
        licence.alias("license_number"),
        F.date_sub(F.lit(as_of), (_draw(seed, "hired", i) % 3650).cast("int")).alias("hire_date"),
        (_draw(seed, "doc_dept", i) % n_departments + 1).alias("department_id"),
    )


def patients(spark: SparkSession, n: int, seed: int, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    """National IDs from DNI-10000 upward, a birth date, alternating M and F, an email from name and index."""
    i = F.col("_id")
    first = _pick(FIRST_NAMES, _draw(seed, "pat_first", i))
    last = _pick(LAST_NAMES, _draw(seed, "pat_last", i))
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@example.com"))
    return _ids(spark, n, partitions).select(
        i.alias("patient_id"),
        F.concat(F.lit("DNI-"), (i + 9999).cast("string")).alias("dni"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.date_sub(F.lit(as_of), (_draw(seed, "born", i) % 32850).cast("int")).alias("birth_date"),
        F.when(i % 2 == 1, F.lit(GENDERS[0])).otherwise(F.lit(GENDERS[1])).alias("gender"),
        email.alias("email"),
    )


def appointments(spark: SparkSession, n: int, n_patients: int, n_doctors: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Random patient, doctor and status, within one year of minutes from 2023-01-01 08:00."""
    i = F.col("_id")
    when = local_ts(START) + F.make_dt_interval(mins=(_draw(seed, "appt_time", i) % MINUTES_PER_YEAR).cast("int"))
    booked = when - F.make_dt_interval(days=(_draw(seed, "appt_lead", i) % 30).cast("int"))
    return _ids(spark, n, partitions).select(
        i.alias("appointment_id"),
        when.alias("date_time"),
        _pick(list(APPOINTMENT_STATUSES), _draw(seed, "status", i)).alias("status"),
        (_draw(seed, "appt_patient", i) % n_patients + 1).alias("patient_id"),
        (_draw(seed, "appt_doctor", i) % n_doctors + 1).alias("doctor_id"),
        booked.alias("recorded_at"),
    )


def admissions(
    spark: SparkSession, n: int, n_patients: int, n_rooms: int, n_doctors: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Three random parents; admitted on day 0 to 300; a stay of 1 to 15 days; a sentence as diagnosis."""
    i = F.col("_id")
    start = local_ts(START) + F.make_dt_interval(days=(_draw(seed, "adm_day", i) % 301).cast("int"))
    end = start + F.make_dt_interval(days=(_draw(seed, "adm_stay", i) % 15 + 1).cast("int"))
    words = F.transform(
        F.sequence(F.lit(1), (_draw(seed, "dx_len", i) % 6 + 3).cast("int")),
        lambda k: _pick(DIAGNOSIS_WORDS, _draw(seed, "dx", i, k)),
    )
    return _ids(spark, n, partitions).select(
        i.alias("admission_id"),
        start.alias("admission_date"),
        end.alias("discharge_date"),
        F.initcap(F.concat_ws(" ", words)).alias("diagnosis"),
        (_draw(seed, "adm_patient", i) % n_patients + 1).alias("patient_id"),
        (_draw(seed, "adm_room", i) % n_rooms + 1).alias("room_id"),
        (_draw(seed, "adm_doctor", i) % n_doctors + 1).alias("doctor_id"),
    )


def generate_dataset(
    spark: SparkSession,
    profile: str | Mapping[str, int] = "small",
    seed: int = 42,
    as_of: dt.date = dt.date(2024, 1, 1),
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """The six hospital tables at a profile's sizes (a name or explicit counts), parents first.

    ``partitions`` sets how many tasks generate each table; it never changes the rows.
    """
    counts = dict(profile) if isinstance(profile, Mapping) else PROFILES.get(profile, PROFILES["small"])
    c = {k: max(int(counts.get(k, 0)), 0) for k in PROFILES["small"]}
    for parent in ("departments", "rooms", "doctors", "patients"):
        c[parent] = max(c[parent], 1)
    built = {
        "departments": departments(spark, c["departments"], seed, partitions),
        "rooms": rooms(spark, c["rooms"], seed, partitions),
        "patients": patients(spark, c["patients"], seed, as_of, partitions),
        "doctors": doctors(spark, c["doctors"], c["departments"], seed, as_of, partitions),
        "appointments": appointments(spark, c["appointments"], c["patients"], c["doctors"], seed, partitions),
        "admissions": admissions(spark, c["admissions"], c["patients"], c["rooms"], c["doctors"], seed, partitions),
    }
    return {name: built[name].select(*[F.col(f.name).cast(f.dataType) for f in SPECS[name].schema.fields]) for name in load_order()}


def synthetic_hospital_data(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Generate a clean copy of the six tables at the sizes of ``source`` and validate it.

    Returns one row per table: table_name, rows generated and violations (the
    distinct rows breaking any declared rule, expected 0).
    """
    t = Tables(spark, source)
    counts = {name: t[name].count() for name in load_order()}
    data = generate_dataset(spark, counts, seed)
    broken = validate_all_tables(spark, data).groupBy("table_name").agg(F.sum("violations").alias("violations"))
    sizes = None
    for name, df in data.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = part if sizes is None else sizes.unionByName(part)
    return sizes.join(broken, "table_name", "left").select(
        "table_name", "rows", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
