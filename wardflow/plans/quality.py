"""Data-quality jobs over the six core hospital tables.

The checks report violations of the declared rules (``wardflow.schema``);
``quarantine_appointments`` and ``dedupe_repeated_rows`` also write cleaned
tables.  Every job reads whole tables and deduplicates exact repeated rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import quality as q
from wardflow.operators.runtime import scratch_folder
from wardflow.schema import APPOINTMENTS, CORE_TABLES, SPECS
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables


def _parents(t: Tables) -> dict[str, DataFrame]:
    return {s.name: t[s.name] for s in CORE_TABLES}


def check_not_null(spark: SparkSession, source) -> DataFrame:
    """Every NULL in a required column of the six tables: (table_name, row_key, column_name)."""
    t = Tables(spark, source)
    return q.union_all([q.not_null_violations(t[s.name], s) for s in CORE_TABLES])


def check_unique(spark: SparkSession, source) -> DataFrame:
    """Primary and natural key values held by several distinct rows."""
    t = Tables(spark, source)
    return q.union_all([q.unique_violations(t[s.name], s) for s in CORE_TABLES])


def check_foreign_key(spark: SparkSession, source) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    t = Tables(spark, source)
    parents = _parents(t)
    parts = [q.foreign_key_violations(t[s.name], s, parents) for s in CORE_TABLES]
    return q.union_all([p for p in parts if p is not None])


def check_predicate(spark: SparkSession, source) -> DataFrame:
    """Rows breaking a CHECK rule (domain, range, cross-column); NULL passes."""
    t = Tables(spark, source)
    parts = [q.predicate_violations(t[s.name], s) for s in CORE_TABLES]
    return q.union_all([p for p in parts if p is not None])


def check_types(spark: SparkSession, source) -> DataFrame:
    """Strings longer than their declared length, in characters."""
    t = Tables(spark, source)
    parts = [q.length_violations(t[s.name], s) for s in CORE_TABLES]
    return q.union_all([p for p in parts if p is not None])


def check_restrict_delete(spark: SparkSession, source) -> DataFrame:
    """Inactive departments (is_active false) that doctors still reference, with their doctor count."""
    t = Tables(spark, source)
    return q.restrict_delete_blockers(
        t["departments"], "department_id", F.col("is_active") == F.lit(False), t["doctors"], "department_id"
    ).withColumnRenamed("children", "doctors")


def validate_table(spark: SparkSession, source, table: str = "admissions") -> DataFrame:
    """Each distinct row of ``table`` breaking a rule, with the sorted names of the rules it breaks."""
    t = Tables(spark, source)
    spec = SPECS[table]
    annotated = q.annotate(t[table], spec, _parents(t))
    return annotated.filter(F.size(q.REASONS) > 0).select(spec.key, F.col(q.REASONS).alias("rules"))


def validate_all_tables(spark: SparkSession, source) -> DataFrame:
    """Distinct violating rows per table and rule, over all six tables; unbroken rules are not listed."""
    t = Tables(spark, source)
    parents = _parents(t)
    parts = [
        q.annotate(t[s.name], s, parents)
        .select(F.lit(s.name).alias("table_name"), F.explode(q.REASONS).alias("rule_name"))
        for s in CORE_TABLES
    ]
    return (
        q.union_all(parts)
        .groupBy("table_name", "rule_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    )


def split_appointments(appointments: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Distinct appointment rows with ``accepted`` and sorted ``reasons``."""
    annotated = q.annotate(
        appointments.select(*APPOINTMENTS.columns),
        APPOINTMENTS,
        {"patients": patients, "doctors": doctors},
    )
    # Only these rules decide acceptance of an appointment row.
    kept = {"nn_date_time", "chk_app_status", "fk_app_patient", "fk_app_doctor", "appointments_pkey"}
    reasons = F.filter(F.col(q.REASONS), lambda r: r.isin(*sorted(kept)))
    return annotated.withColumn(q.REASONS, reasons).select(
        *APPOINTMENTS.columns, (F.size(q.REASONS) == 0).alias("accepted"), q.REASONS
    )


def quarantine_appointments(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Split raw appointments into accepted rows and rejected rows with reasons, written together.

    Accepted rows go to the ``appointments`` table and rejected rows, with
    their reasons, to ``appointments_quarantine`` in one commit of the store at
    ``target`` (a new scratch folder when not given).  Returns every distinct
    input row with its decision.
    """
    t = Tables(spark, source)
    store = TableStore(spark, target or scratch_folder(spark, "quarantine"))
    tx = store.begin()
    # Decided once and staged, so both outputs come from the same decisions.
    decided = tx.write("_appointments_decided", split_appointments(t["appointments"], t["patients"], t["doctors"]))
    tx.write(APPOINTMENTS.name, decided.filter("accepted").select(*APPOINTMENTS.columns))
    tx.write(
        "appointments_quarantine",
        decided.filter(~F.col("accepted")).select(
            F.lit("appointments").alias("table_name"), *APPOINTMENTS.columns, q.REASONS
        ),
    )
    tx.commit()
    return decided


def dedupe_repeated_rows(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Drop exact repeated rows from appointments, admissions and appointment_updates.

    Each table is written without repeats (one commit) and the job reports
    rows_in, rows_out and dropped per table.
    """
    t = Tables(spark, source)
    names = ["appointments", "admissions", "appointment_updates"]
    store = TableStore(spark, target or scratch_folder(spark, "dedupe"))
    store.commit({n: t[n].distinct() for n in names})
    stats = []
    for n in names:
        # One pass: group identical rows (NULL equals NULL), count groups and their sizes.
        groups = t[n].groupBy(*t[n].columns).agg(F.count(F.lit(1)).alias("_n"))
        stats.append(
            groups.agg(F.sum("_n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out")).select(
                F.lit(n).alias("table_name"), "rows_in", "rows_out"
            )
        )
    return q.union_all(stats).select(
        "table_name",
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.col("rows_out").cast("bigint"),
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("rows_out")).cast("bigint").alias("dropped"),
    )
