"""Jobs on what became of appointments: missed visits, status history, and a table for research."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import age_group, age_years, local_ts, month_start, round_money
from wardflow.operators.intervals import previous_in_group
from wardflow.operators.runtime import distinct_rows, materialize, scratch_folder
from wardflow.plans.workflows import latest_changes, merge_latest_status, valid_changes
from wardflow.schema import CANCELLED, COMPLETED
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables


def doctor_no_show_rate(spark: SparkSession, source, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Per doctor: appointments due before ``as_of``, and how many of them the patient missed.

    An appointment was missed if it is neither completed nor cancelled after
    all status changes, and the latest attendance record that says anything
    says that the patient did not come.
    """
    t = Tables(spark, source)
    good, _ = valid_changes(t["appointment_updates"], t["appointments"])
    due = merge_latest_status(t["appointments"], latest_changes(good)).filter(F.col("date_time") < local_ts(as_of))
    absent = (
        t["attendance_records"]
        .filter(F.col("attended").isNotNull())
        .groupBy("appointment_id")
        .agg(F.max(F.struct("recorded_at", "record_id", "attended")).alias("latest"))
        .filter("NOT latest.attended")
        .select("appointment_id", F.lit(True).alias("absent"))
    )
    is_open = ~F.coalesce(F.col("status").isin(COMPLETED, CANCELLED), F.lit(False))
    counts = (
        due.join(absent, "appointment_id", "left")
        .groupBy("doctor_id")
        .agg(F.count("*").alias("n"), F.count_if(is_open & F.col("absent")).alias("missed"))
    )
    n, missed = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n", "missed"))
    rate = F.when(n > 0, round_money(missed.cast("decimal(20,0)") * 100 / n, 2, 5))
    doctors = t["doctors"].select("doctor_id").join(counts, "doctor_id", "left")
    return doctors.select("doctor_id", n.alias("due"), missed.alias("no_shows"), rate.alias("no_show_rate"))


def appointment_status_history(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Which status each appointment held from when to when, by the status change feed.

    One row per period; the last one has no end.  Neighbouring periods differ
    in status.  Predecessors come from global positions, so an appointment
    with very many changes does not end up in one task.
    """
    t = Tables(spark, source)
    good, _ = valid_changes(t["appointment_updates"], t["appointments"])
    at_once = good.groupBy("appointment_id", "changed_at").agg(F.max(F.struct("recorded_at", "status")).alias("last"))
    changes = at_once.select("appointment_id", F.col("changed_at").alias("valid_from"), "last.status")
    before = previous_in_group(changes, ["appointment_id"], [F.col("valid_from")])
    starts = before.filter(~F.col("status").eqNullSafe(F.col("prev_status"))).select(*changes.columns)
    periods = previous_in_group(starts, ["appointment_id"], [F.col("valid_from").desc()])
    history = periods.select("appointment_id", "status", "valid_from", F.col("prev_valid_from").alias("valid_to"))
    tx = TableStore(spark, target or scratch_folder(spark, "history")).begin()
    written = tx.write("appointment_status_history", history)
    tx.commit()
    return written


def deidentified_visits(
    spark: SparkSession, source, k: int = 5, as_of: dt.date = dt.date(2024, 1, 1), secret: str | None = None, target: str | None = None
) -> DataFrame:
    """Appointments for research: patients behind codes, and groups of fewer than ``k`` patients left out.

    A group shares gender, age group, location and month.  Codes are hashes of
    the patient_id with ``secret``, which is drawn anew for each run unless
    given; it is part of the query plan, so keep plans and event logs as safe
    as the patients table.  ``deidentified_visits_summary`` in the store tells
    how many appointments were published and left out.
    """
    t = Tables(spark, source)
    secret = secret or secrets.token_hex(32)
    places = t["doctors"].join(t["departments"], "department_id").select("doctor_id", "location")
    patients = t["patients"].select(
        "patient_id",
        "gender",
        age_group(age_years("birth_date", F.lit(as_of))).alias("age_group"),
    )
    visits = distinct_rows(t["appointments"], "patient_id").join(places, "doctor_id").join(patients, "patient_id")
    visits = visits.withColumn("month", month_start("date_time"))
    group = ["gender", "age_group", "location", "month"]
    groups = materialize(visits.groupBy(*group).agg(F.count_distinct("patient_id").alias("patients"), F.count("*").alias("visits")))
    is_large = F.col("patients") >= k
    # Months, places, genders and age groups are few, so their groups fit in every task.
    large = F.broadcast(groups.filter(is_large).select(*(F.col(c).alias(f"_{c}") for c in group)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    code = F.sha2(F.concat(F.lit(secret), F.lit(":"), F.col("patient_id").cast("string")), 256)

    tx = TableStore(spark, target or scratch_folder(spark, "research")).begin()
    written = tx.write("deidentified_visits", visits.join(large, same, "left_semi").select(code.alias("patient_code"), *group, "status"))
    published, left_out = (F.coalesce(F.sum(F.when(c, F.col("visits"))), F.lit(0)) for c in (is_large, ~is_large))
    tx.write("deidentified_visits_summary", groups.agg(published.alias("published"), left_out.alias("left_out")))
    tx.commit()
    return written
