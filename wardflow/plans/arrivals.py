"""Data quality followed as rows arrive: each run checks new rows only, and goes on from the violations still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import local_ts
from wardflow.operators.runtime import default_parallelism, distinct_rows, materialize, scratch_folder
from wardflow.schema import APPOINTMENT_STATUSES
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables

#: The tables whose rows wait for their appointment, and the rule that they break until it arrives.
WAITING = {"appointment_updates": "fk_upd_appointment", "attendance_records": "fk_att_appointment"}
APPOINTMENT_RULES = ("chk_app_status", "fk_app_patient", "fk_app_doctor")


def _broken_rules(t: Tables, appointments: DataFrame) -> DataFrame:
    """One row per appointment row and broken rule; patients and doctors are all there from the start."""
    rules = [F.when(~F.col("status").isin(*APPOINTMENT_STATUSES), F.lit("chk_app_status"))]
    for parent, key, rule in (("patients", "patient_id", "fk_app_patient"), ("doctors", "doctor_id", "fk_app_doctor")):
        known = t[parent].select(key, F.lit(True).alias(f"_{key}")).distinct()
        appointments = appointments.join(known, key, "left")
        rules.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.lit(rule)))
    return appointments.select("appointment_id", "day", F.explode(F.array_compact(F.array(*rules))).alias("rule_name"))


def _total(rows: DataFrame, day: str, name: str) -> DataFrame:
    return rows.groupBy("rule_name", F.col(day).alias("day")).agg(F.sum("violations").alias(name))


def open_violations_by_day(spark: SparkSession, source, until: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Per day and rule: rows that break it at the end of the day, those added on that day, and those resolved.

    Rows arrive on the day of ``recorded_at``.  A status change or attendance
    record breaks its rule until its appointment has arrived.  The store at
    ``target`` keeps the days done and ``open_violations``, the violations still
    open with their appointment and day.  A further run with the same ``target``
    checks only rows that arrived on later days, up to ``until`` (all, if not
    given), so end runs with whole days.
    """
    t = Tables(spark, source)
    store = TableStore(spark, target or scratch_folder(spark, "arrivals"))
    done = store.read("violations_by_day").agg(F.max("day")).first()[0] if store.has("violations_by_day") else None

    def midnight_after(day: dt.date) -> Column:
        return local_ts(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))

    def arrived(name: str) -> DataFrame:
        """Rows of the days that this run adds."""
        rows = t[name].filter("recorded_at IS NOT NULL")
        rows = rows.filter(F.col("recorded_at") >= midnight_after(done)) if done else rows
        rows = rows.filter(F.col("recorded_at") < midnight_after(until)) if until else rows
        return rows.withColumn("day", F.to_date("recorded_at"))

    columns = ["table_name", "rule_name", "appointment_id", "day"]
    new = _broken_rules(t, distinct_rows(arrived("appointments"), "patient_id")).withColumn("table_name", F.lit("appointments")).select(*columns)
    for name, rule in WAITING.items():
        rows = distinct_rows(arrived(name).filter("appointment_id IS NOT NULL")).withColumns({"table_name": F.lit(name), "rule_name": F.lit(rule)})
        new = new.unionByName(rows.select(*columns))
    # Counted before the join, so that one appointment named by very many rows stays one row a day.
    found = new.groupBy(*columns).agg(F.count("*").alias("violations")).withColumn("is_new", F.lit(True))
    if store.has("open_violations"):
        found = found.unionByName(store.read("open_violations").withColumn("is_new", F.lit(False)))

    # Rows of earlier days count as well for new rows that name an appointment already there.
    there = t["appointments"].filter(F.col("recorded_at") < midnight_after(until)) if until else t["appointments"]
    there = there.select("appointment_id", "recorded_at").repartition(default_parallelism(spark), "appointment_id")
    there = there.groupBy("appointment_id").agg(F.to_date(F.min("recorded_at")).alias("_arrived"))
    resolved_on = F.when(F.col("table_name") != "appointments", F.col("_arrived"))
    found = found.join(there, "appointment_id", "left").withColumn("resolved_on", resolved_on).drop("_arrived")
    found = materialize(found.filter("resolved_on IS NULL OR resolved_on > day"))

    days = arrived("appointments").select("day")
    for name in WAITING:
        days = days.unionByName(arrived(name).select("day"))
    rules = [("appointments", r) for r in APPOINTMENT_RULES] + list(WAITING.items())
    every_rule = F.explode(F.array(*(F.struct(F.lit(n).alias("table_name"), F.lit(r).alias("rule_name")) for n, r in rules)))
    listed = days.distinct().select("day", every_rule.alias("_rule")).select("day", "_rule.*")
    before = found.filter("NOT is_new").groupBy("rule_name").agg(F.sum("violations").alias("_before"))
    counts = listed.join(_total(found.filter("is_new"), "day", "added"), ["rule_name", "day"], "left")
    counts = counts.join(_total(found.filter("resolved_on IS NOT NULL"), "resolved_on", "resolved"), ["rule_name", "day"], "left")
    counts = counts.join(before, "rule_name", "left").fillna(0, ["added", "resolved", "_before"])
    so_far = Window.partitionBy("rule_name").orderBy("day")  # one row for each day
    still_open = F.col("_before") + F.sum(F.col("added") - F.col("resolved")).over(so_far)

    tx = store.begin()
    tx.write("open_violations", found.filter("resolved_on IS NULL").select(*columns, "violations"))
    by_day = counts.select("day", "table_name", "rule_name", still_open.alias("violations"), "added", "resolved")
    written = tx.write("violations_by_day", by_day, append=True)
    tx.commit()
    return written
