"""Analytical reports over the hospital tables.

Each report is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a folder of tables or a name-to-DataFrame mapping.  Reports read
whole tables; the row caps the original console queries used for viewing are
dropped, except where the top-k is the report itself.

Plan shape, for scale: fact tables (appointments, admissions) are reduced by
partial aggregation *before* they meet a dimension, so joins see one row per
doctor, patient or room instead of one per event; dimensions are joined by
Spark's size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``) or by
a sort-merge join with adaptive skew splitting; filters sit directly on scanned
columns so Parquet pushdown applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import (
    age_group,
    age_years,
    email_domain,
    format_currency,
    hours_between,
    letter_words,
    local_ts,
    micros_between,
    month_name,
    month_start,
    normalized_email_domain,
    round_money,
    whole_days,
    whole_hours,
)
from wardflow.operators.intervals import overlapping_pairs, previous_in_group
from wardflow.operators.ordering import number_within_groups
from wardflow.operators.runtime import materialize
from wardflow.schema import CANCELLED, COMPLETED, SCHEDULED
from wardflow.sources.tables import Tables


def _t(spark: SparkSession, source) -> Tables:
    return Tables(spark, source)


def completed_per_doctor(appointments: DataFrame) -> DataFrame:
    """Distinct appointments with status exactly 'Completada', counted per doctor_id."""
    return (
        appointments.distinct()
        .filter(F.col("status") == COMPLETED)
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("completed"))
    )


def distinct_stays(admissions: DataFrame) -> DataFrame:
    """Admissions without repeated rows and without their diagnosis, so that long texts are neither read nor shuffled."""
    return admissions.drop("diagnosis").distinct()


def stay_revenue(admissions: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct discharged admissions with a known room, with whole days times the room's daily rate."""
    stays = distinct_stays(admissions).filter(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    return stays.join(rooms.select("room_id", "room_type", "daily_rate"), "room_id").withColumn(
        "revenue", whole_days("admission_date", "discharge_date") * F.col("daily_rate")
    )


def report_department_revenue(spark: SparkSession, source, top: int = 15) -> DataFrame:
    """Top departments by stay revenue of their doctors' discharged admissions.

    Revenue is whole 24-hour periods of each stay times the room's daily rate,
    attributed to the admitting doctor's department; completed appointments are
    counted per department too.  Departments without revenue sort last.
    """
    t = _t(spark, source)
    doctors = t["doctors"].select("doctor_id", "department_id")
    completed = (
        completed_per_doctor(t["appointments"])
        .join(doctors, "doctor_id")
        .groupBy("department_id")
        .agg(F.sum("completed").alias("completed_appointments"))
    )
    revenue = (
        stay_revenue(t["admissions"], t["rooms"])
        .groupBy("doctor_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(doctors, "doctor_id")
        .groupBy("department_id")
        .agg(F.sum("revenue").alias("revenue_value"))
    )
    ranked = (
        t["departments"]
        .join(completed, "department_id", "left")
        .join(revenue, "department_id", "left")
        .orderBy(F.col("revenue_value").desc_nulls_last(), F.col("department_id").asc())
        .limit(top)
    )
    return ranked.select(
        F.col("name").alias("department_name"),
        "location",
        F.coalesce(F.col("completed_appointments"), F.lit(0)).cast("bigint").alias("completed_appointments"),
        format_currency(F.coalesce(F.col("revenue_value"), F.lit(0))).alias("revenue"),
    )


def report_rooms_above_average(spark: SparkSession, source) -> DataFrame:
    """Rooms priced strictly above the exact mean rate of their type (compared as rate * count > sum)."""
    rooms = _t(spark, source)["rooms"]
    per_type = rooms.groupBy(F.col("room_type").alias("_type")).agg(
        F.sum("daily_rate").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return (
        rooms.join(per_type, F.col("room_type").eqNullSafe(F.col("_type")))
        .filter(F.col("daily_rate") * F.col("_n") > F.col("_sum"))
        .select("room_number", "room_type", "daily_rate")
        .orderBy(F.col("room_type"), F.col("daily_rate").desc())
    )


def report_busy_doctors(spark: SparkSession, source, threshold: int = 1700) -> DataFrame:
    """Doctors with more than ``threshold`` completed appointments, busiest first."""
    t = _t(spark, source)
    return (
        completed_per_doctor(t["appointments"])
        .filter(F.col("completed") > threshold)
        .join(t["doctors"], "doctor_id")
        .select("doctor_id", "first_name", "last_name", "license_number", F.col("completed").cast("bigint"))
        .orderBy(F.col("completed").desc(), "doctor_id")
    )


def report_appointment_details(spark: SparkSession, source) -> DataFrame:
    """Every distinct appointment with its patient's and doctor's names; unknown parents drop out."""
    t = _t(spark, source)
    patients = t["patients"].select(
        "patient_id", F.col("first_name").alias("patient_first_name"), F.col("last_name").alias("patient_last_name")
    )
    doctors = t["doctors"].select(
        "doctor_id", F.col("first_name").alias("doctor_first_name"), F.col("last_name").alias("doctor_last_name")
    )
    return (
        t["appointments"]
        .distinct()
        .join(patients, "patient_id")
        .join(doctors, "doctor_id")
        .select(
            "appointment_id",
            "patient_first_name",
            "patient_last_name",
            "date_time",
            "status",
            "doctor_first_name",
            "doctor_last_name",
        )
    )


def report_visit_sequence(spark: SparkSession, source) -> DataFrame:
    """Number each patient's appointments from newest (1) to oldest; ties by appointment_id."""
    t = _t(spark, source)
    patients = t["patients"].select("patient_id", "first_name", "last_name")
    # One join both drops unknown patients and brings the names along through the numbering.
    appts = t["appointments"].distinct().select("appointment_id", "patient_id", "date_time", "status")
    named = appts.join(patients, "patient_id")
    numbered = number_within_groups(
        named, ["patient_id"], [F.col("date_time").desc(), F.col("appointment_id").asc()], "visit_number"
    )
    return numbered.select(
        "appointment_id", "patient_id", "first_name", "last_name", "date_time", "status", "visit_number"
    )


def report_people_directory(spark: SparkSession, source) -> DataFrame:
    """Distinct (first, last, kind) over doctors ('Doctor') and patients ('Paciente'), by last then first name."""
    t = _t(spark, source)
    docs = t["doctors"].select("first_name", "last_name", F.lit("Doctor").alias("person_kind"))
    pats = t["patients"].select("first_name", "last_name", F.lit("Paciente").alias("person_kind"))
    return docs.unionByName(pats).distinct().orderBy("last_name", "first_name", "person_kind")


def report_age_groups(spark: SparkSession, source, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Each patient's completed years at ``as_of`` and its age group."""
    p = _t(spark, source)["patients"]
    age = age_years("birth_date", F.lit(as_of))
    return p.select("patient_id", "first_name", "last_name", "birth_date", age.alias("age")).withColumn(
        "age_group", age_group("age")
    )


def report_monthly_share(
    spark: SparkSession,
    source,
    start: dt.datetime = dt.datetime(2023, 1, 1),
    end: dt.datetime = dt.datetime(2023, 12, 31),
) -> DataFrame:
    """Appointments per month between two inclusive instants, with each month's percent of the total."""
    a = _t(spark, source)["appointments"].distinct().filter(F.col("date_time").between(local_ts(start), local_ts(end)))
    months = a.groupBy(F.month("date_time").alias("month_number"), month_name("date_time").alias("month_name")).agg(
        F.count(F.lit(1)).alias("appointments")
    )
    # At most twelve rows per year reach this window, so a global frame is cheap.
    total = F.sum("appointments").over(Window.partitionBy())
    return months.select(
        F.col("month_number").cast("int"),
        "month_name",
        F.col("appointments").cast("bigint"),
        round_money(F.col("appointments").cast("decimal(20,0)") * 100 / total, 2, 5).alias("percent"),
    ).orderBy("month_number")


def report_email_domains(spark: SparkSession, source) -> DataFrame:
    """Each patient's email and the text after its first '@' (NULL without one)."""
    p = _t(spark, source)["patients"]
    return p.select("patient_id", "email", email_domain("email").alias("domain"))


def top_patients_by_visits(spark: SparkSession, source, top: int = 20) -> DataFrame:
    """The patients with the most distinct appointments, ties by patient_id."""
    t = _t(spark, source)
    visits = t["appointments"].distinct().groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    return (
        visits.join(t["patients"].select("patient_id", "first_name", "last_name"), "patient_id")
        .orderBy(F.col("visits").desc(), F.col("patient_id").asc())
        .limit(top)
        .select("patient_id", "first_name", "last_name", F.col("visits").cast("bigint"))
    )


def people_in_both_roles(spark: SparkSession, source) -> DataFrame:
    """Distinct (first_name, last_name) pairs found among doctors and among patients."""
    t = _t(spark, source)
    docs = t["doctors"].select("first_name", "last_name").dropna()
    pats = t["patients"].select("first_name", "last_name").dropna()
    return docs.intersect(pats)


def patients_without_appointments(spark: SparkSession, source) -> DataFrame:
    """Patients that no appointment refers to."""
    t = _t(spark, source)
    used = t["appointments"].select("patient_id")
    return t["patients"].join(used, "patient_id", "left_anti").select("patient_id", "dni", "first_name", "last_name")


def rank_doctors_by_completed(spark: SparkSession, source) -> DataFrame:
    """Rank doctors within their department by completed appointments (ties share a rank, gaps after)."""
    t = _t(spark, source)
    per_doctor = t["doctors"].select("doctor_id", "department_id").join(
        completed_per_doctor(t["appointments"]), "doctor_id", "left"
    )
    per_doctor = per_doctor.withColumn("completed", F.coalesce(F.col("completed"), F.lit(0)).cast("bigint"))
    # One row per doctor: the window input is the doctor dimension, not a fact table.
    w = Window.partitionBy("department_id").orderBy(F.col("completed").desc())
    return per_doctor.select("doctor_id", "department_id", "completed", F.rank().over(w).cast("int").alias("rank"))


def latest_appointment_per_patient(spark: SparkSession, source) -> DataFrame:
    """Each known patient's appointment with the greatest date_time (then greatest appointment_id)."""
    t = _t(spark, source)
    latest = (
        t["appointments"]
        .groupBy("patient_id")
        .agg(F.max(F.struct("date_time", "appointment_id", "status", "doctor_id")).alias("a"))
        .join(t["patients"].select("patient_id"), "patient_id", "left_semi")
    )
    return latest.select("patient_id", "a.appointment_id", "a.date_time", "a.status", "a.doctor_id")


def doctor_monthly_workload(spark: SparkSession, source) -> DataFrame:
    """Distinct appointments per known doctor and month, split by status."""
    t = _t(spark, source)
    s = F.col("status")
    counts = (
        t["appointments"]
        .distinct()
        .groupBy("doctor_id", month_start("date_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(s == SCHEDULED, 1)).alias("scheduled"),
            F.count(F.when(s == COMPLETED, 1)).alias("completed"),
            F.count(F.when(s == CANCELLED, 1)).alias("cancelled"),
        )
    )
    return counts.join(t["doctors"].select("doctor_id"), "doctor_id", "left_semi").select(
        "doctor_id",
        "month",
        *[F.col(c).cast("bigint") for c in ("total", "scheduled", "completed", "cancelled")],
    )


def department_cancellation_rate(spark: SparkSession, source) -> DataFrame:
    """Per department: distinct appointments, cancelled ones and the cancelled percent."""
    t = _t(spark, source)
    per_doctor = (
        t["appointments"]
        .distinct()
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == CANCELLED, 1)).alias("c"))
    )
    per_dept = (
        per_doctor.join(t["doctors"].select("doctor_id", "department_id"), "doctor_id")
        .groupBy("department_id")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    )
    d = t["departments"].join(per_dept, "department_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("c"), F.lit(0)).cast("bigint")
    rate = F.when(n > 0, round_money(c.cast("decimal(20,0)") * 100 / n, 2, 5))
    return d.select("department_id", "name", n.alias("appointments"), c.alias("cancelled"), rate.alias("cancel_rate"))


def room_type_revenue_by_month(spark: SparkSession, source) -> DataFrame:
    """Stay revenue (whole days times daily rate) per room type and month of discharge."""
    t = _t(spark, source)
    return (
        stay_revenue(t["admissions"], t["rooms"])
        .groupBy("room_type", month_start("discharge_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("stays"), F.sum("revenue").alias("revenue"))
        .select("room_type", "month", F.col("stays").cast("bigint"), F.col("revenue").cast("decimal(30,2)"))
    )


def open_stays_as_of(spark: SparkSession, source, as_of: dt.datetime = dt.datetime(2023, 7, 1, 12, 0)) -> DataFrame:
    """Admissions in progress at ``as_of`` with whole hours stayed so far."""
    t = _t(spark, source)
    at = local_ts(as_of)
    stays = (
        distinct_stays(t["admissions"])
        .filter((F.col("admission_date") <= at) & (F.col("discharge_date").isNull() | (F.col("discharge_date") > at)))
    )
    return stays.join(t["rooms"].select("room_id", "room_type"), "room_id", "left").select(
        "admission_id", "patient_id", "room_id", "room_type", whole_hours("admission_date", at).alias("hours_so_far")
    )


def email_domain_counts(spark: SparkSession, source) -> DataFrame:
    """Patients per normalised email domain (trimmed, lower-cased); no domain counts under NULL."""
    p = _t(spark, source)["patients"]
    return (
        p.groupBy(normalized_email_domain("email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("patients"))
        .select("domain", F.col("patients").cast("bigint"))
    )


def age_group_by_department(spark: SparkSession, source, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Distinct patients with completed appointments per department and age group."""
    t = _t(spark, source)
    seen = (
        t["appointments"]
        .filter(F.col("status") == COMPLETED)
        .select("patient_id", "doctor_id")
        .distinct()
        .join(t["doctors"].select("doctor_id", "department_id"), "doctor_id")
        .join(t["departments"].select("department_id"), "department_id", "left_semi")
        .select("department_id", "patient_id")
        .distinct()
    )
    patients = t["patients"].select("patient_id", age_group(age_years("birth_date", F.lit(as_of))).alias("age_group"))
    return (
        seen.join(patients, "patient_id")
        .groupBy("department_id", "age_group")
        .agg(F.count(F.lit(1)).alias("patients"))
        .select("department_id", "age_group", F.col("patients").cast("bigint"))
    )


def _valid_stays(t: Tables) -> DataFrame:
    stays = distinct_stays(t["admissions"]).filter(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    )
    return stays.join(t["rooms"].select("room_id", "room_type"), "room_id").withColumn(
        "hours", hours_between("admission_date", "discharge_date")
    )


def stay_length_stats(spark: SparkSession, source) -> DataFrame:
    """Stays, mean, min and max stay hours per room type over discharged admissions."""
    return (
        _valid_stays(_t(spark, source))
        .groupBy("room_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("stays"),
            F.avg("hours").alias("mean_hours"),
            F.min("hours").alias("min_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def approx_stay_hours_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of stay hours per room type (values are actual stays; rank error 1/accuracy)."""
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (
        _valid_stays(_t(spark, source))
        .groupBy("room_type")
        .agg(q.alias("q"))
        .select("room_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_patients_per_doctor(spark: SparkSession, source, precision: int = 12) -> DataFrame:
    """Approximate distinct patients per doctor and month; small groups are counted exactly.

    The sketch lists the few values of a small group and only turns into 2 to
    the power of ``precision`` registers (about 1.6% standard error) for a
    large one, so millions of doctor-months aggregate without large buffers.
    """
    a = _t(spark, source)["appointments"]
    return a.groupBy("doctor_id", month_start("date_time").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", precision)).cast("bigint").alias("patients")
    )


def approx_top_diagnosis_words(spark: SparkSession, source, top: int = 20) -> DataFrame:
    """The most frequent diagnosis words, counted once per distinct admission row.

    Counting uses partial aggregation per word, so the counts are exact and
    hot words are combined map-side before the shuffle.
    """
    a = _t(spark, source)["admissions"].distinct().filter(F.col("diagnosis").isNotNull())
    words = a.select(F.explode(letter_words("diagnosis")).alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("admissions"))
        .orderBy(F.col("admissions").desc(), F.col("word").asc())
        .limit(top)
        .select("word", F.col("admissions").cast("bigint"))
    )


def length_of_stay_curves(spark: SparkSession, source, as_of: dt.datetime = dt.datetime(2023, 10, 1)) -> DataFrame:
    """Per room type and number of days: the estimated share of stays that last longer, stays in progress at ``as_of`` included.

    The Kaplan-Meier estimate: a stay in progress counts among those at risk
    for as long as it has lasted so far.  The windows run over one row per room type and length.
    """
    t, now = Tables(spark, source), local_ts(as_of)
    stays = distinct_stays(t["admissions"]).filter((F.col("admission_date") <= now) & F.expr("discharge_date IS NULL OR discharge_date >= admission_date"))
    over = F.coalesce(F.col("discharge_date") <= now, F.lit(False))
    lengths = stays.join(t["rooms"].select("room_id", "room_type"), "room_id").select(
        "room_type", whole_days("admission_date", F.when(over, F.col("discharge_date")).otherwise(now)).alias("day"), over.alias("over")
    )
    counts = lengths.groupBy("room_type", "day").agg(F.count("*").alias("stays"), F.count_if("over").alias("ended"))
    by_day = Window.partitionBy("room_type").orderBy("day")
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(by_day.rowsBetween(0, Window.unboundedFollowing))).filter("ended > 0")
    still_in = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("room_type", "day", "at_risk", "ended", still_in.alias("still_in"))


def late_arrivals_by_day(spark: SparkSession, source) -> DataFrame:
    """Per arrival date of status changes: changes, those over 24 hours late, and the longest delay in hours."""
    u = _t(spark, source)["appointment_updates"].distinct()
    delay_us = micros_between("changed_at", "recorded_at")
    return (
        u.groupBy(F.to_date("recorded_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(delay_us > 24 * 3_600_000_000, 1)).alias("late_changes"),
            F.max(whole_hours("changed_at", "recorded_at")).alias("max_delay_hours"),
        )
        .select("arrival_date", *[F.col(c).cast("bigint") for c in ("changes", "late_changes", "max_delay_hours")])
    )


def consistent_room_totals(
    spark: SparkSession, source, since: dt.datetime = dt.datetime(2023, 1, 1)
) -> DataFrame:
    """Per-room-type and grand totals of daily rates of rooms used by admissions since ``since``.

    The tables are read once, for the totals per type, and the total row is
    made from those, so the type rows always add up to it.  With no admissions the total row is
    still returned, holding NULL and 0.
    """
    t = _t(spark, source)
    used = (
        distinct_stays(t["admissions"])
        .filter(F.col("admission_date") >= local_ts(since))
        .join(t["rooms"].select("room_id", "room_type", "daily_rate"), "room_id")
    )
    per_type = materialize(
        used.groupBy("room_type").agg(F.sum("daily_rate").alias("total_rate"), F.count(F.lit(1)).alias("admissions"))
    )
    total = per_type.agg(F.sum("total_rate").alias("total_rate"), F.coalesce(F.sum("admissions"), F.lit(0)).alias("admissions"))
    levels = per_type.withColumn("is_total", F.lit(False)).unionByName(total.withColumn("is_total", F.lit(True)), allowMissingColumns=True)
    return levels.select("room_type", "is_total", F.col("total_rate").cast("decimal(20,2)"), F.col("admissions").cast("bigint"))


def readmissions_within_30_days(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Admissions starting 0 to ``days`` days after the same patient's previous discharge."""
    a = distinct_stays(_t(spark, source)["admissions"]).filter(F.col("admission_date").isNotNull())
    pairs = previous_in_group(
        a.select("admission_id", "patient_id", "admission_date", "discharge_date"),
        ["patient_id"],
        [F.col("admission_date").asc(), F.col("admission_id").asc()],
    )
    gap_us = micros_between("prev_discharge_date", "admission_date")
    return pairs.filter(
        F.col("prev_discharge_date").isNotNull() & (gap_us >= 0) & (gap_us <= F.lit(days * 86_400_000_000))
    ).select(
        "admission_id",
        "patient_id",
        F.col("prev_admission_id").alias("previous_admission_id"),
        whole_hours("prev_discharge_date", "admission_date").alias("gap_hours"),
    )


def room_double_bookings(spark: SparkSession, source) -> DataFrame:
    """Pairs of admissions holding the same room at overlapping times."""
    a = distinct_stays(_t(spark, source)["admissions"]).filter(F.col("admission_date").isNotNull())
    return overlapping_pairs(a, "admission_id", "room_id", "admission_date", "discharge_date").select(
        F.col("first_id").alias("first_admission_id"),
        F.col("second_id").alias("second_admission_id"),
        "room_id",
        "overlap_start",
    )




def room_occupancy_by_day(spark: SparkSession, source, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Rooms and stays occupying each calendar day, per room type, for capacity planning.

    A distinct admission with a known room occupies [admission_date,
    discharge_date); an open stay runs to the end of ``as_of``, and a stay
    whose discharge is not after its admission occupies nothing.  A day
    counts a stay when the stay holds any instant of it.  One row per day and
    room type with any stay: day, room_type, rooms (distinct rooms occupied)
    and stays.  Work is proportional to the stay-days produced; a busy room
    or day is combined by partial aggregation.
    """
    t = _t(spark, source)
    end_of_as_of = local_ts(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))
    stays = (
        distinct_stays(t["admissions"])
        .filter(F.col("admission_date").isNotNull())
        .withColumn("_end", F.coalesce(F.col("discharge_date"), end_of_as_of))
        .filter(F.col("_end") > F.col("admission_date"))
        .join(t["rooms"].select("room_id", "room_type"), "room_id")
    )
    # The last day held is the day of the last instant before the end.
    last_day = F.when(
        F.to_date("_end").cast("timestamp_ntz") == F.col("_end"), F.date_sub(F.to_date("_end"), 1)
    ).otherwise(F.to_date("_end"))
    days = stays.select(
        "room_id", "room_type", F.explode(F.sequence(F.to_date("admission_date"), last_day)).alias("day")
    )
    return days.groupBy("day", "room_type").agg(
        F.countDistinct("room_id").cast("bigint").alias("rooms"), F.count(F.lit(1)).cast("bigint").alias("stays")
    )


def doctor_weekly_load(spark: SparkSession, source) -> DataFrame:
    """Completed appointments per known doctor and ISO week, against the doctor's mean week.

    Columns: doctor_id, week_start (the Monday), completed, mean_completed
    (over the doctor's weeks with any completed appointment) and
    above_mean_pct = completed * 100 / mean - 100, rounded to 2 decimals.
    """
    t = _t(spark, source)
    weekly = (
        t["appointments"]
        .distinct()
        .filter(F.col("status") == COMPLETED)
        .groupBy("doctor_id", F.date_trunc("week", "date_time").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("completed"))
        .join(t["doctors"].select("doctor_id"), "doctor_id", "left_semi")
    )
    # One row per doctor and week reaches this window, never the appointments themselves.
    mean = F.avg("completed").over(Window.partitionBy("doctor_id"))
    return weekly.select(
        "doctor_id",
        "week_start",
        "completed",
        mean.alias("mean_completed"),
        F.round(F.col("completed") * 100 / mean - 100, 2).alias("above_mean_pct"),
    )


def patient_visit_gaps(spark: SparkSession, source) -> DataFrame:
    """Days between consecutive appointments of each known patient, for follow-up scheduling.

    Over distinct appointment rows of patients in patients, ordered by
    date_time then appointment_id: one row per patient with at least two
    appointments: patient_id, visits, and the mean, shortest and longest gap
    in days (fractional).  Predecessors come from global positions, so a
    patient with a very large share of appointments is still split over tasks.
    """
    t = _t(spark, source)
    appts = (
        t["appointments"]
        .distinct()
        .join(t["patients"].select("patient_id"), "patient_id", "left_semi")
        .select("appointment_id", "patient_id", "date_time")
    )
    pairs = previous_in_group(appts, ["patient_id"], [F.col("date_time").asc(), F.col("appointment_id").asc()])
    gap_days = micros_between("prev_date_time", "date_time").cast("double") / 86_400_000_000
    return (
        pairs.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("visits"),
            F.avg(gap_days).alias("mean_gap_days"),
            F.min(gap_days).alias("min_gap_days"),
            F.max(gap_days).alias("max_gap_days"),
        )
        .filter(F.col("visits") >= 2)
    )
