"""Predictive jobs: cancellation risk and length of stay on Spark ML, and demand for appointments.

Features are built with DataFrame joins (age, calendar parts, department,
diagnosis words), then fitted with
Spark ML pipelines, so training and scoring are distributed like the rest of
the jobs.  Only facts known when an appointment is booked, or when a patient
is admitted, are used as features, and models are tested on later rows than
they were trained on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import age_years, hours_between, letter_words, local_ts
from wardflow.functions.dates import epoch_micros
from wardflow.operators.runtime import materialize
from wardflow.plans.workflows import latest_changes, merge_latest_status, valid_changes
from wardflow.schema import CANCELLED, COMPLETED, SCHEDULED
from wardflow.sources.tables import Tables

#: Doctors are hashed into this many features, however many there are.
DOCTOR_FEATURES = 1 << 12


def appointment_features(t: Tables) -> DataFrame:
    """Distinct appointments with what was known when they were booked, and the status that they have now.

    lead_days (booking to visit, 0 for visits recorded afterwards), hour,
    weekday, month, patient age and gender, and the doctor's department.  The
    status takes in all status changes.
    """
    good, _ = valid_changes(t["appointment_updates"], t["appointments"])
    appts = merge_latest_status(t["appointments"], latest_changes(good))
    patients = t["patients"].select(
        "patient_id", "birth_date", F.coalesce(F.upper(F.trim("gender")), F.lit("?")).alias("gender")
    )
    doctors = t["doctors"].select("doctor_id", F.col("department_id").cast("string").alias("department"))
    return (
        appts.join(patients, "patient_id", "left")
        .join(doctors, "doctor_id", "left")
        .select(
            "appointment_id",
            "patient_id",
            "doctor_id",
            "date_time",
            "recorded_at",
            "status",
            F.greatest(hours_between("recorded_at", "date_time") / 24, F.lit(0.0)).alias("lead_days"),
            F.hour("date_time").cast("double").alias("hour"),
            F.dayofweek("date_time").cast("string").alias("weekday"),
            F.month("date_time").cast("string").alias("month"),
            F.coalesce(age_years("birth_date", F.to_date("date_time")), F.lit(-1)).cast("double").alias("age"),
            F.coalesce("gender", F.lit("?")).alias("gender"),
            F.coalesce("department", F.lit("?")).alias("department"),
        )
    )


def split_by_time(df: DataFrame, moment: str, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The earliest ``share`` of ``df`` by ``moment``, for training, and the rest, to test on."""
    cut = df.agg(F.percentile_approx(epoch_micros(moment), share)).first()[0]
    late = F.coalesce(epoch_micros(moment) > F.lit(cut), F.lit(False))
    return df.filter(~late), df.filter(late)


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols])
    return indexers + [encoder], [f"{c}_oh" for c in cols]


def cancellation_pipeline() -> Pipeline:
    stages, encoded = _categorical(["weekday", "month", "gender", "department"])
    assembler = VectorAssembler(
        inputCols=["lead_days", "hour", "age"] + encoded, outputCol="features"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=30, regParam=0.01)
    return Pipeline(stages=stages + [assembler, lr])


def train_cancellation_model(features: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on past outcomes (completed or cancelled); returns the model and its AUC on the latest bookings."""
    past = features.filter(F.col("status").isin(COMPLETED, CANCELLED)).withColumn(
        "label", (F.col("status") == CANCELLED).cast("double")
    )
    train, test = split_by_time(past, "recorded_at")
    model = cancellation_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, float(auc)


def cancellation_risk_model(spark: SparkSession, source) -> DataFrame:
    """Score scheduled appointments with the probability of being cancelled, learned from past ones.

    Columns: appointment_id, patient_id, doctor_id, date_time,
    cancel_probability and the held-out AUC of the model that scored them.
    """
    # Written once: the indexers and every optimizer pass read the same features.
    features = materialize(appointment_features(Tables(spark, source)))
    model, auc = train_cancellation_model(features)
    scored = model.transform(features.filter(F.col("status") == SCHEDULED))
    return scored.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "date_time",
        vector_to_array("probability")[1].alias("cancel_probability"),
        F.lit(auc).alias("holdout_auc"),
    )


def admission_features(t: Tables) -> DataFrame:
    """Distinct admissions with admission-time features and, when discharged, the stay in hours."""
    adm = t["admissions"].distinct().filter(F.col("admission_date").isNotNull())
    rooms = t["rooms"].select("room_id", "room_type")
    doctors = t["doctors"].select("doctor_id", F.col("department_id").cast("string").alias("department"))
    patients = t["patients"].select("patient_id", "birth_date")
    stay = F.when(
        F.col("discharge_date") >= F.col("admission_date"), hours_between("admission_date", "discharge_date")
    )
    return (
        adm.join(rooms, "room_id", "left")
        .join(doctors, "doctor_id", "left")
        .join(patients, "patient_id", "left")
        .select(
            "admission_id",
            "patient_id",
            "room_id",
            "admission_date",
            "discharge_date",
            F.coalesce("room_type", F.lit("?")).alias("room_type"),
            F.col("doctor_id").cast("string").alias("doctor"),
            F.coalesce("department", F.lit("?")).alias("department"),
            F.coalesce(letter_words("diagnosis"), F.array().cast("array<string>")).alias("words"),
            F.coalesce(age_years("birth_date", F.to_date("admission_date")), F.lit(-1)).cast("double").alias("age"),
            stay.alias("stay_hours"),
        )
    )


def stay_pipeline() -> Pipeline:
    stages, encoded = _categorical(["room_type", "department"])
    doctors = FeatureHasher(inputCols=["doctor"], outputCol="doctor_hash", numFeatures=DOCTOR_FEATURES)
    words = HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << 12)
    assembler = VectorAssembler(inputCols=["age", "word_tf", "doctor_hash"] + encoded, outputCol="features")
    lr = LinearRegression(labelCol="label", featuresCol="features", regParam=0.1, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=stages + [doctors, words, assembler, lr])


def train_stay_model(features: DataFrame) -> tuple[PipelineModel, float]:
    """Fit log stay hours on discharged admissions; returns the model and its RMSE in log hours on the latest ones."""
    done = features.filter(F.col("stay_hours").isNotNull()).withColumn("label", F.log1p("stay_hours"))
    train, test = split_by_time(done, "admission_date")
    model = stay_pipeline().fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(test))
    return model, float(rmse)


def stay_length_model(spark: SparkSession, source) -> DataFrame:
    """Predict the total stay of open admissions from room type, doctor, department, diagnosis words and age.

    Columns: admission_id, patient_id, room_id, admission_date,
    predicted_stay_hours and the held-out RMSE (log hours) of the model.
    """
    features = materialize(admission_features(Tables(spark, source)))
    model, rmse = train_stay_model(features)
    open_stays = features.filter(F.col("discharge_date").isNull())
    return model.transform(open_stays).select(
        "admission_id",
        "patient_id",
        "room_id",
        "admission_date",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_stay_hours"),
        F.lit(rmse).alias("holdout_rmse_log_hours"),
    )


#: Appointments on which the effect of a weekday must rest before it counts half.
WEEKDAY_PRIOR = 200


def appointment_demand_forecast(
    spark: SparkSession, source, as_of: dt.date = dt.date(2023, 11, 1), days: int = 28, history: int = 90
) -> DataFrame:
    """Appointments that each department can expect on each of the ``days`` days from ``as_of`` on.

    Those already booked for the day, plus those that usually come in later.
    The latter are the department's daily mean over the last ``history`` days,
    times the effect of the weekday over all departments, which is drawn
    towards 1 when it rests on few appointments, times the share of past
    appointments that were not yet recorded as many days ahead.  Only rows
    recorded before ``as_of`` count.
    """
    t = Tables(spark, source)
    first, last = as_of - dt.timedelta(days=history), as_of + dt.timedelta(days=days)
    start, now, end = (local_ts(dt.datetime.combine(d, dt.time())) for d in (first, as_of, last))
    known = t["appointments"].filter((F.col("recorded_at") < now) & (F.col("date_time") >= start) & (F.col("date_time") < end))
    day = F.to_date("date_time")
    ahead = F.least(F.greatest(F.datediff(day, F.to_date("recorded_at")), F.lit(0)), F.lit(days))
    known = known.select("appointment_id", "doctor_id", day.alias("day"), ahead.alias("ahead")).distinct()
    departments = t["departments"].select("department_id")
    staff = t["doctors"].select("doctor_id", "department_id").join(departments, "department_id", "left_semi")
    counts = known.groupBy("doctor_id", "day", "ahead").count().join(staff, "doctor_id")
    seen = materialize(counts.groupBy("department_id", "day", "ahead").agg(F.sum("count").alias("n")))
    past = seen.filter(F.col("day") < F.lit(as_of))

    by_weekday = past.groupBy(F.weekday("day").alias("weekday"), "ahead").agg(F.sum("n").alias("n")).collect()  # at most 7 x (days + 1) rows
    total = [sum(r.n for r in by_weekday if r.weekday == w) for w in range(7)]
    length = [sum((first + dt.timedelta(days=k)).weekday() == w for k in range(history)) for w in range(7)]
    usual = sum(total) / history
    effect = F.array(*(F.lit((total[w] + WEEKDAY_PRIOR) / (usual * length[w] + WEEKDAY_PRIOR)) for w in range(7)))
    to_come = F.array(*(F.lit(sum(r.n for r in by_weekday if r.ahead <= k) / sum(total) if usual else 1.0) for k in range(days)))

    means = past.groupBy("department_id").agg((F.sum("n") / history).alias("mean"))
    booked = seen.filter(F.col("day") >= F.lit(as_of)).groupBy("department_id", "day").agg(F.sum("n").alias("booked"))
    dates = F.sequence(F.lit(as_of), F.lit(last - dt.timedelta(days=1)))
    asked = departments.join(means, "department_id", "left").withColumn("day", F.explode(dates)).join(booked, ["department_id", "day"], "left")
    later = F.coalesce("mean", F.lit(0.0)) * effect[F.weekday("day")] * to_come[F.datediff("day", F.lit(as_of))]
    return asked.select("department_id", "day", (F.coalesce("booked", F.lit(0)) + later).alias("expected"))
