"""Jobs for planning staff and care: lasting changes of demand, and the ways of patients through departments."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.runtime import materialize
from wardflow.operators.sequences import frequent_sequences
from wardflow.schema import COMPLETED
from wardflow.sources.tables import Tables

#: Days that a level of demand must last, and the cost of a further period in units of ln(days) * daily mean.
LEAST_DAYS = 14
PERIOD_COST = 3.0


def cheapest_split(counts: np.ndarray, least: int, period_cost: float) -> list[int]:
    """Where the periods of the cheapest split of ``counts`` start.

    A split costs the squared differences from the mean of each period, plus
    ``period_cost`` for each period after the first; periods have ``least``
    values or more, unless there are fewer in all.  The result is exact; the
    work grows with the square of the number of values.
    """
    values = counts - counts.mean()
    sums, squares = (np.r_[0.0, np.cumsum(v)] for v in (values, values**2))
    cost = np.full(len(values) + 1, np.inf)
    cost[0] = -period_cost  # the first period is free
    start_of = np.zeros(len(cost), int)
    for end in range(min(least, len(values)), len(cost)):
        starts = np.arange(max(end - least, 0) + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + period_cost
        start_of[end] = total.argmin()
        cost[end] = total[start_of[end]]
    found = [int(start_of[-1])]
    while found[-1]:
        found.append(int(start_of[found[-1]]))
    return found[::-1]


def _shifts(first: pd.Timestamp, days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[(pd.to_datetime(rows["day"]) - first).dt.days] = rows["n"]
        starts = cheapest_split(counts, LEAST_DAYS, PERIOD_COST * math.log(days) * counts.mean())
        means = [part.mean() for part in np.split(counts, starts[1:])]
        dates = pd.Series([(first + pd.Timedelta(days=s)).date() for s in starts[1:]], dtype=object)
        return pd.DataFrame({"department_id": rows["department_id"].iloc[0], "day": dates, "mean_before": means[:-1], "mean_after": means[1:]})

    return run


def demand_shifts(spark: SparkSession, source) -> DataFrame:
    """Days on which the level of a department's daily appointments changed lastingly, with the means before and after.

    Appointments are counted by day in Spark; a task then splits the series of
    one department, which has one number for each date.
    """
    t = Tables(spark, source)
    staff = t["doctors"].select("doctor_id", "department_id").join(t["departments"], "department_id", "left_semi")
    by_doctor = t["appointments"].distinct().groupBy("doctor_id", F.to_date("date_time").alias("day")).count()
    daily = by_doctor.filter("day IS NOT NULL").join(staff, "doctor_id").groupBy("department_id", "day").agg(F.sum("count").alias("n"))
    daily = materialize(daily)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0
    schema = "department_id bigint, day date, mean_before double, mean_after double"
    return daily.groupBy("department_id").applyInPandas(_shifts(pd.Timestamp(first), days), schema)


def frequent_care_paths(spark: SparkSession, source, min_share: float = 0.01) -> DataFrame:
    """Sequences of departments that at least ``min_share`` of the patients, and at least two, pass through in this order.

    Completed appointments count, and other departments may come in between.
    """
    t = Tables(spark, source)
    staff = t["doctors"].select("doctor_id", "department_id").join(t["departments"], "department_id", "left_semi")
    visits = t["appointments"].filter(F.col("status") == COMPLETED).distinct().join(staff, "doctor_id")
    paths = frequent_sequences(visits, "patient_id", "department_id", [F.col("date_time").asc(), F.col("appointment_id").asc()], min_share)
    return paths.withColumnRenamed("followers", "patients")
