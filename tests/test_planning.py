"""Demand shifts against every possible split, and care paths against counting each path in every history."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import duckdb_over
from wardflow.plans import planning

COMPLETED_VISITS = """
SELECT patient_id, department_id FROM (SELECT DISTINCT * FROM appointments) a
JOIN doctors USING (doctor_id) JOIN departments USING (department_id)
WHERE status = 'Completada' ORDER BY patient_id, date_time, appointment_id
"""


def split_cost(counts, starts, period_cost):
    parts = np.split(np.array(counts, float), starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + period_cost * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(8))
def test_no_split_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    counts = np.r_[rng.poisson(4, 6), rng.poisson(9, 7)]
    options = [[0, *cut] for k in range(5) for cut in itertools.combinations(range(1, 13), k)]
    options = [o for o in options if min(np.diff([*o, 13])) >= 3]
    for period_cost in (0.5, 5.0, 40.0):
        found = planning.cheapest_split(counts, 3, period_cost)
        assert found in options
        assert math.isclose(split_cost(counts, found, period_cost), min(split_cost(counts, o, period_cost) for o in options))


def test_short_and_flat_series_stay_whole():
    assert planning.cheapest_split(np.array([1.0, 90.0]), 14, 1.0) == [0]
    assert planning.cheapest_split(np.full(100, 7.0), 14, 0.1) == [0]


def hospital(spark, visits):
    """Tables with one doctor for each department; ``visits`` holds (patient, department, time)."""
    numbered = [(k, at, "Completada", p, d, at) for k, (p, d, at) in enumerate(visits)]
    departments = sorted({d for _, d, _ in visits})
    day = dt.date(2020, 1, 1)
    return {
        "appointments": spark.createDataFrame(
            numbered + numbered[:3],
            "appointment_id long, date_time timestamp_ntz, status string, patient_id long, doctor_id long, recorded_at timestamp_ntz",
        ),
        "doctors": spark.createDataFrame(
            [(d, "A", "B", f"LIC-{d}", day, d) for d in departments],
            "doctor_id long, first_name string, last_name string, license_number string, hire_date date, department_id long",
        ),
        "departments": spark.createDataFrame(
            [(d, f"D{d}", "Edificio A", True) for d in departments], "department_id long, name string, location string, is_active boolean"
        ),
    }


def test_planted_shift_is_found_and_a_flat_series_has_none(spark):
    start = dt.datetime(2023, 1, 1, 9)
    visits = [(1, 1, start + dt.timedelta(days=d, minutes=k)) for d in range(80) for k in range(4 if d < 50 else 12)]
    visits += [(2, 2, start + dt.timedelta(days=d, minutes=k)) for d in range(80) for k in range(5)]
    rows = planning.demand_shifts(spark, hospital(spark, visits)).collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2023, 2, 20), 4.0, 12.0)]


def test_shifts_of_no_appointments(spark):
    tables = hospital(spark, [(1, 1, dt.datetime(2023, 1, 1))])
    tables["appointments"] = tables["appointments"].limit(0)
    assert planning.demand_shifts(spark, tables).count() == 0
    assert planning.frequent_care_paths(spark, tables).count() == 0


def follows(history, path):
    rest = iter(history)
    return all(step in rest for step in path)


def paths_by_counting(histories, min_share):
    """Each path is counted in every history; only paths that enough patients follow are made longer."""
    found, departments = {}, sorted({d for h in histories for d in h})
    paths = [(d,) for d in departments]
    while paths:
        longer = {p + (d,): 0 for p in paths for d in departments}
        for p in longer:
            longer[p] = sum(follows(h, p) for h in histories)
        paths = [p for p, n in longer.items() if n >= 2 and n >= min_share * len(histories)]
        found |= {p: longer[p] for p in paths}
    return found


def paths_of(df):
    rows = df.collect()
    assert len({tuple(r.path) for r in rows}) == len(rows)
    return {tuple(r.path): r.patients for r in rows}


def test_paths_with_returns_and_one_long_history(spark):
    rng = np.random.default_rng(5)
    histories = [rng.integers(1, 5, rng.integers(1, 7)).tolist() for _ in range(30)] + [rng.integers(1, 5, 300).tolist()]
    start = dt.datetime(2023, 1, 1)
    visits = [(p, d, start + dt.timedelta(hours=k)) for p, h in enumerate(histories) for k, d in enumerate(h)]
    assert paths_of(planning.frequent_care_paths(spark, hospital(spark, visits), 0.1)) == paths_by_counting(histories, 0.1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_paths_of_sample_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    histories = defaultdict(list)
    for patient, department in duckdb_over(path).execute(COMPLETED_VISITS).fetchall():
        histories[patient].append(department)
    assert paths_of(planning.frequent_care_paths(spark, path)) == paths_by_counting(list(histories.values()), 0.01)
