"""Matching people despite typing errors: every comparison against plain Python, and lists with planted errors."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from wardflow.operators.linkage import candidates, match_people, match_probabilities, without_one_digit, without_one_letter

PATIENT = "patient_id long, first_name string, last_name string, birth_date date"
RECORD = "source string, record_id long, first_name string, last_name string, birth_date date"


def test_values_left_out(spark):
    row = spark.range(1).select(without_one_letter(F.lit("añb")), without_one_letter(F.lit("")), without_one_digit(F.lit("20230501"))).first()
    assert set(row[0]) == {"añb", "ñb", "ab", "añ"} and row[1] == [""]
    assert row[2][0] == "?0230501" and row[2][7] == "2023050?" and len(row[2]) == 8


def test_probabilities_part_matches_from_chance():
    levels = np.array([(2, 2, 1), (2, 1, 2), (1, 2, 2), (0, 1, 2), (2, 0, 1)])
    chance = np.array([[0.98, 0.01, 0.01]] * 3)
    found = match_probabilities(levels, np.array([300, 300, 300, 100, 100]), chance, 1e6, 1000)
    assert (found[:3] > 0.99).all() and (found[3:] < 0.5).all()


# Names and dates below are made up for the test.
def people():
    firsts, lasts = ("Marina", "Tobias", "Ulrike", "Wenzel", "Zoraya"), ("Albrecht", "Bonnard", "Czerny", "Dumitru", "Eklund", "Fogarty")
    born = dt.date(1950, 1, 3)
    return [(k, f, n, born + dt.timedelta(days=977 * k)) for k, (f, n) in enumerate(itertools.product(firsts, lasts))]


def test_siblings_and_empty_lists(spark):
    siblings = [*people(), (100, "Ana", "Hruska", dt.date(1990, 5, 5)), (101, "Eva", "Hruska", dt.date(1990, 5, 5))]
    patients = spark.createDataFrame(siblings, PATIENT)
    listed = spark.createDataFrame([(k, f, n, d) for k, f, n, d in people()] + [(500, "va", "Hruska", dt.date(1990, 5, 5))], PATIENT.replace("patient", "record"))
    arguments = ("record_id", "patient_id", "first_name", "last_name", "birth_date")
    found = dict(map(tuple, match_people(listed, patients, *arguments).collect()))
    assert found.pop(500) == 101 and found == {k: k for k, *_ in people()}
    assert match_people(listed.limit(0), patients, *arguments).count() == 0
    assert match_people(listed, patients.limit(0), *arguments).count() == 0


def test_long_lists_are_not_broadcast(spark):
    known = spark.createDataFrame([(k, f.lower(), n.lower(), f"{d:%Y%m%d}") for k, f, n, d in people()], "key long, first string, last string, born string")
    plan = candidates(known, known)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
