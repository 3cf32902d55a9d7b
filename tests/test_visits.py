"""Missed visits and status history against their SQL, and what the research table gives away."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_over
from wardflow.plans import sql_text, visits
from wardflow.sources.store import TableStore


@pytest.mark.parametrize("name", ["doctor_no_show_rate", "appointment_status_history"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same(getattr(visits, name)(spark, path), duckdb_over(path), sql_text(name))


def test_research_table_hides_patients_and_small_groups(spark, sf001, scratch_dir):
    out = visits.deidentified_visits(spark, sf001, secret="made up for the test", target=f"{scratch_dir}/research")
    groups = out.groupBy("gender", "age_group", "location", "month").agg(F.count_distinct("patient_code").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= 5
    summary = TableStore(spark, f"{scratch_dir}/research").read("deidentified_visits_summary").first()
    whole = visits.deidentified_visits(spark, sf001, k=1, secret="made up for the test")
    assert summary.published == out.count() and summary.published + summary.left_out == whole.count()
    assert out.select("patient_code").distinct().join(whole, "patient_code", "left_anti").isEmpty()
    assert out.join(visits.deidentified_visits(spark, sf001), "patient_code", "left_semi").isEmpty()
