"""Plan shape: no Python UDFs, no Cartesian products, no unpartitioned windows on facts, filters at the scan."""

import contextlib
import io

import pytest

from wardflow.plans import changes, quality, reports, workflows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    (reports, "report_department_revenue"),
    (reports, "report_busy_doctors"),
    (reports, "report_visit_sequence"),
    (reports, "top_patients_by_visits"),
    (reports, "latest_appointment_per_patient"),
    (reports, "doctor_monthly_workload"),
    (reports, "department_cancellation_rate"),
    (reports, "room_type_revenue_by_month"),
    (reports, "readmissions_within_30_days"),
    (reports, "room_double_bookings"),
    (reports, "age_group_by_department"),
    (reports, "approx_top_diagnosis_words"),
    (quality, "validate_all_tables"),
    (quality, "check_foreign_key"),
    (changes, "cancel_by_building"),
    (workflows, "apply_appointment_updates"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_has_no_slow_operators(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(reports.report_busy_doctors(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completada)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.report_email_domains(spark, sf001))
    assert "ReadSchema: struct<patient_id:bigint,email:string>" in text


def test_no_window_over_fact_rows(spark, sf001):
    # Per-patient numbering uses global positions, so the only window left is
    # the one over per-partition offsets.
    text = plan_text(reports.report_visit_sequence(spark, sf001))
    assert "Window" not in text.split("== Physical Plan ==")[-1] or "_pos_part" in text


def test_bucketed_sources_join_without_shuffle(spark, sf001):
    suffix = "_bucketed_by_patient"
    for t in ("appointments", "patients"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.mode("overwrite").bucketBy(8, "patient_id").sortBy(
            "patient_id"
        ).saveAsTable(t + suffix)
    source = {"appointments": spark.table("appointments" + suffix), "patients": spark.table("patients" + suffix)}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.patients_without_appointments(spark, source))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange" not in text and "SortMergeJoin" in text
