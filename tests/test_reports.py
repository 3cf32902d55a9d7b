"""Reports against their SQL statements on the sample tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from tests.compare import assert_same, duckdb_over
from wardflow.plans import reports, sql_text

REPORTS = [
    "report_department_revenue",
    "report_rooms_above_average",
    "report_busy_doctors",
    "report_appointment_details",
    "report_visit_sequence",
    "report_people_directory",
    "report_age_groups",
    "report_monthly_share",
    "report_email_domains",
    "top_patients_by_visits",
    "people_in_both_roles",
    "patients_without_appointments",
    "rank_doctors_by_completed",
    "latest_appointment_per_patient",
    "doctor_monthly_workload",
    "department_cancellation_rate",
    "room_type_revenue_by_month",
    "open_stays_as_of",
    "email_domain_counts",
    "age_group_by_department",
    "stay_length_stats",
    "length_of_stay_curves",
    "late_arrivals_by_day",
    "consistent_room_totals",
    "readmissions_within_30_days",
    "room_double_bookings",
    "room_occupancy_by_day",
    "doctor_weekly_load",
    "patient_visit_gaps",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(reports, name)(spark, path)
    assert_same(df, duckdb_over(path), sql_text(name))


@pytest.mark.parametrize("name", ["open_stays_as_of", "report_monthly_share", "room_double_bookings", "consistent_room_totals"])
def test_session_time_zone_does_not_matter(spark, sf001, name):
    from tests.compare import rows_of_spark

    utc = rows_of_spark(getattr(reports, name)(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = rows_of_spark(getattr(reports, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
