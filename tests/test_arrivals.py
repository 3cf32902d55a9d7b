"""Open violations by day against their SQL, in one run and in several, and against the checks of whole tables."""

import datetime as dt

import pytest

from tests.compare import assert_same, duckdb_over, rows_of_spark
from wardflow.plans import sql_text
from wardflow.plans.arrivals import open_violations_by_day
from wardflow.plans.quality import validate_all_tables
from wardflow.sources.store import TableStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(open_violations_by_day(spark, path), duckdb_over(path), sql_text("open_violations_by_day"))


def test_runs_go_on_from_open_violations(spark, odd, scratch_dir):
    target = f"{scratch_dir}/arrivals"
    whole = open_violations_by_day(spark, odd)
    for until in (dt.date(2023, 3, 1), dt.date(2023, 9, 15), None, None):
        by_day = open_violations_by_day(spark, odd, until=until, target=target)
    assert rows_of_spark(by_day) == rows_of_spark(whole)

    last = by_day.orderBy("day", ascending=False).limit(5).collect()
    still_open = TableStore(spark, target).read("open_violations").groupBy("rule_name").sum("violations").collect()
    assert dict(map(tuple, still_open)) == {r.rule_name: r.violations for r in last if r.violations}
    checked = {r.rule_name: r.violations for r in validate_all_tables(spark, odd).collect() if r.table_name == "appointments"}
    assert all(r.violations == checked.get(r.rule_name, 0) for r in last if r.table_name == "appointments")
