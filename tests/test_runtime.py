"""Repeated rows are dropped after all tasks have got their share of the rows."""

from wardflow.operators.runtime import default_parallelism, distinct_rows


def test_distinct_rows_are_dealt_before_they_are_compared(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS k", "id % 200 AS v")
    for by in ([], ["k"]):
        found = distinct_rows(rows, *by)
        assert found.count() == 200 and found.rdd.getNumPartitions() == default_parallelism(spark)
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]
