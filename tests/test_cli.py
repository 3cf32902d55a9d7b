"""The command line lists and runs jobs."""

import os

from wardflow.__main__ import main
from wardflow.plans.catalog import jobs


def test_run_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "cli-revenue")
    main(["run", "report_department_revenue", "--source", sf001, "--out", out, "--param", "top=5"])
    assert spark.read.parquet(out).count() == 5


def test_run_converts_timestamps(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "cli-open")
    main(["run", "open_stays_as_of", "--source", sf001, "--out", out, "--param", "as_of=2023-03-01T00:00:00"])
    assert spark.read.parquet(out).count() > 0
