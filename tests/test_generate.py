"""Generated data has the profile sizes, passes every rule and ignores partitioning."""

from tests.compare import rows_of_spark
from wardflow.plans import generate
from wardflow.plans.quality import validate_all_tables


def test_profiles_sizes():
    assert sum(generate.PROFILES["small"].values()) == 225
    assert sum(generate.PROFILES["medium"].values()) == 22170
    assert sum(generate.PROFILES["large"].values()) == 1300750


def test_large_profile_row_count(spark):
    data = generate.generate_dataset(spark, "large")
    assert sum(df.count() for df in data.values()) == 1300750


def test_unknown_profile_means_small(spark):
    data = generate.generate_dataset(spark, "enormous")
    assert {n: df.count() for n, df in data.items()} == generate.PROFILES["small"]


def test_generated_data_passes_all_rules(spark):
    data = generate.generate_dataset(spark, "medium")
    assert validate_all_tables(spark, data).count() == 0


def test_generation_ignores_partitioning(spark):
    a = generate.generate_dataset(spark, "small", partitions=1)
    b = generate.generate_dataset(spark, "small", partitions=7)
    for name in a:
        assert rows_of_spark(a[name]) == rows_of_spark(b[name])


def test_synthetic_copy_of_sample_sizes(spark, sf001):
    rows = {r.table_name: (r.rows, r.violations) for r in generate.synthetic_hospital_data(spark, sf001).collect()}
    assert rows["appointments"] == (25250, 0)
    assert all(v == 0 for _, v in rows.values())


def test_synthetic_copy_matches_sql(spark, sf001):
    from tests.compare import assert_same, duckdb_over
    from wardflow.plans import sql_text

    assert_same(generate.synthetic_hospital_data(spark, sf001), duckdb_over(sf001), sql_text("synthetic_hospital_data"))


def test_tasks_grow_with_the_rows(spark):
    n = 100 * generate.ROWS_PER_TASK
    rows = generate.appointments(spark, n, 1000, 10, seed=1)
    assert rows.rdd.getNumPartitions() == 100
    assert generate.appointments(spark, n, 1000, 10, seed=1, partitions=7).rdd.getNumPartitions() == 7
