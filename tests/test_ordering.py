"""Global positions and per-group numbering stay exact when one key holds a third of all rows."""

from pyspark.sql import functions as F

from wardflow.operators.ordering import number_within_groups, with_position


def _skewed(spark, n=3000):
    rows = [(i, 1 if i % 3 == 0 else i % 50 + 2, (i * 7919) % 1000) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g long, t long")


def test_positions_are_a_permutation(spark):
    df = _skewed(spark)
    pos = with_position(df, [F.col("t"), F.col("id")], "p", partitions=8)
    got = sorted(r.p for r in pos.collect())
    assert got == list(range(df.count()))
    ordered = [r.id for r in pos.orderBy("p").collect()]
    assert ordered == [r.id for r in df.orderBy("t", "id").collect()]


def test_hot_group_spreads_over_partitions(spark):
    df = _skewed(spark)
    numbered = number_within_groups(df, ["g"], [F.col("t").desc(), F.col("id").asc()], "n")
    expected = {}
    for g in {r.g for r in df.collect()}:
        members = sorted((r for r in df.collect() if r.g == g), key=lambda r: (-r.t, r.id))
        expected.update({r.id: k + 1 for k, r in enumerate(members)})
    assert {r.id: r.n for r in numbered.collect()} == expected
    # The hot group's rows land in more than one range partition.
    parts = (
        df.repartitionByRange(8, "g", F.col("t").desc(), "id")
        .filter("g = 1")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 1
