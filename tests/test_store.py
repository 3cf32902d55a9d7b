"""The table store publishes changes all together or not at all."""

import os

from tests.compare import rows_of_spark
from wardflow.sources.store import TableStore


def _df(spark, ids):
    return spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string")


def test_commit_is_all_or_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store-atomic")
    store = TableStore(spark, root)
    store.commit({"a": _df(spark, [1]), "b": _df(spark, [1])})
    # A change that stages both tables but stops before its marker is never seen.
    tx = store.begin()
    tx.write("a", _df(spark, [1, 2]))
    tx.write("b", _df(spark, [1, 2]))
    fresh = TableStore(spark, root)
    assert fresh.current_version() == 1
    assert rows_of_spark(fresh.read("a")) == [(1, "v1")]
    # The next commit reuses the number in new folders; the abandoned ones stay untouched.
    fresh.commit({"a": _df(spark, [3]), "b": _df(spark, [3])})
    again = TableStore(spark, root)
    assert again.current_version() == 2
    assert rows_of_spark(again.read("a")) == [(3, "v3")] == rows_of_spark(again.read("b"))
    assert os.path.isdir(tx.path("a"))


def test_append_keeps_old_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store-append")
    store = TableStore(spark, root)
    store.commit({"t": _df(spark, [1, 2])})
    first = store.parts("t")[0]
    first_files = sorted(os.listdir(first))
    store.commit({"t": _df(spark, [3])}, mode={"t": "append"})
    assert rows_of_spark(TableStore(spark, root).read("t")) == [(1, "v1"), (2, "v2"), (3, "v3")]
    assert sorted(os.listdir(first)) == first_files


def test_unchanged_tables_keep_their_version(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store-versions")
    store = TableStore(spark, root)
    store.commit({"a": _df(spark, [1]), "b": _df(spark, [1])})
    store.commit({"a": _df(spark, [2])})
    reread = TableStore(spark, root)
    assert rows_of_spark(reread.read("a")) == [(2, "v2")]
    assert rows_of_spark(reread.read("b")) == [(1, "v1")]
