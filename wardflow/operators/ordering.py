"""Global positions in a total order, computed without a single-task window.

A window with no partition, or a partition on a hot key, sends its rows to one
task.  Here the rows are range-partitioned on the ordering columns (the range
boundaries split even a key that holds a third of all rows, because the order
is total), sorted within partitions and numbered per partition; a table of one
row per partition, whose size is bounded by the partition count, supplies the
offsets.  The numbered data is checkpointed so that counts and numbers always
come from the same partitions, even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.runtime import default_parallelism, materialize

_PART, _ROW, _OFFSET, _FIRST, _N = "_pos_part", "_pos_row", "_pos_offset", "_pos_first", "_pos_n"


def with_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be repeatable.
    """
    n = partitions or default_parallelism(df.sparkSession)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    numbered = materialize(numbered)
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_FIRST))
    # One row per partition: a window over it is small by construction.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, _FIRST, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    return numbered.join(F.broadcast(offsets), _PART).select(
        *[F.col(c) for c in df.columns],
        (F.col(_OFFSET) + F.col(_ROW) - F.col(_FIRST)).alias(name),
    )


def running_max(df: DataFrame, order: list[Column], value: Column, name: str, include_self: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``value`` of all rows up to each row in ``order``, or of those before it.

    No row is compared outside its own range partition; what the partitions
    before it hold arrives as one row each.  Values may be structs: led by the
    columns of ``order``, the greatest is the latest one, with all it carries.
    """
    placed = df.withColumn(name, value).repartitionByRange(default_parallelism(df.sparkSession), *order).withColumn(_PART, F.spark_partition_id())
    placed = materialize(placed)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(_PART).agg(F.max(name).alias(_N)).select(_PART, F.max(_N).over(before).alias(_FIRST))
    up_to = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if include_self else -1)
    within = placed.withColumn(name, F.max(name).over(up_to))
    return within.join(F.broadcast(carried), _PART).select(*df.columns, F.greatest(name, _FIRST).alias(name))


def number_within_groups(
    df: DataFrame, group: list[str], order: list[Column], name: str = "number"
) -> DataFrame:
    """1-based row number within each group in ``order``, safe for hot groups.

    The group start is the minimum global position of its rows, found by a
    partial aggregation, so no group is ever gathered into one task.
    """
    positioned = with_position(df, [F.col(g).asc() for g in group] + order, "_gpos")
    starts = positioned.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
    return positioned.join(starts, group).select(
        *[F.col(c) for c in df.columns], (F.col("_gpos") - F.col("_gstart") + 1).cast("int").alias(name)
    )
