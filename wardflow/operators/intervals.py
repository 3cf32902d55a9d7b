"""Operators on ordered events and time intervals.

The operators avoid per-group windows, so a room or patient holding a large
share of all rows is still spread over many tasks: they work on global
positions (see ``wardflow.operators.ordering``) and equi-join on a unique
position, which shuffles evenly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import local_ts
from wardflow.operators.ordering import running_max, with_position

# Starts and ends that lie next to each other in the order are compared in blocks of so many.
BLOCK = 64

# Stand-in for "no end": later than any real timestamp.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def previous_in_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Attach each row's predecessor within its group (columns prefixed ``prev_``; NULL for the first)."""
    positioned = with_position(df, [F.col(g).asc() for g in group] + order, "_p")
    prev = positioned.select(
        *[F.col(g).alias(f"_pg_{g}") for g in group],
        *[F.col(c).alias(f"prev_{c}") for c in df.columns if c not in group],
        (F.col("_p") + 1).alias("_next"),
    )
    cond = [positioned["_p"] == prev["_next"]] + [positioned[g] == prev[f"_pg_{g}"] for g in group]
    return positioned.join(prev, cond, "left").select(
        *[positioned[c] for c in df.columns], *[prev[f"prev_{c}"] for c in df.columns if c not in group]
    )


def overlapping_pairs(df: DataFrame, id_col: str, group_col: str, start_col: str, end_col: str) -> DataFrame:
    """Pairs of rows in the same group whose half-open periods [start, end) share an instant.

    A NULL end is open-ended; a period whose end is not after its start holds
    nothing.  Starts and ends become events in one total order, with an end
    sorted before a start at the same instant (touching periods do not
    overlap).  The partners of a period are then exactly the start events
    strictly between its own start and end events.  They are looked up in
    blocks of ``BLOCK`` events: a period is sent to each block that it reaches
    into, and pairs are made there, so they are never shuffled themselves.

    Returns ``first_id`` (smaller id), ``second_id``, the group column and
    ``overlap_start`` (the later start).
    """
    stays = df.select(
        F.col(id_col).alias("_id"),
        F.col(group_col).alias("_g"),
        F.col(start_col).alias("_s"),
        F.coalesce(F.col(end_col), local_ts(OPEN_END)).alias("_e"),
    ).filter(F.col("_s").isNotNull() & F.col("_g").isNotNull() & (F.col("_e") > F.col("_s")))
    events = stays.select("_id", "_g", F.col("_s").alias("_t"), F.lit(1).alias("_kind")).unionByName(
        stays.select("_id", "_g", F.col("_e").alias("_t"), F.lit(0).alias("_kind"))
    )
    positioned = with_position(events, [F.col("_g"), F.col("_t"), F.col("_kind"), F.col("_id")], "_p")
    starts = positioned.filter(F.col("_kind") == 1).select("_id", "_g", F.col("_t").alias("_s"), F.col("_p").alias("_ps"))
    ends = positioned.filter(F.col("_kind") == 0).select("_id", F.col("_p").alias("_pe"))
    spans = starts.join(ends, "_id")

    def block(position: Column) -> Column:
        return F.floor(position / BLOCK)

    reached = spans.filter(F.col("_pe") - F.col("_ps") > 1).select(
        F.col("_id").alias("_a_id"), F.col("_ps").alias("_from"), F.col("_pe").alias("_to"),
        F.explode(F.sequence(block(F.col("_ps") + 1), block(F.col("_pe") - 1))).alias("_block"),
    )
    partners = starts.select(F.col("_id").alias("_b_id"), "_g", "_s", "_ps", block(F.col("_ps")).alias("_block"))
    pairs = reached.join(partners, "_block").filter((F.col("_ps") > F.col("_from")) & (F.col("_ps") < F.col("_to")))
    return pairs.select(
        F.least("_a_id", "_b_id").alias("first_id"),
        F.greatest("_a_id", "_b_id").alias("second_id"),
        F.col("_g").alias(group_col),
        F.col("_s").alias("overlap_start"),
    )


def as_of_join(rows: DataFrame, changes: DataFrame, on: str, at: str, since: str, ties: list[str] = ()) -> DataFrame:
    """Attach to each row the last of ``changes`` with the same ``on`` whose ``since`` is not after the row's ``at``.

    Of changes at the same moment the one with the greatest ``ties`` counts; a
    null ``since`` comes before all moments.  Rows that meet no change keep nulls.  Both
    tables are put into one order, and each row takes the latest change before it,
    so work grows with their rows, not with their pairs.
    """
    carried = [c for c in changes.columns if c not in (on, since, *ties)]
    change = F.struct(on, since, *ties, *carried)
    moves = changes.filter(F.col(on).isNotNull()).select(F.col(on).alias("_g"), F.col(since).alias("_t"), F.lit(0).alias("_kind"), change.alias("_change"))
    asking = rows.select(F.col(on).alias("_g"), F.col(at).alias("_t"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    both = moves.unionByName(asking, allowMissingColumns=True)
    # The hash spreads rows that ask for the same moment.
    order = [F.col("_g").asc(), F.col("_t").asc(), F.col("_kind").asc(), F.xxhash64("_row", "_change").asc()]
    met = running_max(both, order, F.col("_change"), "_last").filter("_kind = 1")
    found = F.when(F.col(f"_last.{on}") == F.col("_g"), F.col("_last"))
    return met.select("_row", found.alias("_last")).select("_row.*", *(F.col(f"_last.{c}").alias(c) for c in changes.columns if c != on))


def merged_periods(df: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """The periods of each group with those that overlap or touch made one: ``group, start, end``.

    A null end is open, and stays null.  A period whose end is not after its start, or without a start or group, holds nothing.
    """
    last = F.coalesce(F.col(end), local_ts(OPEN_END))
    held = df.select(F.col(group).alias("_g"), F.col(start).alias("_s"), last.alias("_e")).filter("_g IS NOT NULL AND _e > _s")
    order = [F.col(c).asc() for c in ("_g", "_s", "_e")]
    reached = running_max(held, order, F.struct("_g", "_e"), "_reached", include_self=False)
    joins = F.coalesce((F.col("_reached._g") == F.col("_g")) & (F.col("_reached._e") >= F.col("_s")), F.lit(False))
    begun = running_max(reached.withColumn("_first", ~joins), order, F.when(F.col("_first"), F.struct("_g", "_s")), "_begun")
    blocks = begun.groupBy("_g", F.col("_begun._s").alias("_s")).agg(F.max("_e").alias("_e"))
    return blocks.select(F.col("_g").alias(group), F.col("_s").alias(start), F.when(F.col("_e") < local_ts(OPEN_END), F.col("_e")).alias(end))
