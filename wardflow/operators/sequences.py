"""Frequent sequences: which items many keys meet in the same order, with or without others in between.

A key follows a sequence if it meets the items in that order.  For each key and
sequence only the earliest place where the sequence is complete is kept; the key
follows a longer one exactly if it meets the next item after that place.  A step
therefore reads one row for each key and sequence, however long the histories are,
and no history is ever gathered into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.intervals import as_of_join
from wardflow.operators.ordering import with_position
from wardflow.operators.runtime import materialize


def frequent_sequences(events: DataFrame, key: str, item: str, order: list[Column], min_share: float, least: int = 2) -> DataFrame:
    """Sequences of two or more items that at least ``least`` keys and ``min_share`` of all keys follow: ``path``, ``followers``.

    ``order`` puts the events of a key in order; events that it leaves equal are taken by ``item``.
    An item may recur in a path, and a key counts once for each path.  Rows without key or item do not count.
    """
    known = events.filter(F.col(key).isNotNull() & F.col(item).isNotNull())
    placed = with_position(known, [F.col(key).asc(), *order, F.col(item).asc()], "_at").select(F.col(key).alias("_key"), F.col(item).alias("_item"), "_at")
    met = materialize(placed.groupBy("_key", "_item").agg(F.min("_at").alias("_at"), F.max("_at").alias("_last")))
    needed = max(Decimal(least), Decimal(str(min_share)) * met.select("_key").distinct().count())
    # Counted backwards, the next event after a place is the last one before it.
    backwards = placed.select(F.struct("_key", "_item").alias("_both"), (-F.col("_at")).alias("_next"))

    followed = met.select("_key", F.array("_item").alias("path"), "_at")
    found = None
    while True:
        longer = followed.join(met.select("_key", "_item", "_last"), "_key").filter("_last > _at")
        frequent = longer.groupBy("path", "_item").agg(F.count("*").alias("followers")).filter(F.col("followers") >= F.lit(needed))
        frequent = materialize(frequent)
        paths = frequent.select(F.concat("path", F.array("_item")).alias("path"), "followers")
        found = found.unionByName(paths) if found else paths
        if frequent.isEmpty():
            return found
        kept = longer.join(frequent, ["path", "_item"], "left_semi")
        asking = kept.select(F.struct("_key", "_item").alias("_both"), F.concat("path", F.array("_item")).alias("path"), (-F.col("_at") - 1).alias("_from"))
        followed = as_of_join(asking, backwards, "_both", "_from", "_next").select("_both._key", "path", (-F.col("_next")).alias("_at"))
