"""What changed between two copies of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_copies(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose record differs between two copies with the same columns.

    ``record_key`` (the key as text), ``change`` ('inserted', 'updated',
    'deleted', or 'ambiguous' where a copy holds several different rows of the
    key, which cannot be told apart), ``changed_columns`` (of updates, in
    alphabetical order) and ``record``, the new values, null where there are
    none.  Values are compared exactly, and null equals null; repeated rows
    count once.  One shuffle: both copies are grouped by key, and of each group
    only the smallest and the greatest row are kept.
    """
    columns = before.columns
    sides = []
    for side, df in (("old", before), ("new", after)):
        sides.append(df.select(F.col(key).alias("_key"), F.lit(side).alias("_side"), F.struct(*columns).alias("_row")))

    def of(side: str, pick) -> Column:
        return pick(F.when(F.col("_side") == side, F.col("_row")))

    ends = [of(side, pick).alias(f"{side}_{name}") for side in ("old", "new") for name, pick in (("least", F.min), ("most", F.max))]
    met = sides[0].unionByName(sides[1]).groupBy("_key").agg(*ends)
    old, new = F.col("old_least"), F.col("new_least")
    several = ~old.eqNullSafe(F.col("old_most")) | ~new.eqNullSafe(F.col("new_most"))
    change = F.when(several, "ambiguous").when(old.isNull(), "inserted").when(new.isNull(), "deleted").when(~old.eqNullSafe(new), "updated")
    differing = F.array_compact(F.array(*(F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in sorted(columns))))
    return (
        met.withColumn("change", change)
        .filter("change IS NOT NULL")
        .select(
            F.col("_key").cast("string").alias("record_key"),
            "change",
            F.when(F.col("change") == "updated", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.when(F.col("change") != "ambiguous", new).alias("record"),
        )
    )
