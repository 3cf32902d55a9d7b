"""Set-based table changes as functions from the old table to the new one.

Spark's Parquet tables cannot be updated in place, so each change returns the
new table and the caller writes it as a new version.  Joined updates flag
rows with a join to *distinct* matching keys, so each target row changes once
however many matches it has; predicates treat NULL as "no match", so a NULL
never moves or deletes a row by accident.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matched(cond: Column) -> Column:
    """``cond`` with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` holds; other rows and columns are unchanged."""
    m = matched(cond)
    return df.withColumns({c: F.when(m, v).otherwise(F.col(c)) for c, v in assignments.items()})


def with_key_flag(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` is among the distinct values of ``keys``' only column."""
    marks = keys.toDF(column).filter(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def update_by_keys(
    df: DataFrame, keys: DataFrame, column: str, cond: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows whose ``column`` is in ``keys`` and that satisfy ``cond``."""
    cols = df.columns
    flagged = with_key_flag(df, keys, column, "_hit")
    return update_where(flagged, F.col("_hit") & cond, assignments).select(*cols)


def delete_by_keys(df: DataFrame, keys: DataFrame, column: str, cond: Column) -> DataFrame:
    """Remove rows whose ``column`` is in ``keys`` and that satisfy ``cond``."""
    cols = df.columns
    flagged = with_key_flag(df, keys, column, "_hit")
    return flagged.filter(~matched(F.col("_hit") & cond)).select(*cols)


def split(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``cond`` holds, all other rows); a NULL condition keeps the row in the second part."""
    m = matched(cond)
    return df.filter(m), df.filter(~m)
