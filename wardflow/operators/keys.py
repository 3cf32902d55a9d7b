"""Serial keys and declared defaults for new rows.

New keys continue after the largest stored key and follow a stated order of
the new rows, so the same batch always gets the same keys however the data is
split.  Numbering uses global positions (``with_position``), never a single
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import local_ts
from wardflow.operators.ordering import with_position
from wardflow.schema import TableSpec


def next_key(existing: DataFrame | None, key: str) -> int:
    """One more than the largest ``key`` in ``existing`` (1 for an empty or missing table)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(key)).first()[0]
    return int(top or 0) + 1


def assign_serial_keys(
    df: DataFrame, order: list[Column], key: str, start: int, partitions: int | None = None
) -> DataFrame:
    """Add ``key`` numbering the rows of ``df`` in ``order`` as start, start + 1, ... without gaps."""
    return with_position(df, order, "_serial", partitions).withColumn(key, (F.lit(start) + F.col("_serial")).cast("bigint")).drop(
        "_serial"
    )


def default_value(value, as_of: dt.datetime | None = None) -> Column:
    """A declared default as a column; the current date or time is the run's ``as_of`` when given."""
    if value == "current_date":
        return F.lit(as_of.date()) if as_of else F.current_date()
    if value == "current_timestamp":
        return local_ts(as_of) if as_of else F.localtimestamp()
    return F.lit(value)


def with_defaults(df: DataFrame, spec: TableSpec, as_of: dt.datetime | None = None) -> DataFrame:
    """Fill the declared defaults of ``spec`` into columns ``df`` does not have.

    Columns the batch supplies keep their values, NULL included: a default
    replaces an omitted column, never an explicit NULL.
    """
    present = set(df.columns)
    types = {f.name: f.dataType for f in spec.schema.fields}
    missing = {c: default_value(v, as_of).cast(types[c]) for c, v in spec.defaults.items() if c not in present}
    return df.withColumns(missing) if missing else df
