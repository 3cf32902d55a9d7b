"""Helpers shared by the text jobs: white space, checked broadcasts, row-wise Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.runtime import materialize

#: The six characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: A side of a join is broadcast only when it was counted and has at most this many (narrow) rows.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, and marked for broadcast if it has at most ``limit`` rows.

    A larger one is joined by a shuffle, whose skewed keys adaptive execution
    splits.
    """
    done = materialize(df)
    return F.broadcast(done) if done.count() <= limit else done


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``; rows with a null id stay."""
    return docs.join(sized(dropped.select(id_col).distinct()), id_col, "left_anti").select(*docs.columns)


def rows_once(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each id and text, apart from white space; only ids that occur more than once are looked into."""
    repeated = sized(docs.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col))
    if repeated.isEmpty():
        return docs
    twice = docs.join(repeated, id_col, "left_semi").withColumn("__text", F.md5(normalised(F.col(text_col)))).dropDuplicates([id_col, "__text"])
    return docs.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(twice.select(*docs.columns))


def sum_tables(pieces: DataFrame) -> DataFrame:
    """The sums, element by element, of tables of 64-bit numbers that travel in pieces: rows ``piece int, sums binary``.

    Parts of a piece are added up in 16 groups first, so that no task reads what all others made.
    """

    def added(rows: DataFrame, *keys: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[tuple, np.ndarray] = {}
            for batch in batches:
                for key, data in zip(zip(*(batch.column(k).to_pylist() for k in keys)), batch.column("sums")):
                    new = np.frombuffer(data.as_buffer(), np.int64)
                    totals[key] = totals[key] + new if key in totals else new.copy()
            for key, total in totals.items():
                yield pa.RecordBatch.from_arrays([*(pa.array([k], pa.int32()) for k in key), pa.array([total.tobytes()])], [*keys, "sums"])

        return rows.repartition(*keys).select(*keys, "sums").mapInArrow(run, ", ".join(f"{k} int" for k in keys) + ", sums binary")

    salted = pieces.withColumn("salt", (F.crc32("sums") % 16).cast("int"))
    return added(added(salted, "piece", "salt"), "piece")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of few rows, so that a worker holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_columns(
    df: DataFrame, inputs: list[str], added: T.StructType, compute: Callable[[list], list], drop: list[str] = ()
) -> DataFrame:
    """``df`` plus the columns ``added``, which ``compute`` makes from the lists of values of ``inputs``.

    ``compute`` gets one list per input column, text as UTF-8 bytes, for one
    Arrow batch, and returns one sequence per added column.  A column of
    ``df`` that has the name of an added one (in any case) is replaced, and
    the columns in ``drop`` do not come back from Python.
    """
    names = {f.name.lower() for f in added}
    clashing = [c for c in df.columns if c.lower() in names]
    kept = [c for c in df.columns if c not in clashing and c not in drop]
    passed = df.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{c}`").alias(f"__in{i}") for i, c in enumerate(inputs) if c not in kept))
    at = {c: c for c in kept} | {c: f"__in{i}" for i, c in enumerate(inputs) if c not in kept}
    wanted = [at[c] for c in inputs]
    kinds = {T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(), T.StringType(): pa.string(), T.DoubleType(): pa.float64()}
    arrow = [kinds[f.dataType] for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column(c) for c in wanted]
            columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in columns]
            made = compute([c.to_pylist() for c in columns])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(made, arrow)], kept + [f.name for f in added]
            )

    return passed.mapInArrow(run, T.StructType([f for c in kept for f in [df.schema[c]]] + list(added)))
