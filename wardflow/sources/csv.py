"""Headerless CSV exchange for bulk loading.

The text form is the one bulk loaders expect: declared column order, no
header, the unquoted token ``NULL`` for a missing value, values quoted only
when they hold a comma, quote or line break (quotes doubled inside), dates
as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction
only when it is not zero.  Outer spaces are kept on both sides, so a round
trip is lossless.  One known limit: a string whose value is exactly ``NULL``
reads back as a missing value.

Reading always uses the declared schema and fails the whole read on a line
with the wrong number of fields or a value that does not convert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.runtime import materialize

NULL_TOKEN = "NULL"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        whole = F.date_format(c, TIMESTAMP_FORMAT)
        frac = F.date_format(c, TIMESTAMP_FORMAT + ".SSSSSS")
        has_fraction = F.date_format(c, "SSSSSS") != "000000"
        return F.when(has_fraction, frac).otherwise(whole).alias(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, DATE_FORMAT).alias(field.name)
    return c.cast("string").alias(field.name)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headerless CSV files into the new folder ``folder`` (one file per partition)."""
    text = df.select(*[_as_text(f) for f in df.schema.fields])
    text.write.mode("errorifexists").options(**_COMMON, emptyValue='""', quoteAll="false").csv(folder)


def _file_blocks(lines: DataFrame) -> DataFrame:
    """One row per block of a file: its number, whether it starts inside a quoted value, and in which block that record began.

    A line with an odd number of quotes opens or closes a quoted value, so the
    sum over all blocks before says how a block starts.  The windows run over as many
    rows as there are blocks.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    blocks = lines.groupBy("file", "start").agg(F.sum(odd).alias("odd_lines"))
    numbered = blocks.withColumn("block", F.row_number().over(Window.orderBy("file", "start")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = Window.partitionBy("file")
    return numbered.select(
        "file",
        "start",
        "block",
        (F.coalesce(F.sum("odd_lines").over(before), F.lit(0)) % 2 == 1).alias("inside"),
        F.max(F.when(F.col("odd_lines") > 0, F.col("block"))).over(before).alias("begun_in"),
        (F.sum("odd_lines").over(ends) % 2 == 1).alias("unclosed"),
    )


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of blocks to records: whole ones with no ``record``, parts of those that cross a block's edge with its number."""

    def rows(texts, record: int | None, block: int) -> pa.RecordBatch:
        n = len(texts)
        columns = [pa.array(texts, pa.string()), pa.array([record] * n, pa.int32()), pa.array([block] * n, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["value", "record", "block"])

    at, record, held = None, None, []
    for batch in batches:
        lines, blocks = batch.column("value"), batch.column("block").to_numpy()
        odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
        for first in np.flatnonzero(np.diff(blocks, prepend=-1)):
            same = np.searchsorted(blocks[first:] != blocks[first], True) + first
            if blocks[first] != at:
                if held:
                    yield rows(["\n".join(held)], record, at)
                at, held = int(blocks[first]), []
                inside = batch.column("inside")[first].as_py()
                record = batch.column("begun_in")[first].as_py() if inside else None
            before = (np.cumsum(odd[first:same]) - odd[first:same] + inside) % 2
            alone = (before == 0) & (odd[first:same] == 0)
            inside = int(before[-1] + odd[same - 1]) % 2
            yield rows(lines.slice(first, same - first).filter(pa.array(alone)), None, at)
            joined = []
            for i in np.flatnonzero(~alone):
                if before[i] == 0:
                    record = at
                held.append(lines[int(first + i)].as_py())
                if before[i] and odd[first + i]:
                    if record == at:
                        joined.append("\n".join(held))
                    else:
                        yield rows(["\n".join(held)], record, at)
                    held = []
            yield rows(joined, None, at)
    if held:
        yield rows(["\n".join(held)], record, at)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the CSV files under ``folder`` as text, one per row (``value``); empty lines are none.

    Many tasks share a large file, although a quoted value may hold line
    breaks.  Only parts of records that cross the edge of a block are shuffled.  A
    quote that is never closed is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    blocks = materialize(_file_blocks(lines))
    unclosed = blocks.filter("unclosed").select("file").first()
    if unclosed:
        raise ValueError(f"a quoted value is never closed in {unclosed.file}")
    # One narrow row per block.  A broadcast keeps the lines in order.
    placed = lines.join(F.broadcast(blocks), ["file", "start"]).select("value", "block", "inside", "begun_in")
    cut = placed.mapInArrow(_cut_records, "value string, record int, block int")
    parts = F.array_sort(F.collect_list(F.struct("block", "value")))
    crossing = cut.filter("record IS NOT NULL").groupBy("record").agg(F.array_join(parts["value"], "\n").alias("value"))
    records = cut.filter("record IS NULL").select("value").unionByName(crossing.select("value"))
    return records.select(F.regexp_replace("value", r"\r\z", "").alias("value")).filter("value != ''")


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV under ``folder`` with ``schema``; any malformed line fails the read."""
    options = _COMMON | {
        "mode": "FAILFAST",
        "multiLine": "true",
        "timestampNTZFormat": TIMESTAMP_READ_FORMAT,
        "timestampFormat": TIMESTAMP_READ_FORMAT,
        "dateFormat": DATE_FORMAT,
    }
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return read_records(spark, folder).select(F.from_csv("value", columns, options).alias("row")).select("row.*")
