"""Read tables with their declared schemas.

A table source is either a folder holding ``<name>.parquet`` per table, or a
mapping from table name to DataFrame (handy for small hand-built inputs).
Schemas are always the declared ones, never inferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.schema import schema_of


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One table from ``source`` (a folder path or a name-to-DataFrame mapping)."""
    schema = schema or schema_of(name)
    if isinstance(source, Mapping):
        return conform(source[name], schema)
    return spark.read.schema(schema).parquet(table_path(source, name))


class Tables:
    """Lazy accessor: ``Tables(spark, source)["appointments"]``."""

    def __init__(self, spark: SparkSession, source):
        self.spark = spark
        self.source = source

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)
