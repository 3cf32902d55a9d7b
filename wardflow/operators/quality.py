"""Data-quality rules from the declared table specs.

Each rule returns the violating rows instead of failing a write, because
Spark's Parquet tables do not enforce keys or CHECK clauses.  The costs are
kept to what the rules need: all row-level rules (not-null, lengths, checks)
are evaluated in one projection; each key rule is one aggregation on that key
(partial aggregation first, so a hot value is combined map-side); each foreign
key is one join against the parent's distinct keys.

Exact repeated rows are one row for every rule: inputs are deduplicated once.
NULL passes CHECK rules, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.schema import TableSpec

REASONS = "reasons"


def nn_rule(column: str) -> str:
    return f"nn_{column}"


def len_rule(column: str) -> str:
    return f"len_{column}"


def key_columns(spec: TableSpec) -> list[tuple[str, str]]:
    """(column, rule name) for the primary key and each unique natural key."""
    return [(spec.key, spec.pkey_rule())] + [(c, spec.unique_rule(c)) for c in spec.unique]


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """(rule name, violated?) for every rule decidable from the row alone."""
    rules: list[tuple[str, Column]] = []
    for c in spec.required:
        rules.append((nn_rule(c), F.col(c).isNull()))
    for c, n in spec.lengths.items():
        rules.append((len_rule(c), F.length(F.col(c)) > n))
    for chk in spec.checks:
        rules.append((chk.name, ~F.coalesce(chk.expr(), F.lit(True))))
    return rules


def _names_where(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def repeated_key_values(rows: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` held by two or more distinct rows, with the row count (NULL never repeats)."""
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def conflicts_with_stored(batch: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` in ``batch`` that stored rows already hold (a semi join)."""
    keys = batch.select(column).filter(F.col(column).isNotNull()).distinct()
    return keys.join(stored.select(column), column, "left_semi")


def annotate(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    include_keys: bool = True,
    include_foreign: bool = True,
) -> DataFrame:
    """Distinct rows of ``df`` with ``reasons``: the sorted names of all rules each row breaks.

    ``parents`` maps a parent table name to the DataFrame whose keys count as
    existing (for a cascading load, the accepted parent rows).
    """
    rows = df.distinct()
    flags: list[tuple[str, str]] = []
    if include_keys:
        for column, rule in key_columns(spec):
            flag = f"_k_{column}"
            dup = repeated_key_values(rows, column).select(column, F.lit(True).alias(flag))
            rows = rows.join(dup, column, "left")
            flags.append((rule, flag))
    fk_flags = []
    if include_foreign and parents is not None:
        for fk in spec.foreign_keys:
            flag = f"_fk_{fk.name}"
            keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
            keys = keys.withColumn(flag, F.lit(True))
            rows = rows.join(keys, fk.column, "left")
            fk_flags.append((fk, flag))
    rules = row_rules(spec)
    rules += [(rule, F.coalesce(F.col(flag), F.lit(False))) for rule, flag in flags]
    rules += [(fk.name, F.col(fk.column).isNotNull() & F.col(flag).isNull()) for fk, flag in fk_flags]
    return rows.select(*spec.columns, F.array_sort(_names_where(rules)).alias(REASONS))


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, row_key, column_name) for each NULL in a required column."""
    rules = [(c, F.col(c).isNull()) for c in spec.required]
    return (
        df.select(F.col(spec.key).cast("bigint").alias("row_key"), F.explode(_names_where(rules)).alias("column_name"))
        .select(F.lit(spec.name).alias("table_name"), "row_key", "column_name")
        .distinct()
    )


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, value, rows) for each key value held by several distinct rows."""
    rows = df.distinct()
    parts = [
        repeated_key_values(rows, column).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("rows").cast("bigint"),
        )
        for column, _ in key_columns(spec)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame | None:
    """(constraint_name, child_key, missing_value) for each non-null reference to no parent."""
    parts = []
    rows = df.distinct()
    for fk in spec.foreign_keys:
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        parts.append(
            rows.filter(F.col(fk.column).isNotNull())
            .join(keys, fk.column, "left_anti")
            .select(
                F.lit(fk.name).alias("constraint_name"),
                F.col(spec.key).cast("bigint").alias("child_key"),
                F.col(fk.column).cast("bigint").alias("missing_value"),
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def predicate_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(constraint_name, row_key) for each row failing a CHECK rule; NULL passes."""
    if not spec.checks:
        return None
    rules = [(c.name, ~F.coalesce(c.expr(), F.lit(True))) for c in spec.checks]
    return (
        df.select(F.explode(_names_where(rules)).alias("constraint_name"), F.col(spec.key).cast("bigint").alias("row_key"))
        .distinct()
    )


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, row_key, column_name, length) for each string over its declared length."""
    if not spec.lengths:
        return None
    over = F.array_compact(
        F.array(
            *[
                F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length")))
                for c, n in spec.lengths.items()
            ]
        )
    )
    return (
        df.select(F.col(spec.key).cast("bigint").alias("row_key"), F.explode(over).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "row_key", "v.column_name", F.col("v.length").cast("int").alias("length"))
        .distinct()
    )


def restrict_delete_blockers(
    parent: DataFrame, parent_key: str, doomed: Column, child: DataFrame, child_column: str
) -> DataFrame:
    """Parents selected by ``doomed`` that child rows still reference, with the number of such children."""
    targets = parent.filter(F.coalesce(doomed, F.lit(False))).select(F.col(parent_key).alias(child_column)).distinct()
    return (
        child.join(targets, child_column, "left_semi")
        .groupBy(child_column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("children"))
        .withColumnRenamed(child_column, parent_key)
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
