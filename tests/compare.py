"""Compare a Spark result with its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1)) if v == v.to_integral() and v.as_tuple().exponent >= 0 else v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def _coarse(row: tuple) -> tuple:
    # Order by the exact fields first, so nearly equal floats never reorder rows.
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(round(v, 3) for v in row if isinstance(v, float))
    return (repr(exact), floats)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    """Same rows in any order; floats equal within a relative 1e-9 or absolute 1e-6."""
    got = sorted(got, key=_coarse)
    want = sorted(want, key=_coarse)
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")


def assert_same(df, con, sql: str):
    cols = df.columns
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    assert_rows_close(rows_of_spark(df), rows_of_sql(con, sql))
