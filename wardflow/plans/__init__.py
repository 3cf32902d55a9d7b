"""End-to-end jobs: reports, table changes, loads, request workflows and models.

Every job is a function ``(spark, source, **params)`` returning a DataFrame,
where ``source`` is a folder holding ``<table>.parquet`` files (or a mapping of
table name to DataFrame).  Jobs that have a plain-SQL statement of their result
keep it in ``wardflow/plans/sql/<job>.sql``; ``sql_text`` returns it.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of job ``name``'s result (DuckDB dialect, tables as views under their names)."""
    return resources.files("wardflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    d = resources.files("wardflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
