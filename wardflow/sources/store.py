"""A folder of tables with all-or-nothing commits.

Parquet folders have no transactions.  A commit here writes every table of
the change to a fresh folder ``<root>/<table>/v<n>-<token>`` and only then
writes one marker under ``<root>/_commits/version=<n>/attempt=<token>``
listing the folders.  Readers resolve each table to the newest committed
version that holds it, so a crash before the marker leaves the previous state
fully visible; the folders of a crashed attempt are never read, and never
overwritten or removed (every attempt writes new folders only).  Concurrent
writers to one root are not supported.

An append commit references the previous version's folders and adds a new
one, so appending never rewrites stored files.

Everything goes through Spark's own readers and writers, so the root can be
any shared file system the cluster mounts.  The commit log (one small row per
table per commit) is read once per store object and kept up to date locally.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
_LOG_SCHEMA = "table_name string, folders string, version int, attempt string"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[tuple[int, str, list[str]]] | None = None

    def _entries(self) -> list[tuple[int, str, list[str]]]:
        if self._log is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/{COMMITS}").collect()
                self._log = [(int(r.version), r.table_name, r.folders.split(",")) for r in rows]
            except AnalysisException:
                self._log = []
        return self._log

    def current_version(self) -> int:
        return max((v for v, _, _ in self._entries()), default=0)

    def version_of(self, name: str) -> int | None:
        versions = [v for v, t, _ in self._entries() if t == name]
        return max(versions) if versions else None

    def begin(self) -> Transaction:
        """Start a multi-table change; nothing is visible until ``Transaction.commit``."""
        return Transaction(self, self.current_version() + 1)

    def commit(self, tables: Mapping[str, DataFrame], mode: Mapping[str, str] | None = None) -> int:
        """Write all ``tables`` as one new version; returns its number.

        ``mode`` may mark a table as ``"append"``: its new version then holds
        the previous version's files plus the new rows.
        """
        tx = self.begin()
        for name, df in tables.items():
            tx.write(name, df, append=(dict(mode or {}).get(name) == "append"))
        return tx.commit()

    def parts(self, name: str, version: int | None = None) -> list[str]:
        """Folders making up ``name`` at ``version`` (default: the newest), appended parts included."""
        version = self.version_of(name) if version is None else version
        return next((f for v, t, f in self._entries() if v == version and t == name), [])

    def read(self, name: str, schema=None) -> DataFrame:
        if self.version_of(name) is None:
            raise KeyError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*self.parts(name))

    def has(self, name: str) -> bool:
        return self.version_of(name) is not None

    def over(self, given: DataFrame, name: str, key: str, gone: str | None = None) -> DataFrame:
        """Table ``name`` as it stands: its committed rows, and the ``given`` rows that they do not replace.

        A committed row replaces all given rows with its ``key``; given rows
        whose key is in the committed table ``gone`` have left the table.
        """
        stored = [self.read(n) for n in (name, gone) if n and self.has(n)]
        for rows in stored:
            keys = rows.select(F.col(key).alias("__key")).distinct()
            given = given.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_anti")
        return given.unionByName(self.read(name, given.schema)) if self.has(name) else given


class Transaction:
    """Tables staged for one version of a ``TableStore``; ``commit`` publishes them together."""

    def __init__(self, store: TableStore, version: int):
        self.store = store
        self.version = version
        self.token = uuid.uuid4().hex
        self.folders: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.store.root}/{name}/v{self.version}-{self.token}"

    def write(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Stage ``df`` as table ``name`` in a new folder and return the staged rows, read back."""
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        carried = self.store.parts(name) if append and self.store.has(name) else []
        self.folders[name] = carried + [path]
        return self.store.spark.read.schema(df.schema).parquet(*self.folders[name])

    def join_parts(self, name: str, least: int) -> None:
        """Stage the appended parts of ``name`` as one folder once there are ``least``; rows joined before are not written again."""
        joined, loose = [], []
        for part in self.folders.get(name) or self.store.parts(name):
            (joined if part.startswith(f"{self.store.root}/{name}/joined-") else loose).append(part)
        if len(loose) >= max(least, 2):
            path = f"{self.store.root}/{name}/joined-v{self.version}-{self.token}"
            self.store.spark.read.parquet(*loose).write.mode("errorifexists").parquet(path)
            self.folders[name] = [*joined, path]

    def commit(self) -> int:
        rows = [(name, ",".join(folders)) for name, folders in self.folders.items()]
        marker = self.store.spark.createDataFrame(rows, "table_name string, folders string")
        target = f"{self.store.root}/{COMMITS}/version={self.version}/attempt={self.token}"
        marker.coalesce(1).write.mode("errorifexists").parquet(target)
        self.store._entries().extend((self.version, n, f) for n, f in self.folders.items())
        return self.version
