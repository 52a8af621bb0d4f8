"""Several tables that change together, each stored as a list of part folders.

A commit names, for every table, the folders that hold its rows.  It is one row
appended to ``<root>/_commits`` after all new folders are complete, so

* readers that take a ``snapshot`` see every table as of one commit;
* a run that fails before its commit leaves the tables as they were (its
  unnamed folders are never read);
* appending writes only the new rows, whatever the table's size.

Folders outside ``root`` can be adopted as first parts, so existing extracts need
no copy.  One writer at a time: a commit is refused if another one was published since
its snapshot was taken.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = "number bigint, parts array<struct<name: string, path: string>>"


class ConcurrentCommitError(RuntimeError):
    """Another writer published a commit after this one's snapshot was taken."""


@dataclass(frozen=True)
class Snapshot:
    """The part folders of every table as of one commit; number 0 comes before the first."""

    number: int
    parts: dict[str, tuple[str, ...]]


class TableSet:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def snapshot(self) -> Snapshot:
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot(0, {})
        newest = commits.orderBy(F.desc("number")).first()
        if newest is None:
            return Snapshot(0, {})
        parts: dict[str, tuple[str, ...]] = {}
        for part in newest.parts:
            parts[part.name] = parts.get(part.name, ()) + (part.path,)
        return Snapshot(newest.number, parts)

    def read(self, table: str, at: Snapshot | None = None) -> DataFrame:
        """The table's rows as of ``at`` (default: now); columns its files lack are null."""
        paths = (at or self.snapshot()).parts.get(table, ())
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def write_part(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder that no reader sees until a commit names it."""
        path = f"{self.root}/parts/{table}/{uuid.uuid4().hex}"
        schema = self.schemas[table]
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(path)
        return path

    def commit(self, since: Snapshot, append: dict[str, str] | None = None,
               replace: dict[str, str] | None = None) -> Snapshot:
        """Publish part folders: added to a table's rows, or in place of them."""
        parts = dict(since.parts)
        for table, path in (append or {}).items():
            parts[table] = parts.get(table, ()) + (path,)
        for table, path in (replace or {}).items():
            parts[table] = (path,)
        if self.snapshot().number != since.number:
            raise ConcurrentCommitError(f"commit {since.number + 1} exists already in {self.root}")
        self._publish(Snapshot(since.number + 1, parts))
        return Snapshot(since.number + 1, parts)

    def _publish(self, new: Snapshot) -> None:
        named = [(table, path) for table, paths in new.parts.items() for path in paths]
        self.spark.createDataFrame([(new.number, named)], _COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{self.root}/_commits")
