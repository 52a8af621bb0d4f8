"""A stored table that a stream grows by one folder per micro-batch, and its compaction.

Micro-batch *n* writes ``<path>/batch_id=n`` with overwrite, so a replayed batch replaces
its own rows.  Thousands of batches leave thousands of small files.  Compaction copies
the rows of finished batches into merged parts and then publishes one row in
``<path>/_merges`` that says which parts hold the batches up to which number; only later
batches are still read from their own folders.  Hence

* readers see the same rows before and after, and an interrupted compaction changes nothing;
* the newest batch, the only one a restarted stream can repeat, is never merged;
* a merge takes in earlier parts that are no larger than itself, so a table of n rows
  has at most about log2(n) parts and a row is copied about as many times.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MERGE_SCHEMA = "through bigint, parts array<struct<path: string, rows: bigint>>"
# Conditions under which a folder has no rows yet: missing, or no finished file in it.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def newest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of the latest batch for each key (nulls compare equal)."""
    newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Folders made by this object, by batch or part; it never removes any other.
        self._batches: dict[int, str] = {}
        self._parts: set[str] = set()

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.batch_path(batch_id))
        self._batches[batch_id] = self.batch_path(batch_id)

    def _merged(self) -> tuple[int, list[tuple[str, int]]]:
        try:
            merges = self.spark.read.schema(_MERGE_SCHEMA).json(f"{self.path}/_merges")
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_WRITTEN:
                raise
            return -1, []
        last = merges.orderBy(F.desc("through")).first()
        return (last.through, [tuple(p) for p in last.parts]) if last else (-1, [])

    def read(self) -> DataFrame:
        """Every row written so far, with the ``batch_id`` that wrote it."""
        through, parts = self._merged()
        rows = self.spark.read.parquet(self.path)
        if not parts:
            return rows
        return self.spark.read.schema(rows.schema).parquet(*[path for path, _ in parts]) \
            .unionByName(rows.where(F.col("batch_id") > through))

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of earlier batches, or None if nothing was written yet."""
        try:
            rows = self.read()
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_WRITTEN:
                raise
            return None
        return rows.where(F.col("batch_id") < batch_id).drop("batch_id")

    def compact(self, key: list[str] | None = None) -> None:
        """Merge the folders of all batches but the newest; with ``key``, only its newest rows."""
        through, parts = self._merged()
        batches = self.spark.read.parquet(self.path)
        newest = batches.agg(F.max("batch_id")).first()[0]
        if newest is None or newest - 1 <= through:
            return
        rows = batches.where((F.col("batch_id") > through) & (F.col("batch_id") < newest))
        size = rows.count()
        while parts and parts[-1][1] <= size:
            path, count = parts.pop()
            rows = rows.unionByName(self.spark.read.schema(batches.schema).parquet(path))
            size += count
        part = f"{self.path}/_parts/{uuid.uuid4().hex}"
        self._parts.add(part)
        # Rebalancing sizes the files by the data, whatever wrote the rows.
        (newest_rows(rows, key) if key else rows).hint("rebalance").write.parquet(part)
        parts.append((part, self.spark.read.parquet(part).count()))
        self._publish(newest - 1, parts)

    def _publish(self, through: int, parts: list[tuple[str, int]]) -> None:
        self.spark.createDataFrame([(through, parts)], _MERGE_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{self.path}/_merges")

    def remove_replaced(self) -> None:
        """Remove folders that merged parts replace, as far as this object wrote them.

        Call it once readers that started before the compaction have ended: they
        still read these folders.  Folders of earlier runs stay, unread.
        """
        through, parts = self._merged()
        listed = {path for path, _ in parts}
        for batch_id in [b for b in self._batches if b <= through]:
            self._remove(self._batches.pop(batch_id))
        for part in self._parts - listed:
            self._remove(part)
        self._parts &= listed

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
