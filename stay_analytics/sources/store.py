"""A folder of Parquet tables published as whole, immutable versions.

Parquet has no multi-table transactions, so consistency comes from layout:

* every write goes to a brand-new version folder ``<root>/v/<version>/<table>``
  and never touches a folder that readers may be using;
* a version becomes current only when a marker row naming it is appended to
  ``<root>/_published``, and that happens after all of its tables are written;
* readers take the newest published version, so a failed or rejected load
  leaves the previous version current and readable.

Markers are ordinary rows written with Spark, so the store works on any file
system Spark can write to.  It assumes a single writer per store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_version_id() -> str:
        # Sortable by creation time, unique across writers.
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/v/{version}/{table}"

    def write_version(self, tables: dict[str, DataFrame], version: str | None = None) -> str:
        version = version or self.new_version_id()
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.table_path(version, name))
        return version

    def publish(self, version: str) -> None:
        marker = self.spark.createDataFrame([(version,)], "version string") \
            .withColumn("published_at", F.current_timestamp())
        marker.coalesce(1).write.mode("append").json(f"{self.root}/_published")

    def current_version(self) -> str | None:
        try:
            markers = self.spark.read.schema("version string, published_at timestamp") \
                .json(f"{self.root}/_published")
        except AnalysisException:
            return None
        row = markers.agg(F.max("version")).first()
        return row[0] if row else None

    def read(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no published version in {self.root}")
        return self.spark.read.parquet(self.table_path(version, table))
