"""Writing to the database's tables: inserts, keyed updates, quarantine and restore.

Each writer takes DataFrames plus the folder it may write to, and returns
what it reports.  Existing files are never rewritten: appends add files,
and whole-table changes write a new version that is published only when
complete (see ``VersionedStore``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.plans import ingest, integrity
from stay_analytics.schema import DATABASE_TABLES, RESERVATION, TABLES
from stay_analytics.sources.store import VersionedStore
from stay_analytics.sources.tables import conform


def append_rows(target_path: str, rows: DataFrame, table: str) -> None:
    """Append ``rows`` to the table folder, columns matched by name and cast to the schema."""
    conform(rows, TABLES[table]).write.mode("append").parquet(target_path)


def append_rows_typed(target_path: str, rows: DataFrame) -> None:
    """Append rows whose columns already carry their final types."""
    rows.write.mode("append").parquet(target_path)


def bulk_insert(spark: SparkSession, reservation_path: str, feed: DataFrame) -> DataFrame:
    """Append every feed row to the reservation table as it is, without checks.

    Ids are copied (null stays null), date texts become dates only when they
    are strict ``YYYY-MM-DD`` calendar dates.  Returns the table after the append.
    """
    append_rows(reservation_path, ingest.feed_as_reservations(feed), RESERVATION.name)
    return spark.read.schema(RESERVATION.struct).parquet(reservation_path)


def validated_insert(spark: SparkSession, reservation_path: str, feed: DataFrame,
                     guest: DataFrame, room: DataFrame, report_path: str) -> DataFrame:
    """Insert the whole feed as one batch, or nothing when any row breaks a constraint.

    Missing ids are assigned first; every constraint is checked before
    anything is written.  The offending ``(event_id, constraint_name)`` rows
    are written to ``report_path`` first, so the decision rests on a durable
    result even if executors are lost, and the report is returned (empty when
    the batch was appended).
    """
    reservation = spark.read.schema(RESERVATION.struct).parquet(reservation_path)
    ids = ingest.auto_increment_ids(reservation, feed)
    with_ids = feed.drop("id").join(ids, "event_id", "inner")
    ingest.validation_offences(with_ids, guest, room, reservation) \
        .write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    if report.isEmpty():
        append_rows(reservation_path, ingest.feed_as_reservations(with_ids), RESERVATION.name)
    return report


def write_room_version(store: VersionedStore, rooms: DataFrame) -> DataFrame:
    """Write the room table (with availability) as a new published version and read it back."""
    version = store.write_version({"room": rooms})
    store.publish(version)
    return store.read("room", version)


def quarantine_bad_rows(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split the seven tables into clean copies and a quarantine table with reasons.

    Writes ``<out_dir>/clean/<table>`` for each table and
    ``<out_dir>/quarantine``; returns the quarantine table as written.
    """
    reasons = integrity.quarantine_reasons(tables)
    reasons.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    written = tables[DATABASE_TABLES[0].name].sparkSession.read.parquet(f"{out_dir}/quarantine")
    for name, clean in integrity.split_clean(tables, written).items():
        clean.write.mode("errorifexists").parquet(f"{out_dir}/clean/{name}")
    return written


def snapshot_restore(spark: SparkSession, tables: dict[str, DataFrame],
                     store: VersionedStore) -> DataFrame:
    """Load the seven tables into a new version and publish it only if every check passes.

    Returns ``(table_name, row_count, violations, published)``, one row per table.
    Nothing is repaired; on failure the previously published version stays current.
    """
    names = integrity.DATABASE_TABLE_NAMES
    counts = integrity.union_all([tables[n].select(F.lit(n).alias("table_name")) for n in names]) \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    violations = integrity.violation_counts(tables)
    summary = (spark.createDataFrame([(n,) for n in names], "table_name string")
               .join(counts, "table_name", "left").join(violations, "table_name", "left")
               .select("table_name",
                       F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                       F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    # Seven rows: the only data that reaches the driver.
    rows = summary.collect()
    passed = sum(r.violations for r in rows) == 0
    version = store.write_version({n: tables[n] for n in names})
    if passed:
        store.publish(version)
    return spark.createDataFrame(
        [(r.table_name, r.row_count, r.violations, passed) for r in rows],
        "table_name string, row_count bigint, violations bigint, published boolean")
