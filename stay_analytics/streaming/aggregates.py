"""Streaming aggregates kept in Spark's state store and upserted into stored tables.

Both streams use a stateful streaming aggregation in ``update`` output mode:
each micro-batch emits only the groups whose totals changed, with their new
totals, and ``foreachBatch`` writes them to ``<table>/batch_id=n`` (overwrite,
so a replayed batch replaces itself).  The current table is the newest row
per group across batch folders.  No watermark is set: late rows still update
their own group, and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stay_analytics.functions.columns import CHARGE_SUM_TYPE
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.plans.ingest import DELIVERY_KEY
from stay_analytics.schema import TRANSAKSI
from stay_analytics.streaming.batch_table import BatchTable, newest_rows

# Feed rows arriving more than this long after booking count as late.
LATE_AFTER = "INTERVAL 1 HOUR"


def start_upsert_stream(updates: DataFrame, table: BatchTable | str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed groups to ``table``, given as such or by its folder."""
    if isinstance(table, str):
        table = BatchTable(updates.sparkSession, table)
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.write(batch_id, batch))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rows(spark: SparkSession, table_path: str, key: list[str]) -> DataFrame:
    """Newest version of each group (nulls in ``key`` compare equal)."""
    return newest_rows(BatchTable(spark, table_path).read(), key).drop("batch_id")


# Hourly bookings.

def hourly_booking_updates(feed_stream: DataFrame) -> DataFrame:
    """Per (booking hour, delivery key): rows and late rows, kept in streaming state.

    Redeliveries share their original's delivery key, and the key contains
    ``booked_at``, so all copies of a delivery fall in the same hour: a group
    of n rows holds n - 1 redeliveries.
    """
    late = F.col("arrived_at") > F.col("booked_at") + F.expr(LATE_AFTER)
    return (feed_stream
            .withColumn("window_start", F.window("booked_at", "1 hour").start)
            .groupBy("window_start", *DELIVERY_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(late, 1).otherwise(0)).alias("late_rows")))


def hourly_bookings(spark: SparkSession, table_path: str) -> DataFrame:
    """``(window_start, events, redeliveries, late)`` from the stored per-key counts."""
    per_key = current_rows(spark, table_path, ["window_start", *DELIVERY_KEY])
    return per_key.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("events"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("redeliveries"),
        F.sum("late_rows").cast("bigint").alias("late"))


HOURLY_BOOKINGS_SQL = """
WITH k AS (
  SELECT date_trunc('hour', booked_at) AS window_start, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE arrived_at > booked_at + INTERVAL 1 HOUR) AS late
  FROM reservation_feed
  GROUP BY date_trunc('hour', booked_at), id, customer_id, room_id, start_date, end_date, booked_at)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(SUM(n) AS BIGINT) AS events,
       CAST(SUM(n - 1) AS BIGINT) AS redeliveries, CAST(SUM(late) AS BIGINT) AS late
FROM k GROUP BY window_start
"""


# Revenue totals maintained from the charges stream.

def read_charge_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSAKSI.struct).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def charge_total_updates(charges: DataFrame) -> DataFrame:
    """Running charge total per reservation id, kept in streaming state.

    Each micro-batch touches only the state of the reservations it charges,
    so its cost follows the batch, not the size of the reservation table.
    """
    return charges.groupBy("reservation_id").agg(
        F.sum(F.col("room_price").cast("decimal(20,2)")).cast(CHARGE_SUM_TYPE).alias("charged"))


def charge_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-reservation charge totals: the newest row per reservation id."""
    return current_rows(spark, table_path, ["reservation_id"]).select("reservation_id", "charged")


def revenue_table(spark: SparkSession, table_path: str, reservation: DataFrame,
                  guest: DataFrame) -> DataFrame:
    """The revenue report over the stored per-reservation totals.

    Reservation and guest rows are joined as stored, exactly as in the batch
    report: a repeated row multiplies its totals and charges of unknown
    reservations drop out.
    """
    totals = charge_totals(spark, table_path)
    stays = reservation.join(totals, reservation["id"] == totals["reservation_id"], "inner") \
        .drop("reservation_id")
    names = broadcast_if_small(guest.select(F.col("id").alias("guest_id"),
                                            F.col("name").alias("customer_name")))
    joined = stays.join(names, stays["customer_id"] == names["guest_id"], "inner")
    return joined.groupBy(F.col("id").alias("reservation_id"), "start_date", "end_date",
                          "customer_name") \
        .agg(F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_price"))
