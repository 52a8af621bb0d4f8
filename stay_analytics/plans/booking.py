"""Booking an arrived feed as one step.

Inserting a reservation has three effects: the reservation itself, its payment and
the room's availability flag.  Here the effects of a whole feed are published in
one commit, together with a log of the events that were decided.  The log makes the
run safe to repeat: events in it are never decided again, and later deliveries of
the same booking are recognised as such.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.operators.ordered_scan import running_aggregates
from stay_analytics.plans import ingest
from stay_analytics.schema import PAYMENT, RESERVATION, RESERVATION_FEED, ROOM
from stay_analytics.sources.table_set import TableSet

FEED_LOG = T.StructType([
    *RESERVATION_FEED.struct.fields,
    T.StructField("reservation_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("payment_date", T.TimestampType()),
    T.StructField("overlap_count", T.LongType()),
])


def booking_tables(spark: SparkSession, root: str) -> TableSet:
    """The tables that a booking changes, kept under ``root``."""
    rooms = T.StructType([*ROOM.struct.fields, T.StructField("availability", T.StringType())])
    return TableSet(spark, root, {"reservation": RESERVATION.struct, "payment": PAYMENT.struct,
                                  "room": rooms, "feed_log": FEED_LOG})


def commit_reservation_feed(tables: TableSet, feed: DataFrame, guest: DataFrame,
                            now: dt.datetime | None = None) -> DataFrame:
    """Book the feed's new events; return what was decided for every event of the feed.

    Output: ``event_id, reservation_id, status, amount, overlap_count``, the last two
    null unless accepted.  Reservations, payments and room flags appear together or,
    if the run fails at any point, not at all.  A feed without new events changes nothing.
    """
    before = tables.snapshot()
    log = tables.read("feed_log", before)
    new = feed.join(log.select("event_id"), "event_id", "left_anti")
    if not new.isEmpty():
        _book(tables, before, new, guest, log, now)
    return tables.read("feed_log").join(feed.select("event_id"), "event_id", "left_semi").select(
        "event_id", "reservation_id", "status", "amount", "overlap_count")


def _book(tables: TableSet, before, new: DataFrame, guest: DataFrame, log: DataFrame,
          now: dt.datetime | None) -> None:
    room, reservation = tables.read("room", before), tables.read("reservation", before)
    decisions = ingest.decide(new, guest, room, reservation, earlier_keys=log)
    accepted = ingest.accepted_reservations(decisions)
    effects = ingest.process_payment(accepted, room, now).join(
        ingest.reservation_overlap_count(accepted, reservation)
        .select("reservation_id", "event_id", "overlap_count"), "reservation_id") \
        .drop("reservation_id")
    # The log is written first and the other tables are read off it, so that all
    # of them rest on the same stored decisions.
    log_part = tables.write_part("feed_log", decisions.join(effects, "event_id", "left"))
    booked = tables.spark.read.schema(FEED_LOG).parquet(log_part) \
        .where(F.col("status") == ingest.ACCEPTED)
    stays = booked.select(F.col("reservation_id").alias("id"), "customer_id", "room_id",
                          F.col("start").alias("start_date"), F.col("end").alias("end_date"))
    last_payment = ingest.max_id(tables.read("payment", before))
    numbered = running_aggregates(
        booked.select("event_id", "reservation_id", "amount", "payment_date",
                      F.lit(1).alias("_one")), "event_id", sums={"_number": "_one"})
    payments = numbered.withColumn("id", F.lit(last_payment) + F.col("_number"))
    tables.commit(before,
                  append={"feed_log": log_part,
                          "reservation": tables.write_part("reservation", stays),
                          "payment": tables.write_part("payment", payments)},
                  replace={"room": tables.write_part(
                      "room", ingest.update_room_availability(room, booked, previous=room))})
