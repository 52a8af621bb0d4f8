"""The reservation feed as a stream: ingest, payments, availability flags and alerts.

The feed is read with Structured Streaming from a landing folder (new
Parquet files appear as senders deliver), with a declared schema.  Each
micro-batch is handled by ``foreachBatch``, which applies the same decision
rules as the batch jobs (``plans.ingest``) and writes its effects.

Correctness across micro-batches and restarts rests on three rules:

* every output of micro-batch *n* is written to its own folder
  ``.../batch_id=n`` with overwrite, so a replayed batch replaces its own
  earlier attempt instead of adding to it;
* micro-batch *n* reads only folders of batches before *n* as its history,
  so a replay never sees its own earlier output;
* history is the stored table plus every accepted row so far, however old:
  no watermark drops anything, because a booking can clash with one made
  long ago.

Batches are processed in arrival order, which the feed promises matches
``event_id`` order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stay_analytics.functions.columns import ROOM_FLAG_AVAILABLE
from stay_analytics.plans import ingest
from stay_analytics.schema import RESERVATION_FEED
from stay_analytics.streaming.batch_table import BatchTable

# Folder names of the stream's tables inside its store.
DECISIONS, RESERVATIONS, QUARANTINE, PAYMENTS, ALERTS, ROOMS, MAX_IDS = (
    "decisions", "reservation", "quarantine", "payment", "alert", "room", "max_id")


def read_feed_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with the declared feed schema."""
    reader = (spark.readStream.schema(RESERVATION_FEED.struct)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


@dataclass
class FeedStore:
    """Folders written by the feed stream under ``root``."""

    spark: SparkSession
    root: str
    _tables: dict[str, BatchTable] = field(default_factory=dict)

    def table(self, name: str) -> BatchTable:
        if name not in self._tables:
            self._tables[name] = BatchTable(self.spark, f"{self.root.rstrip('/')}/{name}")
        return self._tables[name]

    def batch_path(self, table: str, batch_id: int) -> str:
        return self.table(table).batch_path(batch_id)

    def write_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        self.table(table).write(batch_id, df)

    def before(self, table: str, batch_id: int) -> DataFrame | None:
        return self.table(table).before(batch_id)

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def latest_batch(self, table: str) -> DataFrame:
        """Rows of the newest batch folder of ``table``."""
        df = self.read(table)
        last = df.agg(F.max("batch_id")).first()[0]
        return df.where(F.col("batch_id") == last).drop("batch_id")


@dataclass
class FeedSinks:
    """Which effects of accepted reservations a feed stream writes."""

    payments: bool = False
    alerts: bool = False
    rooms: bool = False
    # Payment stamp; None stamps the micro-batch's processing time in whole seconds.
    payment_time: dt.datetime | None = None


class FeedBatchHandler:
    """Applies the insert rules to one micro-batch and writes its effects."""

    def __init__(self, store: FeedStore, stored: DataFrame, guest: DataFrame, room: DataFrame,
                 sinks: FeedSinks):
        self.store = store
        self.stored = stored.select("id", "customer_id", "room_id", "start_date", "end_date")
        self.guest = guest
        self.room = room
        self.sinks = sinks
        self._stored_max: int | None = None

    def largest_id_before(self, batch_id: int) -> int:
        """Largest stored or accepted id before this batch, without rescanning history.

        The stored table's maximum is read once per run; every batch records
        the maximum after it in a one-row table.
        """
        if self._stored_max is None:
            self._stored_max = ingest.max_id(self.stored)
        earlier = self.store.before(MAX_IDS, batch_id)
        recorded = ingest.max_id(earlier, "max_id") if earlier is not None else 0
        return max(self._stored_max, recorded)

    def earlier_delivery_keys(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Delivery keys of earlier batches that can match this batch.

        Copies of a delivery share ``booked_at``, so only earlier rows inside
        the batch's ``booked_at`` span can be its redeliveries; the span is a
        pushed-down filter on the stored decisions.
        """
        earlier = self.store.before(DECISIONS, batch_id)
        if earlier is None:
            return None
        span = batch.agg(F.min("booked_at").alias("lo"), F.max("booked_at").alias("hi")).first()
        if span is None or span.lo is None:
            return earlier.select(*ingest.DELIVERY_KEY).limit(0)
        return earlier.where(F.col("booked_at").between(span.lo, span.hi)) \
            .select(*ingest.DELIVERY_KEY)

    def history(self, batch_id: int) -> DataFrame:
        earlier = self.store.before(RESERVATIONS, batch_id)
        if earlier is None:
            return self.stored
        return self.stored.unionByName(
            earlier.select("id", "customer_id", "room_id", "start_date", "end_date"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        history = self.history(batch_id)
        largest = self.largest_id_before(batch_id)
        decisions = ingest.decide(batch, self.guest, self.room, history,
                                  self.earlier_delivery_keys(batch, batch_id),
                                  materialize=False, stored_max=largest)
        store.write_batch(DECISIONS, batch_id, decisions)
        decided = self.store.spark.read.parquet(store.batch_path(DECISIONS, batch_id))
        top = ingest.max_id(decided, "reservation_id")
        store.write_batch(MAX_IDS, batch_id, self.store.spark.createDataFrame(
            [(max(largest, top),)], "max_id bigint"))

        accepted = ingest.accepted_reservations(decided)
        store.write_batch(RESERVATIONS, batch_id, accepted)
        store.write_batch(QUARANTINE, batch_id, decided.where(F.col("status") == ingest.REJECTED)
                          .select("event_id", "reasons", "id", "customer_id", "room_id",
                                  "start_date", "end_date", "booked_at", "arrived_at"))
        accepted = self.store.spark.read.parquet(store.batch_path(RESERVATIONS, batch_id))

        if self.sinks.payments:
            store.write_batch(PAYMENTS, batch_id,
                              ingest.process_payment(accepted, self.room, self.sinks.payment_time))
        if self.sinks.alerts or self.sinks.rooms:
            counts = ingest.reservation_overlap_count(accepted, history)
            if self.sinks.alerts:
                store.write_batch(ALERTS, batch_id, counts.where(F.col("overlap_count") > 0)
                                  .select("reservation_id", "room_id", "overlap_count",
                                          "arrived_at"))
            if self.sinks.rooms:
                previous = store.before(ROOMS, batch_id)
                if previous is not None:
                    last = previous.agg(F.max("_batch")).first()[0]
                    previous = previous.where(F.col("_batch") == last)
                rooms = ingest.update_room_availability(self.room, counts, previous)
                store.write_batch(ROOMS, batch_id, rooms.withColumn("_batch", F.lit(batch_id)))


def start_feed_stream(feed_stream: DataFrame, handler: FeedBatchHandler, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    writer = (feed_stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_statuses(store: FeedStore) -> DataFrame:
    """``(event_id, reservation_id, status)`` for every feed row processed so far."""
    return store.read(DECISIONS).select("event_id", "reservation_id", "status")


def all_reservations(store: FeedStore, stored: DataFrame) -> DataFrame:
    """The stored reservations followed by every row accepted from the feed so far."""
    return stored.unionByName(store.read(RESERVATIONS).select(*stored.columns))


def payments(store: FeedStore) -> DataFrame:
    return store.read(PAYMENTS).select("reservation_id", "amount", "payment_date")


def alerts(store: FeedStore) -> DataFrame:
    return store.read(ALERTS).select("reservation_id", "room_id", "overlap_count", "arrived_at")


def current_rooms(store: FeedStore, room: DataFrame) -> DataFrame:
    """The newest room snapshot, or every room Available when no batch has run."""
    try:
        return store.latest_batch(ROOMS).select("id", "room_number", "type", "price",
                                                "availability")
    except AnalysisException:
        return room.select("id", "room_number", "type", "price",
                           F.lit(ROOM_FLAG_AVAILABLE).alias("availability"))
