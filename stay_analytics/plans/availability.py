"""Room availability over date ranges.

The availability check answers "is this room free between these dates?" for
a whole table of requests at once.  A reservation blocks a request when it is
for the same room id and ``start_date <= request.end_date`` and
``end_date >= request.start_date``: both ends are inclusive, so checking in
on another guest's checkout day is a conflict.  Requests name room *ids*;
callers holding room numbers join to ``room`` first.

Range matching goes through the bucketed overlap join, so a room with many
reservations does not turn into a quadratic task; overlap counts switch to
pair-free prefix counting when a room's date bucket is too busy to pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    AVAILABLE_RANGE_TEXT,
    AVAILABLE_TEXT,
    NOT_AVAILABLE_RANGE_TEXT,
    NOT_AVAILABLE_TEXT,
)
from stay_analytics.operators.interval_counts import count_overlaps
from stay_analytics.operators.intervals import overlap_pairs


def request_overlaps(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """``(request_id, reservation_id)`` for every request and overlapping reservation row."""
    pairs = overlap_pairs(
        requests, reservation,
        left_key="room", right_key="room_id",
        left_carry=["request_id"], right_carry=["id"], prune_right=True,
    )
    return pairs.select(F.col("l_request_id").alias("request_id"),
                        F.col("r_id").alias("reservation_id"))


def overlap_counts(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """``(request_id, room, overlap_count)``, one row per request, 0 when nothing overlaps.

    Requests are paired with reservations only while the busiest room and
    date bucket is provably small; otherwise the count comes from prefix
    counts of starts and ends, so a busy room costs no more than a quiet one.
    """
    counts = count_overlaps(requests, reservation, probe_id="request_id", probe_key="room",
                            stored_key="room_id")
    return (requests.select("request_id", "room")
            .join(counts, "request_id", "left")
            .select("request_id", "room",
                    F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlap_count")))


def _message(free, free_text: str, taken_text: str):
    room_text = F.col("room").cast("string")
    return F.when(F.col("room").isNotNull(),
                  F.when(free, F.concat(F.lit("Room "), room_text, F.lit(free_text)))
                  .otherwise(F.concat(F.lit("Room "), room_text, F.lit(taken_text))))


def check_room_availability(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per request: overlapping reservation rows, and "available" only when there are none."""
    counts = overlap_counts(requests, reservation)
    return counts.select(
        "request_id", "overlap_count",
        _message(F.col("overlap_count") == 0, AVAILABLE_TEXT, NOT_AVAILABLE_TEXT)
        .alias("availability"))


def check_room_availability_dump(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """The older variant: "available" only when exactly one reservation overlaps.

    Kept as stored behaviour: a free room is reported not available.
    """
    counts = overlap_counts(requests, reservation)
    return counts.select(
        "request_id", "overlap_count",
        _message(F.col("overlap_count") == 1, AVAILABLE_RANGE_TEXT, NOT_AVAILABLE_RANGE_TEXT)
        .alias("availability"))


_OVERLAP_COUNT_SQL = """
SELECT q.request_id, q.room, COUNT(r.id) AS overlap_count
FROM room_request q LEFT JOIN reservation r
  ON r.room_id = q.room AND r.start_date <= q.end_date AND r.end_date >= q.start_date
GROUP BY q.request_id, q.room
"""

CHECK_ROOM_AVAILABILITY_SQL = f"""
SELECT request_id, CAST(overlap_count AS BIGINT) AS overlap_count,
       CASE WHEN overlap_count = 0 THEN 'Room ' || room || ' is available .'
            ELSE 'Room ' || room || ' is not available. ' END AS availability
FROM ({_OVERLAP_COUNT_SQL}) c
"""

CHECK_ROOM_AVAILABILITY_DUMP_SQL = f"""
SELECT request_id, CAST(overlap_count AS BIGINT) AS overlap_count,
       CASE WHEN overlap_count = 1 THEN 'Room ' || room || ' is available for the specified date range.'
            ELSE 'Room ' || room || ' is not available for the specified date range.' END
           AS availability
FROM ({_OVERLAP_COUNT_SQL}) c
"""


def interval_overlap_join(requests: DataFrame, reservation: DataFrame) -> DataFrame:
    """Each request paired with every overlapping reservation row of its room.

    Requests with no overlapping reservation appear once with a null
    ``reservation_id``.
    """
    pairs = request_overlaps(requests, reservation)
    return requests.select("request_id").join(pairs, "request_id", "left") \
        .select("request_id", "reservation_id")


INTERVAL_OVERLAP_JOIN_SQL = """
SELECT q.request_id, r.id AS reservation_id
FROM room_request q LEFT JOIN reservation r
  ON r.room_id = q.room AND r.start_date <= q.end_date AND r.end_date >= q.start_date
"""

# Date range used when the range-based jobs run without explicit bounds.
FILTER_RANGE = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))
FREE_ROOM_RANGE = (dt.date(2025, 8, 1), dt.date(2025, 8, 7))


def filter_date_overlap(reservation: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Reservation rows touching ``[lo, hi]``, both ends inclusive; null dates excluded.

    Both predicates are plain comparisons with literals, so they reach the
    Parquet scan as pushed filters and skip row groups by their statistics.
    """
    return reservation.where((F.col("start_date") <= F.lit(hi)) & (F.col("end_date") >= F.lit(lo)))


FILTER_DATE_OVERLAP_SQL = """
SELECT id, customer_id, room_id, start_date, end_date FROM reservation
WHERE start_date <= DATE '2024-07-31' AND end_date >= DATE '2024-07-01'
"""


def available_rooms_in_range(room: DataFrame, reservation: DataFrame,
                             lo: dt.date, hi: dt.date) -> DataFrame:
    """Rooms with no reservation overlapping ``[lo, hi]``, listed with their stored data."""
    busy = filter_date_overlap(reservation, lo, hi).select(F.col("room_id").alias("busy_id")) \
        .where(F.col("busy_id").isNotNull()).distinct()
    return room.join(busy, room["id"] == busy["busy_id"], "left_anti") \
        .select("id", "room_number", "type", "price")


AVAILABLE_ROOMS_IN_RANGE_SQL = """
SELECT id, room_number, type, price FROM room
WHERE id NOT IN (SELECT room_id FROM reservation
                 WHERE room_id IS NOT NULL
                   AND start_date <= DATE '2025-08-07' AND end_date >= DATE '2025-08-01')
"""


def distinct_reservations(reservation: DataFrame) -> DataFrame:
    """Reservations once per id (rows equal in id are copies of one another)."""
    return reservation.dropDuplicates(["id"])


def double_booking_pairs(reservation: DataFrame) -> DataFrame:
    """Every pair of distinct reservations of one room whose inclusive ranges overlap.

    ``overlap_days`` counts the calendar days both ranges share, none if a stay is reversed.
    """
    once = distinct_reservations(reservation)
    pairs = overlap_pairs(once, once, left_key="room_id", right_key="room_id",
                          left_carry=["id"], right_carry=["id"],
                          condition=F.col("l_id") < F.col("r_id"))
    shared = F.datediff(F.least("l_end", "r_end"), F.greatest("l_start", "r_start")) + 1
    return pairs.select(F.col("key").alias("room_id"), F.col("l_id").alias("first_id"),
                        F.col("r_id").alias("second_id"),
                        F.greatest(F.lit(0), shared).cast("int").alias("overlap_days"))


DOUBLE_BOOKING_PAIRS_SQL = """
WITH once AS (SELECT DISTINCT id, room_id, start_date, end_date FROM reservation)
SELECT a.room_id, a.id AS first_id, b.id AS second_id,
       CAST(greatest(0, date_diff('day', greatest(a.start_date, b.start_date),
                                  least(a.end_date, b.end_date)) + 1) AS INTEGER) AS overlap_days
FROM once a JOIN once b ON a.room_id = b.room_id AND a.id < b.id
 AND a.start_date <= b.end_date AND a.end_date >= b.start_date
"""
