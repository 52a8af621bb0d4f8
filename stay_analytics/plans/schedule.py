"""Per-room schedules: chains of overlapping bookings and the free windows between stays.

Both merge each room's date ranges into islands with ``number_islands``,
which orders rows globally by (room, start, id) and uses distributed running
scans instead of one window per room, so a very busy room is not sorted in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.operators.islands import number_islands
from stay_analytics.plans.availability import distinct_reservations


def _valid_stays(reservation: DataFrame) -> DataFrame:
    once = distinct_reservations(reservation)
    return once.where(F.col("room_id").isNotNull() & F.col("start_date").isNotNull()
                      & F.col("end_date").isNotNull()
                      & (F.col("start_date") <= F.col("end_date"))) \
        .select("id", "room_id", "start_date", "end_date")


def booking_islands(reservation: DataFrame) -> DataFrame:
    """Per reservation: its island (linked through shared days within one room) and size."""
    numbered = number_islands(_valid_stays(reservation), "room_id", "start_date", "end_date", "id") \
        .checkpoint(eager=True)
    per_island = numbered.groupBy("island").agg(
        F.min("id").alias("island_id"), F.count(F.lit(1)).alias("island_size"))
    return numbered.join(per_island, "island", "inner").select(
        F.col("id").alias("reservation_id"), "room_id", "island_id", "island_size")


BOOKING_ISLANDS_SQL = """
WITH RECURSIVE s AS (
  SELECT DISTINCT id, room_id, start_date, end_date FROM reservation
  WHERE room_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date),
o AS (
  SELECT *, max(end_date) OVER (PARTITION BY room_id ORDER BY start_date, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM s),
n AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR start_date > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY room_id ORDER BY start_date, id) AS island
  FROM o)
SELECT id AS reservation_id, room_id,
       min(id) OVER (PARTITION BY room_id, island) AS island_id,
       COUNT(*) OVER (PARTITION BY room_id, island) AS island_size
FROM n
"""


def room_free_gaps(reservation: DataFrame) -> DataFrame:
    """Free windows between consecutive held periods of each room.

    Held periods are the union of the rooms' inclusive day ranges, where
    ranges that overlap or touch on adjacent days join.
    """
    numbered = number_islands(_valid_stays(reservation), "room_id", "start_date", "end_date", "id",
                              gap_days=1)
    periods = numbered.groupBy("room_id", "island").agg(
        F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day"))
    # Island numbers run consecutively in (room, start) order, so the period
    # before island n of a room is island n - 1 of the same room.
    earlier = periods.select(F.col("room_id").alias("prev_room"),
                             (F.col("island") + 1).alias("next_island"),
                             F.col("last_day").alias("prev_last"))
    pairs = periods.join(earlier, (periods["room_id"] == earlier["prev_room"])
                         & (periods["island"] == earlier["next_island"]), "inner")
    gap_start = F.date_add("prev_last", 1)
    gap_end = F.date_sub("first_day", 1)
    return pairs.select("room_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"),
                        (F.datediff(gap_end, gap_start) + 1).alias("gap_days"))


ROOM_FREE_GAPS_SQL = """
WITH s AS (
  SELECT DISTINCT id, room_id, start_date, end_date FROM reservation
  WHERE room_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date),
o AS (
  SELECT *, max(end_date) OVER (PARTITION BY room_id ORDER BY start_date, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM s),
n AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY room_id ORDER BY start_date, id) AS period
  FROM o),
p AS (SELECT room_id, period, min(start_date) AS first_day, max(end_date) AS last_day
      FROM n GROUP BY room_id, period),
g AS (SELECT room_id, lag(last_day) OVER (PARTITION BY room_id ORDER BY period) AS prev_last,
             first_day FROM p)
SELECT room_id, CAST(prev_last + 1 AS DATE) AS gap_start, CAST(first_day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev_last + 1, first_day - 1) + 1 AS INTEGER) AS gap_days
FROM g WHERE prev_last IS NOT NULL
"""
