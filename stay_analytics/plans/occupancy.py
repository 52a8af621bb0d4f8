"""Occupancy and stay-length analytics.

A reservation *holds* its room on every day from ``start_date`` through
``end_date`` (both inclusive, the availability rule) and *books* the nights
``start_date <= d < end_date``.  Reversed ranges and null dates or rooms hold
nothing.  Reservations are taken once per id.

Day-level questions expand each stay into its days with ``sequence`` +
``explode`` on the executors; the work grows with the number of nights, and
every aggregation after it is a two-stage (partial, then final) hash
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import nights
from stay_analytics.plans.availability import distinct_reservations


def held_days(reservation: DataFrame) -> DataFrame:
    """``(id, room_id, day)`` for every day a reservation holds its room."""
    once = distinct_reservations(reservation)
    valid = once.where(F.col("room_id").isNotNull() & F.col("start_date").isNotNull()
                       & F.col("end_date").isNotNull()
                       & (F.col("start_date") <= F.col("end_date")))
    return valid.select("id", "room_id",
                        F.explode(F.sequence("start_date", "end_date")).alias("day"))


def room_occupancy_by_day(reservation: DataFrame) -> DataFrame:
    """Per held day: distinct rooms held and reservations holding a room."""
    per_room = held_days(reservation).groupBy("day", "room_id").agg(F.count(F.lit(1)).alias("n"))
    return per_room.groupBy("day").agg(
        F.count(F.lit(1)).alias("rooms_held"),
        F.sum("n").cast("bigint").alias("reservations"))


_ONCE_SQL = "(SELECT DISTINCT id, customer_id, room_id, start_date, end_date FROM reservation)"

_HELD_DAYS_SQL = f"""
SELECT id, room_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
FROM {_ONCE_SQL} o
WHERE room_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_date <= end_date
"""

ROOM_OCCUPANCY_BY_DAY_SQL = f"""
SELECT day, COUNT(DISTINCT room_id) AS rooms_held, COUNT(*) AS reservations
FROM ({_HELD_DAYS_SQL}) h GROUP BY day
"""


def room_utilization(room: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per room id and year: nights booked (overlaps counted once) and share of the year."""
    once = distinct_reservations(reservation)
    valid = once.where(F.col("room_id").isNotNull() & (F.col("start_date") < F.col("end_date")))
    booked = valid.select(
        "room_id",
        F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("night"),
    ).distinct()
    rooms = room.select(F.col("id").alias("room_id")).distinct()
    per_year = booked.join(rooms, "room_id", "left_semi") \
        .groupBy("room_id", F.year("night").alias("year")) \
        .agg(F.count(F.lit(1)).alias("booked_nights"))
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                              F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return per_year.select("room_id", "year", "booked_nights",
                           (F.col("booked_nights") / days_in_year).alias("utilization"))


ROOM_UTILIZATION_SQL = f"""
WITH nights AS (
  SELECT DISTINCT room_id,
         CAST(unnest(generate_series(start_date, end_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE)
             AS night
  FROM {_ONCE_SQL} o
  WHERE room_id IS NOT NULL AND start_date < end_date)
SELECT room_id, CAST(year(night) AS INTEGER) AS year, COUNT(*) AS booked_nights,
       COUNT(*) / CAST(date_diff('day', make_date(year(night), 1, 1),
                                 make_date(year(night) + 1, 1, 1)) AS DOUBLE) AS utilization
FROM nights WHERE room_id IN (SELECT id FROM room)
GROUP BY room_id, year(night)
"""


def stay_length_distribution(reservation: DataFrame) -> DataFrame:
    """How many reservations last each number of nights (null when a date is null)."""
    once = distinct_reservations(reservation)
    return once.groupBy(nights().alias("nights")).agg(F.count(F.lit(1)).alias("reservations"))


STAY_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST(date_diff('day', start_date, end_date) AS INTEGER) AS nights, COUNT(*) AS reservations
FROM {_ONCE_SQL} o GROUP BY 1
"""


def revenue_per_available_room(room: DataFrame, reservation: DataFrame, transaksi: DataFrame
                               ) -> DataFrame:
    """Monthly average daily rate and revenue per available room-night.

    Per calendar month with at least one booked night: ``nights_sold`` =
    distinct (room, night) pairs booked by reservations of known rooms (nights
    ``start_date <= d < end_date``, overlaps counted once);
    ``nights_available`` = rooms in the room table times the days of the month;
    ``charged`` = charges (each once) of stays of known rooms starting that
    month; ``adr`` = charged / nights_sold; ``revpar`` = charged /
    nights_available.
    """
    once = distinct_reservations(reservation)
    rooms = room.select(F.col("id").alias("room_id")).where(F.col("room_id").isNotNull()).distinct()
    known = once.join(rooms, "room_id", "left_semi")
    sold = (known.where(F.col("start_date") < F.col("end_date"))
            .select("room_id", F.explode(F.sequence("start_date", F.date_sub("end_date", 1)))
                    .alias("night"))
            .distinct()
            .groupBy(F.trunc("night", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("nights_sold")))
    charges = transaksi.dropDuplicates(["id"]).groupBy("reservation_id").agg(
        F.sum(F.col("room_price").cast("decimal(20,2)")).alias("charged"))
    by_month = (known.where(F.col("start_date").isNotNull())
                .join(charges, known["id"] == charges["reservation_id"], "inner")
                .groupBy(F.trunc("start_date", "month").alias("month"))
                .agg(F.sum("charged").alias("charged")))
    room_count = rooms.count()
    days = F.datediff(F.add_months("month", 1), F.col("month"))
    out = sold.join(by_month, "month", "left").select(
        "month", "nights_sold",
        (F.lit(room_count) * days).cast("bigint").alias("nights_available"),
        F.coalesce(F.col("charged"), F.lit(0)).cast("decimal(30,2)").alias("charged"))
    return out.select(
        "month", "nights_sold", "nights_available", "charged",
        (F.col("charged").cast("double") / F.col("nights_sold")).alias("adr"),
        (F.col("charged").cast("double") / F.col("nights_available")).alias("revpar"))


REVENUE_PER_AVAILABLE_ROOM_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation WHERE room_id IN (SELECT id FROM room)),
     sold AS (
       SELECT CAST(date_trunc('month', night) AS DATE) AS month, COUNT(*) AS nights_sold
       FROM (SELECT DISTINCT room_id,
                    CAST(unnest(generate_series(start_date, end_date - INTERVAL 1 DAY, INTERVAL 1 DAY))
                         AS DATE) AS night
             FROM once WHERE start_date < end_date)
       GROUP BY 1),
     ch AS (SELECT reservation_id, SUM(room_price) AS charged
            FROM (SELECT DISTINCT * FROM transaksi) GROUP BY reservation_id),
     by_month AS (
       SELECT CAST(date_trunc('month', o.start_date) AS DATE) AS month, SUM(ch.charged) AS charged
       FROM once o JOIN ch ON ch.reservation_id = o.id
       WHERE o.start_date IS NOT NULL GROUP BY 1),
     rooms AS (SELECT COUNT(DISTINCT id) AS n FROM room)
SELECT s.month, s.nights_sold,
       CAST((SELECT n FROM rooms) * date_diff('day', s.month, s.month + INTERVAL 1 MONTH) AS BIGINT)
           AS nights_available,
       CAST(COALESCE(b.charged, 0) AS DECIMAL(30,2)) AS charged,
       CAST(COALESCE(b.charged, 0) AS DOUBLE) / s.nights_sold AS adr,
       CAST(COALESCE(b.charged, 0) AS DOUBLE)
           / ((SELECT n FROM rooms) * date_diff('day', s.month, s.month + INTERVAL 1 MONTH)) AS revpar
FROM sold s LEFT JOIN by_month b ON b.month = s.month
"""
