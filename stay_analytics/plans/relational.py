"""Small relational building blocks of the reports, each runnable on its own.

The reports are made of a handful of relational constructs: aliased
projections, derived tables, equality and date-range filters, two-way labels,
group filters, foreign-key joins, ``IN`` flags, primary-key lookups, exact
decimal sums, counts, ordered reads, top-k, and date, decimal and text
arithmetic.  Each function here shows one construct over whole tables with
Spark's built-in operators; the reports use the same constructs inline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    AVAILABLE_TEXT,
    CHARGE_SUM_TYPE,
    REVENUE_SUM_TYPE,
    charge_sum,
    nights,
    overlaps,
    stay_price,
)
from stay_analytics.plans import pricing

# Days from year 0 to 1970-01-01 in the proleptic calendar used by TO_DAYS.
TO_DAYS_EPOCH = 719528
# Room used by the single-key examples (the busiest room).
EXAMPLE_ROOM = 1
EXAMPLE_RANGE = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))
# Threshold for the group filter and the two-way label, in currency units.
EXAMPLE_THRESHOLD = "200.00"


def project_alias(reservation: DataFrame) -> DataFrame:
    """Columns selected and renamed through a table alias."""
    r = reservation.alias("r")
    return r.select(F.col("r.id").alias("reservation_id"), F.col("r.start_date"),
                    F.col("r.end_date"))


PROJECT_ALIAS_SQL = "SELECT r.id AS reservation_id, r.start_date, r.end_date FROM reservation r"


def derived_table(transaksi: DataFrame, reservation: DataFrame) -> DataFrame:
    """A derived table computes amount times nights per joined pair; the outer query sums it."""
    pairs = transaksi.join(reservation, transaksi["reservation_id"] == reservation["id"], "inner") \
        .select((transaksi["room_price"] * nights()).alias("total_price"))
    return pairs.agg(F.sum(F.col("total_price").cast("decimal(28,2)")).cast(REVENUE_SUM_TYPE)
                     .alias("total_money_gained"))


DERIVED_TABLE_SQL = """
SELECT CAST(SUM(total_price) AS DECIMAL(38,2)) AS total_money_gained
FROM (SELECT t.room_price * date_diff('day', r.start_date, r.end_date) AS total_price
      FROM transaksi t JOIN reservation r ON t.reservation_id = r.id) s
"""


def filter_equals(reservation: DataFrame, room_id: int = EXAMPLE_ROOM) -> DataFrame:
    """Reservation rows of one room (an equality filter pushed to the scan)."""
    return reservation.where(F.col("room_id") == F.lit(room_id))


FILTER_EQUALS_SQL = f"SELECT * FROM reservation WHERE room_id = {EXAMPLE_ROOM}"


def case_when_label(room: DataFrame, threshold: str = EXAMPLE_THRESHOLD) -> DataFrame:
    """Two-way label; a null condition (null price) takes the else branch."""
    label = F.when(F.col("price") > F.lit(threshold).cast("decimal(10,2)"), F.lit("above")) \
        .otherwise(F.lit("not above"))
    return room.select("id", label.alias("price_band"))


CASE_WHEN_LABEL_SQL = f"""
SELECT id, CASE WHEN price > {EXAMPLE_THRESHOLD} THEN 'above' ELSE 'not above' END AS price_band
FROM room
"""


def having_filter(transaksi: DataFrame, threshold: str = EXAMPLE_THRESHOLD) -> DataFrame:
    """Reservation ids whose summed charges exceed ``threshold`` (a filter on an aggregate)."""
    totals = transaksi.groupBy("reservation_id").agg(charge_sum("room_price").alias("total"))
    return totals.where(F.col("total") > F.lit(threshold).cast("decimal(10,2)"))


HAVING_FILTER_SQL = f"""
SELECT reservation_id, CAST(SUM(room_price) AS DECIMAL(30,2)) AS total FROM transaksi
GROUP BY reservation_id HAVING SUM(room_price) > {EXAMPLE_THRESHOLD}
"""


def inner_equi_join(reservation: DataFrame, guest: DataFrame) -> DataFrame:
    """Many-to-one join along the guest foreign key."""
    g = guest.select(F.col("id").alias("guest_id"), F.col("name").alias("customer_name"))
    return reservation.join(g, reservation["customer_id"] == g["guest_id"], "inner") \
        .select(F.col("id").alias("reservation_id"), "customer_name")


INNER_EQUI_JOIN_SQL = """
SELECT r.id AS reservation_id, g.name AS customer_name
FROM reservation r JOIN guest g ON r.customer_id = g.id
"""


def three_way_join(guest: DataFrame, reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Guest, reservation and charge chained: one row per charge."""
    g = guest.select(F.col("id").alias("guest_id"), F.col("name").alias("customer_name"))
    r = reservation.select(F.col("id").alias("rid"), "customer_id")
    return (g.join(r, g["guest_id"] == r["customer_id"], "inner")
            .join(transaksi, F.col("rid") == transaksi["reservation_id"], "inner")
            .select(F.col("rid").alias("reservation_id"), "customer_name", "room_price"))


THREE_WAY_JOIN_SQL = """
SELECT r.id AS reservation_id, g.name AS customer_name, t.room_price
FROM guest g JOIN reservation r ON g.id = r.customer_id JOIN transaksi t ON r.id = t.reservation_id
"""


def in_subquery_flag(room: DataFrame, reservation: DataFrame) -> DataFrame:
    """``IN (subquery)`` used as a value: one row per room, never duplicated."""
    reserved = reservation.select("room_id").where(F.col("room_id").isNotNull()).distinct()
    flagged = room.join(reserved, room["id"] == reserved["room_id"], "left")
    return flagged.select("id", F.col("room_id").isNotNull().alias("reserved"))


IN_SUBQUERY_FLAG_SQL = """
SELECT id, id IN (SELECT room_id FROM reservation WHERE room_id IS NOT NULL) AS reserved FROM room
"""


def scalar_lookup(ids: DataFrame, reservation: DataFrame, room: DataFrame) -> DataFrame:
    """Primary-key lookups of a stay's price for a table of ids; unknown ids give null."""
    return pricing.reservation_total_price(reservation, room, ids)


SCALAR_LOOKUP_SQL = f"""
WITH ids AS (SELECT id AS reservation_id FROM reservation_feed WHERE id IS NOT NULL),
     price AS ({pricing.RESERVATION_TOTAL_PRICE_SQL})
SELECT i.reservation_id, p.total_price FROM ids i LEFT JOIN price p USING (reservation_id)
"""


def global_sum(transaksi: DataFrame) -> DataFrame:
    """Exact decimal sum of all charges; null on empty input."""
    return transaksi.agg(charge_sum("room_price").alias("total"))


GLOBAL_SUM_SQL = "SELECT CAST(SUM(room_price) AS DECIMAL(30,2)) AS total FROM transaksi"


def grouped_sum(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Charges summed by (reservation id, guest id): a two-key grouped sum."""
    joined = reservation.join(transaksi, reservation["id"] == transaksi["reservation_id"], "inner")
    return joined.groupBy(reservation["id"].alias("reservation_id"), "customer_id") \
        .agg(charge_sum("room_price").cast(CHARGE_SUM_TYPE).alias("total"))


GROUPED_SUM_SQL = """
SELECT r.id AS reservation_id, r.customer_id, CAST(SUM(t.room_price) AS DECIMAL(30,2)) AS total
FROM reservation r JOIN transaksi t ON r.id = t.reservation_id GROUP BY r.id, r.customer_id
"""


def filtered_count(reservation: DataFrame, room_id: int = EXAMPLE_ROOM,
                   lo: dt.date = EXAMPLE_RANGE[0], hi: dt.date = EXAMPLE_RANGE[1]) -> DataFrame:
    """``COUNT(*)`` of one room's reservations touching a range: one row, 0 on no match."""
    hit = (F.col("room_id") == F.lit(room_id)) & overlaps(
        F.col("start_date"), F.col("end_date"), F.lit(lo), F.lit(hi))
    return reservation.where(hit).agg(F.count(F.lit(1)).alias("overlap_count"))


FILTERED_COUNT_SQL = f"""
SELECT COUNT(*) AS overlap_count FROM reservation
WHERE room_id = {EXAMPLE_ROOM} AND start_date <= DATE '{EXAMPLE_RANGE[1]}'
  AND end_date >= DATE '{EXAMPLE_RANGE[0]}'
"""


def order_by_date(reservation: DataFrame) -> DataFrame:
    """Reservations by start date, ties broken by id (a total order)."""
    return reservation.orderBy(F.asc_nulls_first("start_date"), F.asc("id"))


ORDER_BY_DATE_SQL = "SELECT * FROM reservation ORDER BY start_date ASC NULLS FIRST, id"


def top_k(transaksi: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` reservation ids with the largest charge totals, ties by id."""
    totals = transaksi.groupBy("reservation_id").agg(charge_sum("room_price").alias("total"))
    return totals.orderBy(F.desc_nulls_last("total"), F.asc("reservation_id")).limit(k)


TOP_K_SQL = """
SELECT reservation_id, CAST(SUM(room_price) AS DECIMAL(30,2)) AS total FROM transaksi
GROUP BY reservation_id ORDER BY total DESC NULLS LAST, reservation_id LIMIT 5
"""


def date_diff_days(reservation: DataFrame) -> DataFrame:
    """Signed whole days from start to end."""
    return reservation.select("id", nights().alias("nights"))


DATE_DIFF_DAYS_SQL = """
SELECT id, CAST(date_diff('day', start_date, end_date) AS INTEGER) AS nights FROM reservation
"""


def to_days(reservation: DataFrame) -> DataFrame:
    """Day numbers counted from year 0; their difference equals ``date_diff_days``."""
    return reservation.select(
        "id",
        (F.unix_date("start_date") + F.lit(TO_DAYS_EPOCH)).alias("start_day"),
        (F.unix_date("end_date") + F.lit(TO_DAYS_EPOCH)).alias("end_day"))


TO_DAYS_SQL = f"""
SELECT id, CAST(date_diff('day', DATE '1970-01-01', start_date) + {TO_DAYS_EPOCH} AS INTEGER)
           AS start_day,
       CAST(date_diff('day', DATE '1970-01-01', end_date) + {TO_DAYS_EPOCH} AS INTEGER) AS end_day
FROM reservation
"""


def decimal_arithmetic(reservation: DataFrame, room: DataFrame) -> DataFrame:
    """Integer and decimal arithmetic of the price rules, narrowed to DECIMAL(10,2)."""
    rooms = room.select(F.col("id").alias("rid"), "price")
    joined = reservation.join(rooms, reservation["room_id"] == rooms["rid"], "inner")
    return joined.select("id", (nights() + 1).alias("days_charged"),
                         stay_price("price", nights()).alias("stay_price"))


DECIMAL_ARITHMETIC_SQL = """
SELECT r.id, CAST(date_diff('day', r.start_date, r.end_date) + 1 AS INTEGER) AS days_charged,
       CAST(CASE WHEN p.raw IS NOT NULL THEN greatest(least(p.raw, 99999999.99), -99999999.99) END
            AS DECIMAL(10,2)) AS stay_price
FROM reservation r JOIN room m ON r.room_id = m.id,
     LATERAL (SELECT (date_diff('day', r.start_date, r.end_date) + 1)
                     * CAST(m.price AS DECIMAL(20,2)) AS raw) p
"""


def concat_message(room: DataFrame) -> DataFrame:
    """Text built from text and a number; null when any part is null."""
    return room.select("id", F.concat(F.lit("Room "), F.col("room_number").cast("string"),
                                      F.lit(AVAILABLE_TEXT)).alias("message"))


CONCAT_MESSAGE_SQL = "SELECT id, 'Room ' || room_number || ' is available .' AS message FROM room"


def now_timestamp(reservation: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The statement time in whole seconds next to every row (fixed when ``now`` is given)."""
    stamp = F.lit(now).cast("timestamp") if now is not None \
        else F.date_trunc("second", F.current_timestamp())
    return reservation.select("id", stamp.alias("stamped_at"))
