"""List prices of stays, and how they compare with what was charged.

A stay's list price is the room's daily price times ``nights + 1`` (a
zero-night stay costs one day), held as DECIMAL(10,2) and clamped to its
range.  It is unrelated to the charged amounts in ``transaksi``; the three
money measures (list price, summed charges, charges times nights) are kept
apart and compared, never substituted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    CHARGE_SUM_TYPE,
    REVENUE_SUM_TYPE,
    charge_sum,
    nights,
    stay_price,
)
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.plans.availability import distinct_reservations


def reservation_total_price(reservation: DataFrame, room: DataFrame, ids: DataFrame | None = None
                            ) -> DataFrame:
    """``(reservation_id, total_price)`` for every distinct reservation id.

    With ``ids`` (a one-column DataFrame of reservation ids) only those are
    priced, and an unknown id gives a null price.
    """
    priced = _priced(distinct_reservations(reservation), room).select(
        "reservation_id", "total_price")
    if ids is None:
        return priced
    wanted = ids.select(F.col(ids.columns[0]).alias("reservation_id"))
    return wanted.join(priced, "reservation_id", "left")


def _priced(once: DataFrame, room: DataFrame) -> DataFrame:
    """Distinct reservations with their nights and list price (room joined by id)."""
    rooms = broadcast_if_small(room.select(F.col("id").alias("rid"), "price"))
    return once.join(rooms, once["room_id"] == rooms["rid"], "left").select(
        F.col("id").alias("reservation_id"),
        nights().alias("stay_nights"),
        stay_price("price", nights()).alias("total_price"))


RESERVATION_TOTAL_PRICE_SQL = """
WITH once AS (SELECT DISTINCT id, room_id, start_date, end_date FROM reservation)
SELECT o.id AS reservation_id,
       CAST(CASE WHEN p.raw IS NOT NULL
                 THEN greatest(least(p.raw, 99999999.99), -99999999.99) END
            AS DECIMAL(10,2)) AS total_price
FROM once o LEFT JOIN room m ON o.room_id = m.id,
     LATERAL (SELECT (date_diff('day', o.start_date, o.end_date) + 1)
                     * CAST(m.price AS DECIMAL(20,2)) AS raw) p
"""


def list_vs_charged_price(reservation: DataFrame, room: DataFrame, transaksi: DataFrame
                          ) -> DataFrame:
    """Per reservation id: list price, summed charges, stay revenue and their difference."""
    once = distinct_reservations(reservation)
    charges = transaksi.dropDuplicates(["id"])
    per_stay_charges = charges.groupBy("reservation_id").agg(
        charge_sum("room_price").alias("charged"))
    # Stay revenue needs each charge's amount times its stay's nights; summing
    # the amounts first and multiplying once per reservation gives the same
    # exact value, and the null cases agree: no charges, all-null amounts or
    # null nights all give null.
    joined = _priced(once, room).join(per_stay_charges, "reservation_id", "left")
    revenue = (F.col("charged") * F.col("stay_nights")).cast(REVENUE_SUM_TYPE)
    return joined.select(
        "reservation_id", "total_price",
        F.col("charged").cast(CHARGE_SUM_TYPE).alias("charged"),
        revenue.alias("stay_revenue"),
        (F.col("charged") - F.col("total_price")).cast("decimal(31,2)").alias("difference"),
    ).withColumnRenamed("total_price", "list_price")


LIST_VS_CHARGED_PRICE_SQL = f"""
WITH lp AS ({RESERVATION_TOTAL_PRICE_SQL}),
     once AS (SELECT DISTINCT id, start_date, end_date FROM reservation),
     ch AS (SELECT DISTINCT id, reservation_id, room_price FROM transaksi),
     agg AS (SELECT o.id,
                    SUM(c.room_price) AS charged,
                    SUM(c.room_price * date_diff('day', o.start_date, o.end_date)) AS stay_revenue
             FROM once o LEFT JOIN ch c ON c.reservation_id = o.id GROUP BY o.id)
SELECT lp.reservation_id, lp.total_price AS list_price,
       CAST(agg.charged AS DECIMAL(30,2)) AS charged,
       CAST(agg.stay_revenue AS DECIMAL(38,2)) AS stay_revenue,
       CAST(agg.charged - lp.total_price AS DECIMAL(31,2)) AS difference
FROM lp JOIN agg ON lp.reservation_id = agg.id
"""
