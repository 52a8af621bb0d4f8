"""Bills: every charged reservation with its charges, payments and amount due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import CHARGE_SUM_TYPE
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.plans.availability import distinct_reservations


def reservation_invoices(reservation: DataFrame, guest: DataFrame, room: DataFrame,
                         transaksi: DataFrame, hotelfacility: DataFrame, payment: DataFrame
                         ) -> DataFrame:
    """One bill per reservation with a charge, its lines in ascending charge id.

    Repeated rows count once.  A guest id with several names is billed under the smallest;
    names of unknown guests, rooms and amenities are null.  Null amounts stand on the bill
    and count as nothing; a negative amount due is money the guest gets back.

    Charges and payments move once, to their reservation, and bills never move again: names
    are added to the reservation before it meets them.
    """
    names = guest.groupBy(F.col("id").alias("customer_id")).agg(F.min("name").alias("customer_name"))
    numbers = room.select(F.col("id").alias("room_id"), "room_number")
    stays = distinct_reservations(reservation) \
        .join(broadcast_if_small(names, bound_by=guest.select("id")), "customer_id", "left") \
        .join(broadcast_if_small(numbers), "room_id", "left") \
        .select(F.col("id").alias("reservation_id"), "customer_name", "room_number",
                "start_date", "end_date")

    once = lambda rows: rows.repartition("reservation_id").distinct()
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(CHARGE_SUM_TYPE)
    amenities = broadcast_if_small(hotelfacility.select(F.col("id").alias("facility_id"),
                                                        F.col("name").alias("facility")))
    line = F.struct(F.col("id").alias("charge_id"), "facility", F.col("room_price").alias("amount"))
    charged = once(transaksi).join(amenities, "facility_id", "left").groupBy("reservation_id").agg(
        F.array_sort(F.collect_list(line)).alias("lines"), total("room_price").alias("total"))
    paid = once(payment).groupBy("reservation_id").agg(total("amount").alias("paid"))
    bills = charged.join(paid, "reservation_id", "left") \
        .withColumn("paid", F.coalesce("paid", F.lit(0).cast(CHARGE_SUM_TYPE)))
    return stays.join(bills, "reservation_id").withColumn(
        "due", (F.col("total") - F.col("paid")).cast("decimal(31,2)"))


def write_invoices(bills: DataFrame, path: str) -> DataFrame:
    """Write the bills to a new folder and return them as stored."""
    bills.write.mode("errorifexists").parquet(path)
    return bills.sparkSession.read.schema(bills.schema).parquet(path)


RESERVATION_INVOICES_SQL = """
WITH charges AS (
  SELECT t.reservation_id,
         list(row(t.id, f.name, t.room_price) ORDER BY t.id) AS lines,
         CAST(COALESCE(SUM(t.room_price), 0) AS DECIMAL(30,2)) AS total
  FROM (SELECT DISTINCT id, reservation_id, facility_id, room_price FROM transaksi) t
  LEFT JOIN hotelfacility f ON f.id = t.facility_id
  GROUP BY t.reservation_id),
payments AS (
  SELECT reservation_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(30,2)) AS paid
  FROM (SELECT DISTINCT id, reservation_id, amount, payment_date FROM payment)
  GROUP BY reservation_id)
SELECT r.id AS reservation_id, g.name AS customer_name, m.room_number, r.start_date, r.end_date,
       c.lines, c.total, COALESCE(p.paid, 0) AS paid, c.total - COALESCE(p.paid, 0) AS due
FROM (SELECT DISTINCT id, customer_id, room_id, start_date, end_date FROM reservation) r
JOIN charges c ON c.reservation_id = r.id
LEFT JOIN payments p ON p.reservation_id = r.id
LEFT JOIN (SELECT id, min(name) AS name FROM guest GROUP BY id) g ON g.id = r.customer_id
LEFT JOIN room m ON m.id = r.room_id
"""
