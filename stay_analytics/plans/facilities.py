"""Amenity bookings and charges, and reservations that carry no charge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import charge_sum
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.plans.availability import distinct_reservations


def facility_usage(hotelfacility: DataFrame, facilityreservation: DataFrame,
                   reservationdetail: DataFrame) -> DataFrame:
    """Per amenity: bookings naming it, distinct reservations booking it, and booking lines."""
    bookings = facilityreservation.groupBy(F.col("facility_id").alias("fid")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("reservation_id").alias("reservations"))
    lines = reservationdetail.groupBy(F.col("hotel_facility_id").alias("lid")).agg(
        F.count(F.lit(1)).alias("detail_lines"))
    zero = F.lit(0).cast("bigint")
    return (hotelfacility.join(bookings, hotelfacility["id"] == bookings["fid"], "left")
            .join(lines, hotelfacility["id"] == lines["lid"], "left")
            .select(F.col("id").alias("facility_id"), "name",
                    F.coalesce("bookings", zero).alias("bookings"),
                    F.coalesce("reservations", zero).alias("reservations"),
                    F.coalesce("detail_lines", zero).alias("detail_lines")))


FACILITY_USAGE_SQL = """
SELECT h.id AS facility_id, h.name,
       COALESCE(b.bookings, 0) AS bookings, COALESCE(b.reservations, 0) AS reservations,
       COALESCE(l.detail_lines, 0) AS detail_lines
FROM hotelfacility h
LEFT JOIN (SELECT facility_id, COUNT(*) AS bookings, COUNT(DISTINCT reservation_id) AS reservations
           FROM facilityreservation GROUP BY facility_id) b ON b.facility_id = h.id
LEFT JOIN (SELECT hotel_facility_id, COUNT(*) AS detail_lines
           FROM reservationdetail GROUP BY hotel_facility_id) l ON l.hotel_facility_id = h.id
"""


def facility_charge_totals(transaksi: DataFrame, hotelfacility: DataFrame) -> DataFrame:
    """Per charged facility id (known or not): charges, total and refunds."""
    charges = transaksi.dropDuplicates(["id"])
    per_facility = charges.groupBy("facility_id").agg(
        F.countDistinct("id").alias("charges"),
        charge_sum("room_price").alias("total"),
        F.count(F.when(F.col("room_price") < 0, F.lit(1))).alias("refunds"))
    named = hotelfacility.select(F.col("id").alias("hid"), "name")
    names = broadcast_if_small(named.dropDuplicates(["hid"]), bound_by=named)
    return per_facility.join(names, per_facility["facility_id"] == names["hid"], "left") \
        .select("facility_id", "name", "charges", "total", "refunds")


FACILITY_CHARGE_TOTALS_SQL = """
SELECT t.facility_id, h.name, COUNT(DISTINCT t.id) AS charges,
       CAST(SUM(t.room_price) AS DECIMAL(30,2)) AS total,
       COUNT(*) FILTER (WHERE t.room_price < 0) AS refunds
FROM (SELECT DISTINCT * FROM transaksi) t LEFT JOIN hotelfacility h ON h.id = t.facility_id
GROUP BY t.facility_id, h.name
"""


def facility_detail_mismatch(reservationdetail: DataFrame, facilityreservation: DataFrame
                             ) -> DataFrame:
    """Booking lines whose amenity differs from the amenity of their booking."""
    bookings = facilityreservation.select(F.col("id").alias("booking_id"),
                                          F.col("facility_id").alias("booked_facility_id"))
    joined = reservationdetail.join(
        bookings, reservationdetail["facility_reservation_id"] == bookings["booking_id"], "inner")
    return joined.where(F.col("hotel_facility_id") != F.col("booked_facility_id")).select(
        F.col("id").alias("detail_id"), "facility_reservation_id", "booked_facility_id",
        F.col("hotel_facility_id").alias("detail_facility_id"))


FACILITY_DETAIL_MISMATCH_SQL = """
SELECT d.id AS detail_id, d.facility_reservation_id, f.facility_id AS booked_facility_id,
       d.hotel_facility_id AS detail_facility_id
FROM reservationdetail d JOIN facilityreservation f ON d.facility_reservation_id = f.id
WHERE d.hotel_facility_id <> f.facility_id
"""


def uncharged_reservations(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Reservations (once per id) that no charge row points at."""
    charged = transaksi.select(F.col("reservation_id").alias("rid")).distinct()
    once = distinct_reservations(reservation)
    return once.join(charged, once["id"] == charged["rid"], "left_anti").select(
        F.col("id").alias("reservation_id"), "customer_id", "room_id", "start_date", "end_date")


UNCHARGED_RESERVATIONS_SQL = """
SELECT DISTINCT id AS reservation_id, customer_id, room_id, start_date, end_date
FROM reservation WHERE id NOT IN (SELECT reservation_id FROM transaksi WHERE reservation_id IS NOT NULL)
"""
