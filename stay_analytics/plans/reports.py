"""Revenue and guest-spending reports, and the four report views.

Three money measures exist side by side and are never substituted for one
another: a charge's amount (``room_price``), a charge times the stay's nights
(stay revenue), and a room's list price for the stay (see ``pricing``).

Charges are the largest table, so every report that only needs per-reservation
charge totals first sums charges by ``reservation_id`` (a partial aggregate on
the map side, then one shuffle) and only then joins the reservation and guest
rows.  That join carries one row per reservation instead of one row per charge.
Joining "rows as stored" is preserved exactly: a reservation or guest row that
is stored twice multiplies its totals, just as a row-level join would.

Each report has a DuckDB statement of the same result (``*_SQL``) over tables
registered under their own names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    CHARGE_LINE_TYPE,
    CHARGE_SUM_TYPE,
    REVENUE_SUM_TYPE,
    ROOM_FLAG_AVAILABLE,
    ROOM_FLAG_TAKEN,
    charge_sum,
    name_group_key,
    nights,
)
from stay_analytics.operators.joins import broadcast_if_small


def charges_per_reservation(transaksi: DataFrame) -> DataFrame:
    """``(reservation_id, charged)``: exact sum of non-null amounts, null if none.

    Every charge row counts, repeated rows included.
    """
    return transaksi.groupBy("reservation_id").agg(charge_sum("room_price").alias("charged"))


def guest_names(guest: DataFrame) -> DataFrame:
    """``(guest_id, name)``, broadcast when it is provably small."""
    return broadcast_if_small(guest.select(F.col("id").alias("guest_id"), "name"))


def _charged_stays(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Reservation rows that carry at least one charge, with their charge sum."""
    totals = charges_per_reservation(transaksi)
    return reservation.join(totals, reservation["id"] == totals["reservation_id"], "inner") \
        .drop("reservation_id")


def total_money_gained(transaksi: DataFrame, reservation: DataFrame) -> DataFrame:
    """One row: sum over joined (charge, reservation) pairs of amount times nights."""
    per_stay = _charged_stays(reservation.select("id", "start_date", "end_date"), transaksi)
    product = (F.col("charged") * nights()).cast(REVENUE_SUM_TYPE)
    return per_stay.agg(F.sum(product).cast(REVENUE_SUM_TYPE).alias("total_money_gained"))


TOTAL_MONEY_GAINED_SQL = """
SELECT CAST(SUM(t.room_price * date_diff('day', r.start_date, r.end_date)) AS DECIMAL(38,2))
       AS total_money_gained
FROM transaksi t JOIN reservation r ON t.reservation_id = r.id
"""


def _guest_totals_by_name(guest: DataFrame, reservation: DataFrame,
                          transaksi: DataFrame) -> DataFrame:
    """Charge totals per guest-name group, names compared under the name collation."""
    per_stay = _charged_stays(reservation.select("id", "customer_id"), transaksi)
    # Sum per guest id first: a small, hash-aggregated intermediate.  The collated
    # grouping then runs over guests rather than over charges.
    per_guest = per_stay.groupBy("customer_id").agg(
        F.sum("charged").cast(CHARGE_SUM_TYPE).alias("charged"))
    names = guest_names(guest)
    joined = per_guest.join(names, per_guest["customer_id"] == names["guest_id"], "inner")
    return (joined.groupBy(name_group_key("name").alias("name_key"))
            .agg(F.min("name").alias("name"),
                 F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_spent"))
            .select("name", "total_spent"))


def collated_grouped_sum(guest: DataFrame, reservation: DataFrame,
                         transaksi: DataFrame) -> DataFrame:
    """Charged total for every guest-name group (the full list behind ``top_spenders``)."""
    return _guest_totals_by_name(guest, reservation, transaksi)


def top_spenders(guest: DataFrame, reservation: DataFrame, transaksi: DataFrame,
                 k: int = 5) -> DataFrame:
    """The ``k`` guest-name groups with the largest charged totals, largest first."""
    return (_guest_totals_by_name(guest, reservation, transaksi)
            .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("name"))
            .limit(k))


# Names compare ignoring case, accents and trailing spaces.
_NAME_KEY_SQL = "lower(strip_accents(rtrim(g.name, ' ')))"

COLLATED_GROUPED_SUM_SQL = f"""
SELECT min(g.name) AS name, CAST(SUM(t.room_price) AS DECIMAL(30,2)) AS total_spent
FROM guest g JOIN reservation r ON g.id = r.customer_id
JOIN transaksi t ON r.id = t.reservation_id
GROUP BY {_NAME_KEY_SQL}
"""

TOP_SPENDERS_SQL = f"""
SELECT name, total_spent FROM ({COLLATED_GROUPED_SUM_SQL}) s
ORDER BY total_spent DESC NULLS LAST, name ASC NULLS FIRST
LIMIT 5
"""


def high_value_reservations(reservation: DataFrame, guest: DataFrame, transaksi: DataFrame,
                            threshold: str = "200.00") -> DataFrame:
    """Reservation and exact guest name whose summed charges exceed ``threshold``."""
    per_stay = _charged_stays(reservation.select("id", "customer_id"), transaksi)
    joined = per_stay.join(guest_names(guest), per_stay["customer_id"] == F.col("guest_id"),
                           "inner")
    totals = joined.groupBy(F.col("id").alias("reservation_id"),
                            F.col("name").alias("customer_name")) \
        .agg(F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_price"))
    return totals.filter(F.col("total_price") > F.lit(threshold).cast("decimal(10,2)"))


HIGH_VALUE_RESERVATIONS_SQL = """
SELECT r.id AS reservation_id, g.name AS customer_name,
       CAST(SUM(t.room_price) AS DECIMAL(30,2)) AS total_price
FROM reservation r JOIN guest g ON r.customer_id = g.id
JOIN transaksi t ON r.id = t.reservation_id
GROUP BY r.id, g.name
HAVING SUM(t.room_price) > 200.00
"""


def reservations_by_date(reservation: DataFrame, guest: DataFrame) -> DataFrame:
    """Every reservation joined to its guest's name, by start date then id."""
    joined = reservation.join(guest_names(guest), reservation["customer_id"] == F.col("guest_id"),
                              "inner")
    return (joined.select(F.col("id").alias("reservation_id"), "start_date", "end_date",
                          F.col("name").alias("customer_name"))
            .orderBy(F.asc_nulls_first("start_date"), F.asc("reservation_id")))


RESERVATIONS_BY_DATE_SQL = """
SELECT r.id AS reservation_id, r.start_date, r.end_date, g.name AS customer_name
FROM reservation r JOIN guest g ON r.customer_id = g.id
ORDER BY r.start_date ASC NULLS FIRST, r.id ASC
"""


def room_availability(room: DataFrame, reservation: DataFrame) -> DataFrame:
    """Every room with ``Not Available`` if it has ever been reserved, else ``Available``.

    The reserved room ids are reduced to distinct values before the join, so the
    join's build side is bounded by the number of rooms and never duplicates a room.
    """
    reserved = (reservation.select(F.col("room_id").alias("reserved_id"))
                .where(F.col("reserved_id").isNotNull()).distinct())
    joined = room.join(reserved, room["id"] == reserved["reserved_id"], "left")
    flag = F.when(F.col("reserved_id").isNotNull(), F.lit(ROOM_FLAG_TAKEN)) \
        .otherwise(F.lit(ROOM_FLAG_AVAILABLE))
    return joined.select("room_number", "type", "price", flag.alias("availability"))


ROOM_AVAILABILITY_SQL = """
SELECT r.room_number, r.type, r.price,
       CASE WHEN r.id IN (SELECT room_id FROM reservation WHERE room_id IS NOT NULL)
            THEN 'Not Available' ELSE 'Available' END AS availability
FROM room r
"""


def revenue_report(reservation: DataFrame, guest: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Summed charges per reservation with its dates and guest name, by start date.

    Reservations without charges are absent; no costs are subtracted.
    """
    per_stay = _charged_stays(reservation, transaksi)
    joined = per_stay.join(guest_names(guest), per_stay["customer_id"] == F.col("guest_id"),
                           "inner")
    totals = joined.groupBy(F.col("id").alias("reservation_id"), "start_date", "end_date",
                            F.col("name").alias("customer_name")) \
        .agg(F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_price"))
    return totals.orderBy(F.asc_nulls_first("start_date"), F.asc("reservation_id"))


REVENUE_REPORT_SQL = """
SELECT r.id AS reservation_id, r.start_date, r.end_date, g.name AS customer_name,
       CAST(SUM(t.room_price) AS DECIMAL(30,2)) AS total_price
FROM reservation r JOIN guest g ON r.customer_id = g.id
JOIN transaksi t ON r.id = t.reservation_id
GROUP BY r.id, r.start_date, r.end_date, g.name
ORDER BY r.start_date ASC NULLS FIRST, r.id ASC
"""


def total_revenue(reservation: DataFrame, guest: DataFrame, transaksi: DataFrame) -> DataFrame:
    """One row per (reservation, guest, charge) with nights and amount times nights."""
    stays = reservation.join(guest_names(guest), reservation["customer_id"] == F.col("guest_id"),
                             "inner")
    lines = stays.join(transaksi.select(F.col("reservation_id"), "room_price"),
                       stays["id"] == transaksi["reservation_id"], "inner")
    duration = nights()
    return lines.select(
        F.col("id").alias("reservation_id"),
        F.col("name").alias("customer_name"),
        "start_date", "end_date", "room_price",
        duration.alias("duration_of_stay"),
        (F.col("room_price") * duration).cast(CHARGE_LINE_TYPE).alias("total_revenue"),
    )


TOTAL_REVENUE_SQL = """
SELECT r.id AS reservation_id, g.name AS customer_name, r.start_date, r.end_date, t.room_price,
       CAST(date_diff('day', r.start_date, r.end_date) AS INTEGER) AS duration_of_stay,
       CAST(t.room_price * date_diff('day', r.start_date, r.end_date) AS DECIMAL(14,2))
           AS total_revenue
FROM reservation r JOIN guest g ON r.customer_id = g.id
JOIN transaksi t ON r.id = t.reservation_id
"""
