"""Publishing the reports and routines to SQL users.

``register_views`` publishes the report views under the database's view
names.  ``register_routines`` makes the availability check and the stay-price
function callable from Spark SQL: the procedure becomes a table function
(``SELECT * FROM CheckRoomAvailability(...)`` instead of ``CALL``), the
function a scalar SQL function.  Both are SQL functions over the registered
tables, so Catalyst plans them like any other query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.plans import reports

# The database's view names, each with the report it shows.  The revenue
# report is published under both of its names.
VIEW_NAMES = ("reservationsbydate", "roomavailability", "keuntungan", "revenuereports",
              "totalrevenue")


def register_tables(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Publish the report views as temporary views, replacing earlier definitions."""
    guest, room = tables["guest"], tables["room"]
    reservation, transaksi = tables["reservation"], tables["transaksi"]
    views = {
        "reservationsbydate": reports.reservations_by_date(reservation, guest),
        "roomavailability": reports.room_availability(room, reservation),
        "keuntungan": reports.revenue_report(reservation, guest, transaksi),
        "revenuereports": reports.revenue_report(reservation, guest, transaksi),
        "totalrevenue": reports.total_revenue(reservation, guest, transaksi),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# Availability check as a table function over the registered reservation table.
CHECK_ROOM_AVAILABILITY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION CheckRoomAvailability(
    roomNumber BIGINT, startDate DATE, endDate DATE)
RETURNS TABLE (availability STRING)
RETURN SELECT CASE WHEN COUNT(*) = 0
                   THEN concat('Room ', CAST(roomNumber AS STRING), ' is available .')
                   ELSE concat('Room ', CAST(roomNumber AS STRING), ' is not available. ') END
       FROM reservation
       WHERE room_id = roomNumber AND start_date <= endDate AND end_date >= startDate
"""

# Stay price of one reservation id: room price times (nights + 1), clamped to DECIMAL(10,2).
CALCULATE_RESERVATION_TOTAL_PRICE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION CalculateReservationTotalPrice(reservationId BIGINT)
RETURNS DECIMAL(10,2)
RETURN SELECT CAST(CASE WHEN p IS NOT NULL
                        THEN least(greatest(p, -99999999.99), 99999999.99) END AS DECIMAL(10,2))
       FROM (SELECT max(CAST(r.price AS DECIMAL(20,2)) * (datediff(v.end_date, v.start_date) + 1))
                    AS p
             FROM reservation v JOIN room r ON v.room_id = r.id
             WHERE v.id = reservationId)
"""

# Every reservation priced through the SQL function, as a SQL user would call it.
PRICE_ALL_RESERVATIONS_SQL = """
SELECT id AS reservation_id, CalculateReservationTotalPrice(id) AS total_price
FROM (SELECT DISTINCT id FROM reservation)
"""

# Row count of every published view, read through SQL.
VIEW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in VIEW_NAMES)


def register_routines(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register the tables as views and the two routines as SQL functions."""
    register_tables({n: tables[n] for n in ("reservation", "room")})
    spark.sql(CHECK_ROOM_AVAILABILITY_FUNCTION)
    spark.sql(CALCULATE_RESERVATION_TOTAL_PRICE_FUNCTION)
    return ["CheckRoomAvailability", "CalculateReservationTotalPrice"]
