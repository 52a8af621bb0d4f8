"""Revenue over time, by room and by room type.

Money keeps its three meanings: charged amount (``room_price``), stay revenue
(charged amount times the stay's nights), and list price (``pricing``).

Charges are always summed per reservation before they meet reservation or
room rows, so joins carry one row per reservation, not one per charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    CHARGE_SUM_TYPE,
    REVENUE_SUM_TYPE,
    charge_sum,
    nights,
    room_type_key,
)
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.operators.ordered_scan import running_aggregates
from stay_analytics.plans.availability import distinct_reservations


def _charge_totals(transaksi: DataFrame) -> DataFrame:
    """Per reservation id: number of charge rows and exact sum of non-null amounts."""
    return transaksi.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("charges"), charge_sum("room_price").alias("charged"))


def cumulative_daily_revenue(transaksi: DataFrame, reservation: DataFrame) -> DataFrame:
    """Charged amount per stay start day and its running total in date order.

    The running total is a distributed ordered scan over the per-day rows,
    never a single-partition window.
    """
    totals = _charge_totals(transaksi)
    stays = reservation.where(F.col("start_date").isNotNull()).select("id", "start_date")
    per_day = (stays.join(totals, stays["id"] == totals["reservation_id"], "inner")
               .groupBy(F.col("start_date").alias("day"))
               .agg(F.coalesce(F.sum("charged"), F.lit(0)).cast(CHARGE_SUM_TYPE).alias("charged")))
    scanned = running_aggregates(per_day, "day", sums={"running_total": "charged"})
    return scanned.select("day", "charged",
                          F.col("running_total").cast(REVENUE_SUM_TYPE).alias("running_total"))


CUMULATIVE_DAILY_REVENUE_SQL = """
WITH d AS (
  SELECT r.start_date AS day, CAST(COALESCE(SUM(t.room_price), 0) AS DECIMAL(30,2)) AS charged
  FROM transaksi t JOIN reservation r ON t.reservation_id = r.id
  WHERE r.start_date IS NOT NULL GROUP BY r.start_date)
SELECT day, charged,
       CAST(SUM(charged) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM d
"""


def revenue_by_month(transaksi: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per start month: joined charge count and charge-times-nights revenue."""
    totals = _charge_totals(transaksi)
    stays = reservation.where(F.col("start_date").isNotNull()) \
        .select("id", "start_date", nights().alias("stay_nights"))
    joined = stays.join(totals, stays["id"] == totals["reservation_id"], "inner")
    return joined.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        F.sum("charges").cast("bigint").alias("charges"),
        F.sum((F.col("charged") * F.col("stay_nights")).cast(REVENUE_SUM_TYPE))
        .cast(REVENUE_SUM_TYPE).alias("revenue"))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', r.start_date) AS DATE) AS month, COUNT(*) AS charges,
       CAST(SUM(t.room_price * date_diff('day', r.start_date, r.end_date)) AS DECIMAL(38,2))
           AS revenue
FROM transaksi t JOIN reservation r ON t.reservation_id = r.id
WHERE r.start_date IS NOT NULL
GROUP BY 1
"""


def _once_charges(transaksi: DataFrame) -> DataFrame:
    return transaksi.dropDuplicates(["id"])


def revenue_by_room_type(room: DataFrame, reservation: DataFrame, transaksi: DataFrame
                         ) -> DataFrame:
    """Per normalised room type: stays, nights and charged amount."""
    once = distinct_reservations(reservation)
    rooms = broadcast_if_small(
        room.select(F.col("id").alias("rid"), room_type_key("type").alias("room_type")))
    totals = _charge_totals(_once_charges(transaksi))
    stays = once.join(rooms, once["room_id"] == rooms["rid"], "inner") \
        .join(totals, once["id"] == totals["reservation_id"], "left")
    return stays.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(nights()).cast("bigint").alias("nights"),
        F.coalesce(F.sum("charged"), F.lit(0)).cast(CHARGE_SUM_TYPE).alias("charged"))


REVENUE_BY_ROOM_TYPE_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation),
     ch AS (SELECT reservation_id, SUM(room_price) AS charged
            FROM (SELECT DISTINCT * FROM transaksi) GROUP BY reservation_id)
SELECT lower(trim(m.type)) AS room_type, COUNT(*) AS stays,
       CAST(SUM(date_diff('day', o.start_date, o.end_date)) AS BIGINT) AS nights,
       CAST(COALESCE(SUM(ch.charged), 0) AS DECIMAL(30,2)) AS charged
FROM once o JOIN room m ON o.room_id = m.id LEFT JOIN ch ON ch.reservation_id = o.id
GROUP BY 1
"""


def revenue_rollup(transaksi: DataFrame, reservation: DataFrame, room: DataFrame) -> DataFrame:
    """Charged amount by start year and room type, with year subtotals and a grand total."""
    once = distinct_reservations(reservation).where(F.col("start_date").isNotNull())
    rooms = broadcast_if_small(
        room.select(F.col("id").alias("rid"), room_type_key("type").alias("room_type")))
    charges = _once_charges(transaksi).select("reservation_id", "room_price")
    lines = (charges.join(once.select("id", "room_id", F.year("start_date").alias("year")),
                          charges["reservation_id"] == once["id"], "inner")
             .join(rooms, F.col("room_id") == F.col("rid"), "left"))
    rolled = lines.rollup("year", "room_type").agg(
        F.count(F.lit(1)).alias("charges"),
        charge_sum("room_price").alias("charged"),
        F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, F.lit("type"))
             .when(F.col("_level") == 1, F.lit("year")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), F.col("year").cast("int").alias("year"),
                         "room_type", "charges", "charged")


REVENUE_ROLLUP_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation WHERE start_date IS NOT NULL),
     lines AS (
       SELECT CAST(year(o.start_date) AS INTEGER) AS year, lower(trim(m.type)) AS room_type,
              t.room_price
       FROM (SELECT DISTINCT * FROM transaksi) t JOIN once o ON t.reservation_id = o.id
       LEFT JOIN room m ON o.room_id = m.id)
SELECT CASE grouping(year, room_type) WHEN 0 THEN 'type' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, room_type, COUNT(*) AS charges, CAST(SUM(room_price) AS DECIMAL(30,2)) AS charged
FROM lines GROUP BY ROLLUP (year, room_type)
"""


def top_rooms_by_revenue(transaksi: DataFrame, reservation: DataFrame, room: DataFrame,
                         k: int = 10) -> DataFrame:
    """The ``k`` rooms with the largest charge-times-nights revenue, ties by room id."""
    once = distinct_reservations(reservation)
    totals = _charge_totals(_once_charges(transaksi))
    per_stay = once.join(totals, once["id"] == totals["reservation_id"], "inner") \
        .select("room_id", (F.col("charged") * nights()).cast(REVENUE_SUM_TYPE).alias("revenue"))
    per_room = per_stay.where(F.col("revenue").isNotNull()).groupBy("room_id") \
        .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))
    rooms = broadcast_if_small(room.select(F.col("id").alias("room_id"), "room_number"))
    top = per_room.join(rooms, "room_id", "inner") \
        .orderBy(F.desc("revenue"), F.asc("room_id")).limit(k)
    # The window runs over the k rows kept by the limit only.
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("room_id")))
    return top.select(rank.cast("int").alias("rank"), "room_id", "room_number", "revenue")


TOP_ROOMS_BY_REVENUE_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation),
     ch AS (SELECT DISTINCT * FROM transaksi),
     per_room AS (
       SELECT o.room_id, CAST(SUM(c.room_price * date_diff('day', o.start_date, o.end_date))
                              AS DECIMAL(38,2)) AS revenue
       FROM ch c JOIN once o ON c.reservation_id = o.id
       WHERE c.room_price IS NOT NULL AND o.start_date IS NOT NULL AND o.end_date IS NOT NULL
       GROUP BY o.room_id)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.room_id) AS INTEGER) AS rank,
       p.room_id, m.room_number, p.revenue
FROM per_room p JOIN room m ON p.room_id = m.id
ORDER BY p.revenue DESC, p.room_id LIMIT 10
"""
