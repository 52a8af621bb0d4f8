"""Rooms needed per type and day, compared with the rooms there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.columns import room_type_key
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.plans.availability import distinct_reservations


def room_type_shortage(room: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per room type: rooms, peak demand, its first day, and the days with too few rooms.

    Every reservation needs a room of its room's type from its start to its end, both included;
    reversed and undated ones need none.  Days without change are never listed: demand rises on
    each start and falls after each end, so one row per type and day of change is enough,
    and a type's running sum is bounded by the calendar however many stays it has.
    """
    kinds = room.select(F.col("id").alias("room_id"), room_type_key("type").alias("room_type"))
    stays = distinct_reservations(reservation).where(F.col("start_date") <= F.col("end_date")) \
        .join(broadcast_if_small(kinds), "room_id")
    change = F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("rooms")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("rooms"))))
    changes = stays.select("room_type", change.alias("change")) \
        .groupBy("room_type", F.col("change.day").alias("day")) \
        .agg(F.sum("change.rooms").alias("change"))
    days = Window.partitionBy("room_type").orderBy("day")
    demand = changes.select("room_type", "day", F.sum("change").over(days).alias("demand"),
                            F.datediff(F.lead("day").over(days), "day").alias("days"))
    supply = kinds.groupBy("room_type").agg(F.count(F.lit(1)).alias("rooms"))
    same_type = supply["room_type"].eqNullSafe(demand["room_type"])
    # The largest (demand, earliest day) is the peak.
    peak = F.max(F.struct("demand", (-F.unix_date("day")).alias("before"), "day"))
    return supply.join(demand, same_type, "left").groupBy(supply["room_type"], "rooms").agg(
        peak.alias("peak"),
        F.sum(F.when(F.col("demand") > F.col("rooms"), F.col("days")).otherwise(0)).alias("short")) \
        .select("room_type", "rooms",
                F.coalesce("peak.demand", F.lit(0)).cast("bigint").alias("peak_demand"),
                F.col("peak.day").alias("peak_day"), F.col("short").cast("bigint").alias("short_days"))


# Day by day instead of change by change.
ROOM_TYPE_SHORTAGE_SQL = """
WITH kinds AS (SELECT id, lower(trim(type)) AS room_type FROM room),
days AS (
  SELECT k.room_type, unnest(generate_series(r.start_date, r.end_date, INTERVAL 1 DAY)) AS day
  FROM (SELECT DISTINCT id, room_id, start_date, end_date FROM reservation) r
  JOIN kinds k ON k.id = r.room_id WHERE r.start_date <= r.end_date),
demand AS (SELECT room_type, day, COUNT(*) AS demand FROM days GROUP BY room_type, day),
supply AS (SELECT room_type, COUNT(*) AS rooms FROM kinds GROUP BY room_type)
SELECT s.room_type, s.rooms, COALESCE(MAX(d.demand), 0) AS peak_demand,
       CAST(arg_min(d.day, (-d.demand, d.day)) AS DATE) AS peak_day,
       COUNT(*) FILTER (WHERE d.demand > s.rooms) AS short_days
FROM supply s LEFT JOIN demand d ON d.room_type IS NOT DISTINCT FROM s.room_type
GROUP BY s.room_type, s.rooms
"""
