"""Approximate dashboard figures computed in one pass with bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
the Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches across tasks, so a hot key or a hot day costs no more than any
other.  Busy rooms are counted exactly with a partially aggregated count,
which meets the estimate bounds with zero error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import charge_sum, nights
from stay_analytics.plans.availability import distinct_reservations
from stay_analytics.plans.occupancy import held_days

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% error allowance lies beyond four standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A room is busy when it holds at least this share of all reservation rows.
BUSY_SHARE = 0.001


def approx_distinct_guests_by_month(reservation: DataFrame) -> DataFrame:
    """Per start month: estimated number of distinct guests starting a stay."""
    rows = reservation.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
    return rows.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("guests_estimate"))


APPROX_DISTINCT_GUESTS_BY_MONTH_EXACT_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS guests_estimate
FROM reservation WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1
"""


def approx_daily_occupancy(reservation: DataFrame) -> DataFrame:
    """Per held day: estimated number of distinct rooms held."""
    return held_days(reservation).groupBy("day").agg(
        F.approx_count_distinct("room_id", DISTINCT_RSD).cast("double").alias("rooms_estimate"))


def approx_stay_quantiles(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of stay nights and of summed charges per reservation."""
    once = distinct_reservations(reservation)
    stay_nights = once.select(nights().cast("double").alias("value")).where(
        F.col("value").isNotNull()).withColumn("measure", F.lit("nights"))
    ids = once.select(F.col("id").alias("rid"))
    charged = (transaksi.dropDuplicates(["id"]).where(F.col("room_price").isNotNull())
               .join(ids, F.col("reservation_id") == F.col("rid"), "left_semi")
               .groupBy("reservation_id").agg(charge_sum("room_price").alias("charged"))
               .select(F.col("charged").cast("double").alias("value"))
               .withColumn("measure", F.lit("charged")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketched = stay_nights.unionByName(charged).groupBy("measure").agg(
        F.percentile_approx("value", qs, QUANTILE_ACCURACY).alias("values"))
    return sketched.select(
        "measure",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p")) \
        .select("measure", F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def approx_busy_rooms(reservation: DataFrame) -> DataFrame:
    """Rooms holding at least ``BUSY_SHARE`` of all reservation rows with non-null room."""
    rows = reservation.where(F.col("room_id").isNotNull())
    counts = rows.groupBy("room_id").agg(F.count(F.lit(1)).alias("reservations_estimate"))
    total = counts.agg(F.sum("reservations_estimate")).scalar()
    return counts.where(F.col("reservations_estimate") >= BUSY_SHARE * total)


APPROX_BUSY_ROOMS_SQL = """
WITH c AS (SELECT room_id, COUNT(*) AS reservations_estimate FROM reservation
           WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT room_id, reservations_estimate FROM c
WHERE reservations_estimate >= 0.001 * (SELECT SUM(reservations_estimate) FROM c)
"""
