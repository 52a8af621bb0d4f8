"""Daily occupancy forecast for the 90 days after the last stored stay.

Rooms held per day follow the week and the season.  The forecast for a day is
the average of rooms held on the same weekday exactly 52, 104 and 156 weeks
earlier (days inside the stored history that nobody held count as 0), with
the lowest and highest of those years as a band.  History is the daily
occupancy of ``room_occupancy_by_day``, computed only from stays that overlap
one of the three look-back windows: the date filters reach the Parquet scan,
so the forecast reads a few months of stays rather than the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.plans.occupancy import room_occupancy_by_day

HORIZON_DAYS = 90
# Look-back lags in weeks: the same weekday one, two and three years earlier.
LAG_WEEKS = (52, 104, 156)


def occupancy_forecast(reservation: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``(day, rooms_forecast, rooms_low, rooms_high, years_used)`` for each forecast day."""
    valid = reservation.where(F.col("room_id").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    bounds = valid.agg(F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day")) \
        .first()
    if bounds is None or bounds.last_day is None:
        return reservation.sparkSession.createDataFrame(
            [], "day date, rooms_forecast double, rooms_low double, rooms_high double, "
                "years_used int")
    first_day, last_day = bounds.first_day, bounds.last_day
    windows = [(last_day + dt.timedelta(days=1 - 7 * w), last_day + dt.timedelta(days=horizon - 7 * w))
               for w in LAG_WEEKS]
    touching = F.lit(False)
    for lo, hi in windows:
        touching = touching | ((F.col("start_date") <= F.lit(hi)) & (F.col("end_date") >= F.lit(lo)))
    history = room_occupancy_by_day(reservation.where(touching)).select("day", "rooms_held")
    days = reservation.sparkSession.range(1, horizon + 1).select(
        F.lit(first_day).alias("first_day"),
        F.date_add(F.lit(last_day), F.col("id").cast("int")).alias("day"))
    lags = F.explode(F.array(*[F.lit(w * 7) for w in LAG_WEEKS])).alias("lag_days")
    looked_back = days.select("day", "first_day", lags) \
        .withColumn("past_day", F.date_sub("day", F.col("lag_days")))
    # Only look-back days inside the stored history count; unheld ones count as 0.
    inside = looked_back.where(F.col("past_day") >= F.col("first_day"))
    joined = inside.join(history.withColumnRenamed("day", "past_day"), "past_day", "left") \
        .withColumn("held", F.coalesce(F.col("rooms_held"), F.lit(0)).cast("double"))
    per_day = joined.groupBy("day").agg(
        F.avg("held").alias("rooms_forecast"), F.min("held").alias("rooms_low"),
        F.max("held").alias("rooms_high"), F.count(F.lit(1)).cast("int").alias("years_used"))
    return days.select("day").join(per_day, "day", "left").select(
        "day", "rooms_forecast", "rooms_low", "rooms_high",
        F.coalesce("years_used", F.lit(0)).alias("years_used"))
