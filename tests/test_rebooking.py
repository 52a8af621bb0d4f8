from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stay_analytics import jobs
from stay_analytics.plans import availability
from stay_analytics.sources.tables import load_tables


def _check_plan(spark, reservation, room, plan):
    once = availability.distinct_reservations(reservation).where(
        F.col("room_id").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    moves = plan.where("status = 'moved'").select(F.col("reservation_id").alias("id"), "to_room_id")
    stuck = plan.where("status = 'no_free_room'").select(F.col("reservation_id").alias("id"))
    after = (once.join(stuck, "id", "left_anti").join(moves, "id", "left")
             .withColumn("room_id", F.coalesce("to_room_id", "room_id")).drop("to_room_id"))
    assert availability.double_booking_pairs(after).count() == 0
    # Stuck stays keep their room, and nobody may be moved on top of them.
    everyone = (once.join(moves, "id", "left")
                .withColumn("room_id", F.coalesce("to_room_id", "room_id")).drop("to_room_id"))
    left = availability.double_booking_pairs(everyone)
    assert left.join(moves, F.col("id").isin(F.col("first_id"), F.col("second_id"))).count() == 0
    before_pairs = availability.double_booking_pairs(once)
    movers = {r.second_id for r in before_pairs.select("second_id").collect()}
    assert {r.reservation_id for r in plan.collect()} == movers
    types = {r.id: (r.type or "").strip().lower() for r in room.collect()}
    for r in plan.where("status = 'moved'").collect():
        assert types[r.from_room_id] == types[r.to_room_id]


def test_rebooking_clears_every_double_booking(spark, sf_small):
    t = load_tables(spark, sf_small, ["reservation", "room"])
    plan = jobs.rebook_conflicts(spark, sf_small).cache()
    assert plan.where("status = 'moved'").count() > 0
    _check_plan(spark, t["reservation"], t["room"], plan)
