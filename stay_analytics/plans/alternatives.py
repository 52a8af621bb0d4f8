"""Offering another room when the requested one is taken.

The best offer is the free room of the same type whose price is closest.  Comparing
each request with every room of its type would grow with the square of the hotel, so
the search walks outwards from the requested price:

* rooms of a type are numbered by price, once upwards and once downwards, rooms of
  equal price by id in both, so that on each side the first free room is the best one;
* requests for the same price and dates are one question, asked once;
* a question whose type has no free room at all is dropped before the walk;
* each round looks at the next few rooms on both sides, more in every round, until
  a free one is found or the rooms left are further away than the best offer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.columns import room_type_key
from stay_analytics.operators.intervals import overlap_pairs
from stay_analytics.operators.ordered_scan import running_aggregates
from stay_analytics.plans.availability import overlap_counts
from stay_analytics.session import checkpoint_root

# Rooms looked at on each side in the first round, and growth from round to round.
FIRST_STEPS, STEP_GROWTH = 8, 4
QUESTION = ["first_up", "start_date", "end_date"]


def _held(reservation: DataFrame) -> DataFrame:
    """Per room and end date, the earliest start.

    A range meets one of the stays exactly if it meets one of these, and a busy room has at
    most one of them per calendar day.
    """
    return reservation.where(F.col("room_id").isNotNull() & F.col("start_date").isNotNull()
                             & F.col("end_date").isNotNull()) \
        .groupBy("room_id", "end_date").agg(F.min("start_date").alias("start_date"))


def _numbered_rooms(room: DataFrame) -> DataFrame:
    """Rooms with a type and a price, with ``up`` and ``down``: places by price and id.

    Both count upwards with the price; among equal prices ``down`` falls with the id.
    ``first_up`` is the first place of the room's price.
    """
    rooms = room.select("id", room_type_key("type").alias("kind"), "price", F.lit(1).alias("_one")) \
        .where(F.col("kind").isNotNull() & F.col("price").isNotNull())
    placed = running_aggregates(rooms, ["kind", "price", "id"], sums={"up": "_one"}).drop("_one")
    ends = placed.groupBy("kind", "price").agg(F.min("up").alias("first_up"),
                                               F.max("up").alias("last_up"))
    return placed.join(ends, ["kind", "price"]).withColumn(
        "down", F.col("first_up") + F.col("last_up") - F.col("up")).drop("last_up") \
        .checkpoint(eager=True)


def _answerable(questions: DataFrame, rooms: DataFrame, held: DataFrame) -> DataFrame:
    """Questions for which at least one room of the type is free.

    A room is free for a request exactly if, of its stays that end on or after the
    request's start, none starts by the request's end.  So after each end date the room
    is free until the earliest start among later ends, and the furthest such day
    over all rooms of a type answers every question.  Rows per room and per type are
    bounded by the calendar.
    """
    later = Window.partitionBy("room_id").orderBy(F.desc("end_date")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    always = F.lit("9999-12-31").cast("date")
    after_stay = held.select("room_id", F.date_add("end_date", 1).alias("day"), F.coalesce(
        F.date_sub(F.min("start_date").over(later), 1), always).alias("until"))
    # Before the first end date: until the earliest start, or always without stays.
    from_start = rooms.select("id").join(
        held.groupBy("room_id").agg(F.date_sub(F.min("start_date"), 1).alias("first")),
        F.col("id") == F.col("room_id"), "left").select(
        F.col("id").alias("room_id"), F.lit("0001-01-01").cast("date").alias("day"),
        F.coalesce("first", always).alias("until"))
    free = after_stay.unionByName(from_start).join(
        rooms.select(F.col("id").alias("room_id"), "kind"), "room_id") \
        .groupBy("kind", "day").agg(F.max("until").alias("until"))
    asked = questions.select("kind", F.col("start_date").alias("day")).distinct()
    so_far = Window.partitionBy("kind").orderBy("day") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    furthest = free.join(asked, ["kind", "day"], "full").select(
        "kind", F.col("day").alias("start_date"), F.max("until").over(so_far).alias("until"))
    return questions.join(furthest, ["kind", "start_date"]) \
        .where(F.col("until") >= F.col("end_date")).drop("until")


def _nearest_free(questions: DataFrame, rooms: DataFrame, held: DataFrame) -> DataFrame:
    """Per question the best free room: ``offer`` with ``gap``, ``id`` and ``price``."""
    places = rooms.select("kind", F.lit("up").alias("side"), F.col("up").alias("place"),
                          F.struct("id", "price").alias("room")).unionByName(
        rooms.select("kind", F.lit("down").alias("side"), F.col("down").alias("place"),
                     F.struct("id", "price").alias("room")))
    # Upwards from the first room of the requested price, downwards from the one before.
    searches = questions.withColumn("side", F.explode(F.array(F.lit("up"), F.lit("down")))) \
        .withColumn("bound", F.lit(None).cast("decimal(9,2)")).checkpoint(eager=True)
    rounds, done, steps = [], 0, FIRST_STEPS
    while not searches.isEmpty():
        step = F.explode(F.sequence(F.lit(done), F.lit(done + steps - 1)))
        place = F.when(F.col("side") == "up", F.col("first_up") + F.col("step")) \
            .otherwise(F.col("first_up") - 1 - F.col("step"))
        gap = F.abs(F.col("room.price") - F.col("price")).cast("decimal(9,2)")
        tried = searches.withColumn("step", step).withColumn("place", place) \
            .join(places, ["kind", "side", "place"]) \
            .withColumn("offer", F.struct(gap.alias("gap"), "room.id", "room.price")) \
            .where(F.col("bound").isNull() | (F.col("offer.gap") <= F.col("bound"))) \
            .withColumn("room_id", F.col("offer.id"))
        meets = overlap_pairs(tried.select("room_id", "start_date", "end_date").distinct(), held,
                              left_key="room_id", right_key="room_id", left_carry=[],
                              right_carry=[])
        busy = meets.select(F.col("key").alias("room_id"), F.col("l_start").alias("start_date"),
                            F.col("l_end").alias("end_date"), F.lit(True).alias("busy")).distinct()
        found = tried.join(busy, ["room_id", "start_date", "end_date"], "left") \
            .groupBy(*QUESTION, "side") \
            .agg(F.min(F.when(F.col("busy").isNull(), F.col("offer"))).alias("offer")) \
            .checkpoint(eager=True)
        rounds.append(found.where(F.col("offer").isNotNull()))
        # A side goes on if it had rooms to try and none was free.
        bounds = found.groupBy(*QUESTION).agg(F.min("offer.gap").alias("nearer"))
        searches = searches.join(found.where(F.col("offer").isNull()).drop("offer"),
                                 [*QUESTION, "side"]).join(bounds, QUESTION) \
            .withColumn("bound", F.least("bound", "nearer")).drop("nearer").checkpoint(eager=True)
        done, steps = done + steps, steps * STEP_GROWTH
    if not rounds:
        return questions.select(*QUESTION, F.lit(None).cast(
            "struct<gap: decimal(9,2), id: bigint, price: decimal(8,2)>").alias("offer"))
    return reduce(DataFrame.unionByName, rounds).groupBy(*QUESTION).agg(
        F.min("offer").alias("offer"))


def request_alternatives(requests: DataFrame, room: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per request whose room is taken, the free room of the same type closest in price.

    Equally close rooms go by id.  ``price_difference`` is the offered price minus the requested
    room's.  Both are null without a free room, or if the requested room is unknown
    or lacks a type or price.  Requests are answered independently of each other.
    """
    checkpoint_root(room.sparkSession)
    taken = requests.join(overlap_counts(requests, reservation).where(F.col("overlap_count") > 0)
                          .select("request_id"), "request_id", "left_semi")
    rooms = _numbered_rooms(room)
    held = _held(reservation).checkpoint(eager=True)
    asked = taken.join(rooms.select(F.col("id").alias("room"), "kind", "price", "first_up"),
                       "room", "left").checkpoint(eager=True)
    questions = asked.where(F.col("kind").isNotNull()).select("kind", "price", *QUESTION).distinct()
    offers = _nearest_free(_answerable(questions, rooms, held), rooms, held)
    return asked.join(offers, QUESTION, "left").select(
        "request_id", F.col("room").alias("room_id"), F.col("offer.id").alias("alternative_room_id"),
        (F.col("offer.price") - F.col("price")).cast("decimal(9,2)").alias("price_difference"))


REQUEST_ALTERNATIVES_SQL = """
WITH taken AS (
  SELECT q.request_id, q.room, q.start_date, q.end_date, lower(trim(r.type)) AS kind, r.price
  FROM room_request q LEFT JOIN room r ON r.id = q.room
  WHERE EXISTS (SELECT 1 FROM reservation s WHERE s.room_id = q.room
                AND s.start_date <= q.end_date AND s.end_date >= q.start_date)),
offers AS (
  SELECT t.request_id, a.id, a.price - t.price AS difference,
         row_number() OVER (PARTITION BY t.request_id ORDER BY abs(a.price - t.price), a.id) AS place
  FROM taken t JOIN room a ON lower(trim(a.type)) = t.kind AND a.price IS NOT NULL
  WHERE t.price IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM reservation s WHERE s.room_id = a.id
                    AND s.start_date <= t.end_date AND s.end_date >= t.start_date))
SELECT t.request_id, t.room AS room_id, o.id AS alternative_room_id,
       CAST(o.difference AS DECIMAL(9,2)) AS price_difference
FROM taken t LEFT JOIN offers o ON o.request_id = t.request_id AND o.place = 1
"""
