"""Loading reservations that arrive on the feed.

The feed is the write path of the database: each row asks to insert one
reservation.  This module decides, for a batch of feed rows in ``event_id``
(arrival) order, what the database would have done inserting them one by
one, and produces the effects of an insert: an id, a payment and a room
availability flag.

Acceptance rules, in event order:

* a row is a *redelivery* when an earlier row has equal id, guest, room,
  date texts and ``booked_at`` (nulls equal); redeliveries are ignored;
* otherwise it is *accepted* when both date texts are strict ``YYYY-MM-DD``
  dates, its guest and room exist, and a supplied id differs from every
  stored id and every earlier accepted id; else it is *rejected*;
* an accepted row without an id gets ``1 +`` the largest stored or earlier
  accepted id.

The last two rules look sequential, but they are not: a supplied id that
clashes is never larger than the running maximum, so including it in the
maximum changes nothing.  Hence the id of a null-id row at position k is
``C_k + max(S, max_{j <= k} (s_j - C_j))`` where ``S`` is the largest stored
id, ``s_j`` are supplied ids of eligible rows and ``C_k`` counts eligible
null-id rows up to k.  Both running values are computed with the
distributed ordered scan, never in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    ROOM_FLAG_AVAILABLE,
    ROOM_FLAG_TAKEN,
    nights,
    stay_price,
    strict_date,
)
from stay_analytics.operators.interval_counts import count_overlaps
from stay_analytics.operators.intervals import overlap_pairs
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.operators.ordered_scan import running_aggregates, running_count_and_gap

ACCEPTED, REDELIVERED, REJECTED = "accepted", "redelivered", "rejected"

# Columns that make two feed rows the same delivery.
DELIVERY_KEY = ("id", "customer_id", "room_id", "start_date", "end_date", "booked_at")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with strictly parsed dates ``start``/``end`` next to the texts."""
    return feed.withColumn("start", strict_date("start_date")).withColumn("end", strict_date("end_date"))


def _existing(keys: DataFrame, column: str, flag: str) -> DataFrame:
    values = keys.select(F.col(column).alias(flag))
    return broadcast_if_small(values.where(F.col(flag).isNotNull()).distinct(), bound_by=values)


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 when there is none): one scalar aggregate."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def mark_redeliveries(parsed: DataFrame, earlier_keys: DataFrame | None = None) -> DataFrame:
    """Add ``redelivery``: an earlier row (or an ``earlier_keys`` row) has the same delivery key.

    The first event per delivery key comes from a grouped minimum, which is
    partially aggregated before the shuffle, so even a key repeated across a
    large share of the feed is never gathered in one task.  Keys compare with
    nulls equal.
    """
    firsts = parsed.groupBy(*[F.col(c).alias(f"_k_{c}") for c in DELIVERY_KEY]) \
        .agg(F.min("event_id").alias("_first"))
    if earlier_keys is not None:
        seen = earlier_keys.select(*[F.col(c).alias(f"_k_{c}") for c in DELIVERY_KEY]).distinct() \
            .withColumn("_seen", F.lit(True))
        on = [firsts[f"_k_{c}"].eqNullSafe(seen[f"_k_{c}"]) for c in DELIVERY_KEY]
        firsts = firsts.join(seen, on, "left").select(
            *[firsts[f"_k_{c}"] for c in DELIVERY_KEY], "_first", "_seen")
    else:
        firsts = firsts.withColumn("_seen", F.lit(None).cast("boolean"))
    on = [parsed[c].eqNullSafe(firsts[f"_k_{c}"]) for c in DELIVERY_KEY]
    joined = parsed.join(firsts, on, "inner")
    redelivery = (F.col("event_id") > F.col("_first")) | F.coalesce(F.col("_seen"), F.lit(False))
    return joined.select(*[parsed[c] for c in parsed.columns], redelivery.alias("redelivery"))


# Largest number of supplied ids checked against stored ids with a pushed-down
# IN filter (row groups skipped by their id statistics); above it, a join.
SUPPLIED_ID_FILTER_LIMIT = 10_000


def stored_ids_among(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(_stored)``: distinct stored ids that equal one of the candidate ids.

    When the candidates are provably few they become an ``IN`` filter that
    reaches the Parquet scan, so only row groups whose id range can hold one
    are read; otherwise the stored ids are joined.
    """
    few = candidates.select("id").distinct().limit(SUPPLIED_ID_FILTER_LIMIT + 1).collect()
    ids = stored.select(F.col("id").alias("_stored")).where(F.col("_stored").isNotNull())
    if len(few) <= SUPPLIED_ID_FILTER_LIMIT:
        if not few:
            return ids.limit(0)
        # One SQL IN list (integers only) instead of one literal per id.
        listed = ", ".join(str(int(r.id)) for r in few)
        return ids.where(F.expr(f"_stored IN ({listed})")).distinct()
    return ids.join(candidates.select(F.col("id").alias("_stored")).distinct(), "_stored",
                    "left_semi").distinct()


def decide(feed: DataFrame, guest: DataFrame, room: DataFrame, stored: DataFrame,
           earlier_keys: DataFrame | None = None, materialize: bool = True,
           stored_max: int | None = None) -> DataFrame:
    """Decide every feed row in event order.

    ``stored`` holds the reservations already in the database (only ``id`` is
    read).  ``earlier_keys`` optionally holds delivery keys of feed rows seen
    before this batch.  Output: one row per feed row with ``event_id``,
    ``reservation_id`` (null unless accepted), ``status``, ``reasons`` (why a
    row was rejected), the parsed ``start``/``end`` dates and the feed columns.

    Decisions feed several effects (ids, payments, overlap counts, flags), so
    with ``materialize`` they are saved once with a reliable checkpoint and
    every consumer reads that copy instead of recomputing the joins.
    ``stored_max`` is the largest stored id when the caller already knows it
    (a stream keeps it as it goes); otherwise it is read from ``stored``.
    """
    parsed = mark_redeliveries(parse_feed(feed), earlier_keys)
    guests = _existing(guest, "id", "_guest")
    rooms = _existing(room, "id", "_room")
    checked = (parsed
               .join(guests, F.col("customer_id") == F.col("_guest"), "left")
               .join(rooms, F.col("room_id") == F.col("_room"), "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("start").isNull() | F.col("end").isNull(), F.lit("date")),
        F.when(F.col("_guest").isNull(), F.lit("fk_customer")),
        F.when(F.col("_room").isNull(), F.lit("fk_room")),
    ))
    checked = checked.withColumn("reasons", reasons).drop("_guest", "_room")
    eligible = ~F.col("redelivery") & (F.size("reasons") == 0)
    scan_input = checked.withColumn(
        "_null_row", F.when(eligible & F.col("id").isNull(), F.lit(1)).otherwise(F.lit(0))) \
        .withColumn("_supplied", F.when(eligible, F.col("id")))
    # _c counts eligible null-id rows so far; _g is the running max of
    # (supplied id - _c) over eligible rows with a supplied id.
    scanned = running_count_and_gap(scan_input, "event_id", "_null_row", "_supplied", "_c", "_g")

    if stored_max is None:
        stored_max = max_id(stored)
    assigned = F.when(eligible & F.col("id").isNull(),
                      F.col("_c") + F.greatest(F.lit(stored_max).cast("bigint"), F.col("_g")))
    scanned = scanned.withColumn("_assigned", assigned)

    # A supplied id clashes with a stored id, an earlier eligible supplied id, or
    # an id assigned to an earlier row.  Only rows with a supplied id take part,
    # so the many null-id rows never meet in one group.
    supplied = F.col("id").isNotNull() & eligible
    supplied_rows = scanned.where(supplied).select("event_id", "id")
    firsts = supplied_rows.groupBy(F.col("id").alias("_sid")).agg(F.min("event_id").alias("_first"))
    stored_ids = stored_ids_among(stored, supplied_rows)
    assigned_ids = scanned.where(F.col("_assigned").isNotNull()) \
        .select(F.col("_assigned").alias("_taken"), F.col("event_id").alias("_taken_at"))
    clashes = (supplied_rows
               .join(firsts, F.col("id") == F.col("_sid"), "inner")
               .join(stored_ids, F.col("id") == F.col("_stored"), "left")
               .join(assigned_ids, (F.col("id") == F.col("_taken"))
                     & (F.col("_taken_at") < F.col("event_id")), "left")
               .groupBy("event_id")
               .agg(F.max(F.col("_stored").isNotNull() | F.col("_taken").isNotNull()
                          | (F.col("event_id") > F.col("_first"))).alias("_clash")))
    decided = scanned.join(clashes, "event_id", "left")
    clash = F.coalesce(F.col("_clash"), F.lit(False))
    reasons = F.when(supplied & clash, F.array_append(F.col("reasons"), F.lit("primary_key"))) \
        .otherwise(F.col("reasons"))
    status = (F.when(F.col("redelivery"), F.lit(REDELIVERED))
              .when(F.size(reasons) > 0, F.lit(REJECTED))
              .otherwise(F.lit(ACCEPTED)))
    decided = decided.withColumn("reasons", reasons).withColumn("status", status)
    reservation_id = F.when(F.col("status") == ACCEPTED,
                            F.coalesce(F.col("id"), F.col("_assigned")))
    result = decided.select(
        "event_id", reservation_id.alias("reservation_id"), "status",
        F.when(F.col("status") == REJECTED, F.col("reasons")).alias("reasons"),
        "id", "customer_id", "room_id", "start_date", "end_date", "start", "end",
        "booked_at", "arrived_at",
    )
    return result.checkpoint(eager=True) if materialize else result


def accepted_reservations(decisions: DataFrame) -> DataFrame:
    """Accepted rows as reservation rows, with their event order kept in ``event_id``."""
    return decisions.where(F.col("status") == ACCEPTED).select(
        F.col("reservation_id").alias("id"), "customer_id", "room_id",
        F.col("start").alias("start_date"), F.col("end").alias("end_date"),
        "event_id", "arrived_at")


def ingest_statuses(decisions: DataFrame) -> DataFrame:
    return decisions.select("event_id", "reservation_id", "status")


def process_payment(accepted: DataFrame, room: DataFrame, now: dt.datetime | None = None
                    ) -> DataFrame:
    """One payment per accepted reservation, priced at the room's list price."""
    stamp = F.lit(now).cast("timestamp") if now is not None \
        else F.date_trunc("second", F.current_timestamp())
    rooms = broadcast_if_small(room.select(F.col("id").alias("_rid"), "price"))
    priced = accepted.join(rooms, F.col("room_id") == F.col("_rid"), "left")
    return priced.select(F.col("id").alias("reservation_id"),
                         stay_price("price", nights()).alias("amount"),
                         stamp.alias("payment_date"))


def reservation_overlap_count(accepted: DataFrame, stored: DataFrame,
                              include_self: bool = False) -> DataFrame:
    """Per accepted reservation, earlier reservations of its room that overlap it.

    Earlier means every stored row (repeats count) and accepted rows with a
    smaller ``event_id``; with ``include_self`` the row counts itself when its
    range is not reversed.
    """
    # Stored rows: counted by ``count_overlaps`` (pairs only while provably small,
    # else prefix counts; history can be long and one room busy).  New rows: the
    # bucketed pair join, which carries the event-order condition.
    vs_stored = count_overlaps(accepted, stored, probe_id="event_id", probe_key="room_id",
                               stored_key="room_id")
    earlier = F.col("r_event_id") < F.col("l_event_id")
    if include_self:
        earlier = earlier | (F.col("r_event_id") == F.col("l_event_id"))
    pairs = overlap_pairs(accepted, accepted, left_key="room_id", right_key="room_id",
                          left_carry=["event_id"], right_carry=["event_id"], condition=earlier)
    vs_new = pairs.groupBy(F.col("l_event_id").alias("event_id")) \
        .agg(F.count(F.lit(1)).alias("_new"))
    return (accepted.join(vs_stored, "event_id", "left").join(vs_new, "event_id", "left")
            .select(F.col("id").alias("reservation_id"), "room_id",
                    (F.coalesce(F.col("overlaps"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
                    .cast("bigint").alias("overlap_count"),
                    "event_id", "arrived_at"))


def flag_rooms(room: DataFrame, keys: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Room rows with ``availability`` set to Not Available for ids in ``keys``.

    Keys matching no room change nothing; a key repeated many times updates
    once.  With ``previous`` (a room table that already has flags), flags
    already set stay set.
    """
    hit = keys.select(F.col(keys.columns[0]).alias("_hit")).where(F.col("_hit").isNotNull()) \
        .distinct()
    base = room.select("id", "room_number", "type", "price")
    flagged = base.join(hit, base["id"] == hit["_hit"], "left")
    taken: Column = F.col("_hit").isNotNull()
    if previous is not None:
        prev = previous.where(F.col("availability") == ROOM_FLAG_TAKEN) \
            .select(F.col("id").alias("_prev")).distinct()
        flagged = flagged.join(prev, flagged["id"] == prev["_prev"], "left")
        taken = taken | F.col("_prev").isNotNull()
    return flagged.select("id", "room_number", "type", "price",
                          F.when(taken, F.lit(ROOM_FLAG_TAKEN))
                          .otherwise(F.lit(ROOM_FLAG_AVAILABLE)).alias("availability"))


def update_room_availability(room: DataFrame, overlap_counts: DataFrame,
                             previous: DataFrame | None = None) -> DataFrame:
    """Flag a room when one of its new reservations overlaps nothing earlier."""
    free = overlap_counts.where(F.col("overlap_count") == 0).select("room_id")
    return flag_rooms(room, free, previous)


def auto_increment_ids(reservation: DataFrame, feed: DataFrame) -> DataFrame:
    """``(event_id, id)``: supplied ids kept; null ids numbered above every existing id.

    Null-id rows in ascending ``event_id`` get ``M+1, M+2, ...`` where ``M`` is
    the largest stored or supplied id (0 if none).
    """
    top = max(max_id(reservation), max_id(feed))
    flagged = feed.select("event_id", "id",
                          F.when(F.col("id").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_new"))
    numbered = running_aggregates(flagged, "event_id", sums={"_rank": "_new"})
    return numbered.select(
        "event_id",
        F.coalesce(F.col("id"), F.lit(top).cast("bigint") + F.col("_rank")).alias("id"))


def feed_as_reservations(feed: DataFrame) -> DataFrame:
    """Feed rows in reservation shape: ids copied, date texts strictly parsed."""
    return feed.select("id", "customer_id", "room_id",
                       strict_date("start_date").alias("start_date"),
                       strict_date("end_date").alias("end_date"))


def _bad_date_text(column: str) -> Column:
    return F.col(column).isNotNull() & strict_date(column).isNull()


def validation_offences(feed_with_ids: DataFrame, guest: DataFrame, room: DataFrame,
                        reservation: DataFrame) -> DataFrame:
    """``(event_id, constraint_name)`` for every constraint a feed row would break."""
    f = feed_with_ids
    guests = _existing(guest, "id", "_guest")
    rooms = _existing(room, "id", "_room")
    stored_ids = reservation.select(F.col("id").alias("_stored")).where(
        F.col("_stored").isNotNull()).distinct()
    id_rows = (f.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_sid"))
               .agg(F.count(F.lit(1)).alias("_id_rows")))
    checked = (f.join(id_rows, F.col("id") == F.col("_sid"), "left")
               .join(guests, F.col("customer_id") == F.col("_guest"), "left")
               .join(rooms, F.col("room_id") == F.col("_room"), "left")
               .join(stored_ids, F.col("id") == F.col("_stored"), "left"))
    offences = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull() | F.col("room_id").isNull()
               | F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("not_null")),
        F.when(_bad_date_text("start_date") | _bad_date_text("end_date"), F.lit("type")),
        F.when(F.col("_stored").isNotNull() | (F.col("_id_rows") > 1), F.lit("primary_key")),
        F.when(F.col("customer_id").isNotNull() & F.col("_guest").isNull(), F.lit("fk_customer")),
        F.when(F.col("room_id").isNotNull() & F.col("_room").isNull(), F.lit("fk_room")),
    ))
    return checked.select("event_id", F.explode(offences).alias("constraint_name")).distinct()
