"""Edge cases on the database's three-row seed.

Keys, dates and prices are the seed's; guest names and contacts are made up
for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stay_analytics.plans import availability, ingest, loading, pricing, reports

D = dt.date.fromisoformat
NOW = dt.datetime(2024, 1, 1)


@pytest.fixture()
def seed(spark):
    guest = spark.createDataFrame(
        [(1, "Guest A", "a@example.com", "0000000001"), (2, "Guest B", "b@example.com", "0000000002"),
         (3, "Guest C", "c@example.com", "0000000003")],
        "id bigint, name string, email string, phone string")
    room = spark.createDataFrame(
        [(1, 101, "Standard", Decimal("100.00")), (2, 202, "Deluxe", Decimal("200.00")),
         (3, 303, "VIP", Decimal("400.00"))],
        "id bigint, room_number int, type string, price decimal(8,2)")
    reservation = spark.createDataFrame(
        [(1, 1, 1, D("2023-06-21"), D("2023-06-22")), (2, 2, 3, D("2023-06-24"), D("2023-06-26")),
         (3, 3, 2, D("2023-06-27"), D("2023-06-30"))],
        "id bigint, customer_id bigint, room_id bigint, start_date date, end_date date")
    transaksi = spark.createDataFrame(
        [(1, 1, 1, Decimal("100.00")), (2, 2, 2, Decimal("200.00")), (3, 3, 3, Decimal("400.00"))],
        "id bigint, reservation_id bigint, facility_id bigint, room_price decimal(8,2)")
    return {"guest": guest, "room": room, "reservation": reservation, "transaksi": transaksi}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_small_charge_tips_a_reservation_over_the_threshold(spark, seed):
    extra = seed["transaksi"].union(spark.createDataFrame(
        [(4, 2, 1, Decimal("0.01"))], seed["transaksi"].schema))
    high = sorted(_rows(reports.high_value_reservations(seed["reservation"], seed["guest"], extra)))
    assert high == [(2, "Guest B", Decimal("200.01")), (3, "Guest C", Decimal("400.00"))]
    assert _rows(reports.total_money_gained(extra, seed["reservation"])) == [(Decimal("1700.02"),)]
    assert reports.total_revenue(seed["reservation"], seed["guest"], extra).count() == 4


def test_unreserved_room_is_available(spark, seed):
    rooms = seed["room"].union(spark.createDataFrame(
        [(4, 404, "Suite", Decimal("50.00"))], seed["room"].schema))
    flags = {r.room_number: r.availability
             for r in reports.room_availability(rooms, seed["reservation"]).collect()}
    assert flags == {101: "Not Available", 202: "Not Available", 303: "Not Available",
                     404: "Available"}


def test_ties_at_the_limit_break_by_name(spark, seed):
    guests = seed["guest"].union(spark.createDataFrame(
        [(4, "Guest D", "d", "4"), (5, "Guest E", "e", "5"), (6, "Guest F", "f", "6")],
        seed["guest"].schema))
    stays = seed["reservation"].union(spark.createDataFrame(
        [(4, 4, 1, D("2023-07-01"), D("2023-07-02")), (5, 5, 1, D("2023-07-03"), D("2023-07-04")),
         (6, 6, 1, D("2023-07-05"), D("2023-07-06"))], seed["reservation"].schema))
    charges = seed["transaksi"].union(spark.createDataFrame(
        [(4, 4, 1, Decimal("100.00")), (5, 5, 1, Decimal("100.00")), (6, 6, 1, Decimal("100.00"))],
        seed["transaksi"].schema))
    names = [r.name for r in reports.top_spenders(guests, stays, charges).collect()]
    assert names == ["Guest C", "Guest B", "Guest A", "Guest D", "Guest E"]


@pytest.mark.parametrize("end,revenue,price", [("2023-06-21", "0.00", "100.00"),
                                               ("2023-06-19", "-200.00", "-100.00")])
def test_zero_night_and_reversed_stays(spark, seed, end, revenue, price):
    stays = seed["reservation"].where("id <> 1").union(spark.createDataFrame(
        [(1, 1, 1, D("2023-06-21"), D(end))], seed["reservation"].schema))
    lines = {r.reservation_id: r.total_revenue
             for r in reports.total_revenue(stays, seed["guest"], seed["transaksi"]).collect()}
    assert lines[1] == Decimal(revenue)
    prices = {r.reservation_id: r.total_price
              for r in pricing.reservation_total_price(stays, seed["room"]).collect()}
    assert prices[1] == Decimal(price)


def test_two_overlapping_stays_in_one_room(spark, seed):
    stays = seed["reservation"].union(spark.createDataFrame(
        [(4, 1, 1, D("2023-06-22"), D("2023-06-24"))], seed["reservation"].schema))
    requests = spark.createDataFrame([(1, 1, D("2023-06-21"), D("2023-06-23"))],
                                     "request_id bigint, room bigint, start_date date, end_date date")
    (row,) = availability.check_room_availability(requests, stays).collect()
    assert row.overlap_count == 2 and row.availability == "Room 1 is not available. "
    (dump,) = availability.check_room_availability_dump(requests, stays).collect()
    assert dump.availability == "Room 1 is not available for the specified date range."
    assert reports.room_availability(seed["room"], stays).count() == 3


def _feed(spark, rows):
    """Feed rows (event, id, guest, room, start text, end text); booking times are made up."""
    booked = dt.datetime(2023, 6, 1)
    return spark.createDataFrame(
        [(e, i, c, r, s, t, booked + dt.timedelta(minutes=e), booked + dt.timedelta(minutes=e))
         for e, i, c, r, s, t in rows],
        "event_id bigint, id bigint, customer_id bigint, room_id bigint, start_date string, "
        "end_date string, booked_at timestamp, arrived_at timestamp")


def _effects(seed, feed, include_self=False):
    decisions = ingest.decide(feed, seed["guest"], seed["room"], seed["reservation"])
    accepted = ingest.accepted_reservations(decisions)
    payments = {r.reservation_id: r.amount
                for r in ingest.process_payment(accepted, seed["room"], NOW).collect()}
    counts = ingest.reservation_overlap_count(accepted, seed["reservation"], include_self)
    overlap = {r.reservation_id: r.overlap_count for r in counts.collect()}
    flagged = {r.id for r in ingest.update_room_availability(seed["room"], counts).collect()
               if r.availability == "Not Available"}
    return payments, overlap, flagged


def test_new_reservation_pays_and_flags_its_room(spark, seed):
    feed = _feed(spark, [(1, 4, 1, 1, "2023-07-01", "2023-07-03")])
    payments, overlap, flagged = _effects(seed, feed)
    assert payments == {4: Decimal("300.00")} and overlap == {4: 0} and flagged == {1}
    _, overlap, flagged = _effects(seed, feed, include_self=True)
    assert overlap == {4: 1} and flagged == set()


def test_two_new_reservations_in_one_batch(spark, seed):
    feed = _feed(spark, [(1, 4, 1, 1, "2023-07-01", "2023-07-03"),
                         (2, 5, 2, 1, "2023-07-02", "2023-07-04")])
    _, overlap, flagged = _effects(seed, feed)
    assert overlap == {4: 0, 5: 1} and flagged == {1}


def test_supplied_zero_and_assigned_ids(spark, seed):
    feed = _feed(spark, [(1, 0, 1, 1, "2023-08-01", "2023-08-02"),
                         (2, 10, 1, 2, "2023-08-01", "2023-08-02"),
                         (3, None, 1, 3, "2023-08-01", "2023-08-02")])
    ids = {r.event_id: r.id for r in ingest.auto_increment_ids(seed["reservation"], feed).collect()}
    assert ids == {1: 0, 2: 10, 3: 11}
    decided = {r.event_id: (r.reservation_id, r.status)
               for r in ingest.decide(feed, seed["guest"], seed["room"], seed["reservation"]).collect()}
    assert decided == {1: (0, "accepted"), 2: (10, "accepted"), 3: (11, "accepted")}


def test_redelivery_and_clashing_ids(spark, seed):
    feed = _feed(spark, [(1, None, 1, 1, "2023-08-01", "2023-08-02"),
                         (2, 2, 1, 1, "2023-08-05", "2023-08-06"),      # id of a stored stay
                         (3, 4, 1, 1, "2023-08-07", "2023-08-08"),      # equals the id given to event 1
                         (4, None, 9, 1, "2023-08-01", "2023-08-02"),   # unknown guest
                         (5, None, 1, 1, "2023-02-30", "2023-03-01")])  # impossible date
    redelivered = feed.where("event_id = 1").withColumn("event_id", feed["event_id"] + 10)
    decided = {r.event_id: (r.reservation_id, r.status) for r in ingest.decide(
        feed.unionByName(redelivered), seed["guest"], seed["room"], seed["reservation"]).collect()}
    assert decided == {1: (4, "accepted"), 2: (None, "rejected"), 3: (None, "rejected"),
                       4: (None, "rejected"), 5: (None, "rejected"), 11: (None, "redelivered")}


def test_validated_insert_is_all_or_nothing(spark, seed, scratch):
    path = f"{scratch}/reservation"
    seed["reservation"].write.parquet(path)
    feed = _feed(spark, [(1, None, 1, 1, "2023-09-01", "2023-09-02"),
                         (2, None, 99, 1, "2023-09-01", "2023-09-02")])
    report = loading.validated_insert(spark, path, feed, seed["guest"], seed["room"],
                                      f"{scratch}/report")
    assert _rows(report) == [(2, "fk_customer")]
    assert spark.read.parquet(path).count() == 3
    good = feed.where("event_id = 1")
    report = loading.validated_insert(spark, path, good, seed["guest"], seed["room"],
                                      f"{scratch}/report2")
    assert report.count() == 0
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
