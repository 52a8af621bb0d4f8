from __future__ import annotations

import datetime as dt
import decimal

import pytest

from stay_analytics import jobs
from stay_analytics.plans import availability, pricing
from tests.oracle import assert_same, duck

CASES = [
    (jobs.check_room_availability, availability.CHECK_ROOM_AVAILABILITY_SQL),
    (jobs.check_room_availability_dump, availability.CHECK_ROOM_AVAILABILITY_DUMP_SQL),
    (jobs.interval_overlap_join, availability.INTERVAL_OVERLAP_JOIN_SQL),
    (jobs.filter_date_overlap, availability.FILTER_DATE_OVERLAP_SQL),
    (jobs.available_rooms_in_range, availability.AVAILABLE_ROOMS_IN_RANGE_SQL),
    (jobs.double_booking_pairs, availability.DOUBLE_BOOKING_PAIRS_SQL),
    (jobs.reservation_total_price, pricing.RESERVATION_TOTAL_PRICE_SQL),
    (jobs.list_vs_charged_price, pricing.LIST_VS_CHARGED_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _d(s):
    return dt.date.fromisoformat(s)


def _seed_reservations(spark, extra=()):
    rows = [(1, 1, 1, _d("2023-06-21"), _d("2023-06-22")), (2, 2, 3, _d("2023-06-24"), _d("2023-06-26")),
            (3, 3, 2, _d("2023-06-27"), _d("2023-06-30")), *extra]
    return spark.createDataFrame(rows, "id bigint, customer_id bigint, room_id bigint, "
                                       "start_date date, end_date date")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, room bigint, start_date date, end_date date")


def test_boundary_days_and_variants(spark):
    reservation = _seed_reservations(spark)
    requests = _requests(spark, [
        (1, 101, _d("2023-06-21"), _d("2023-06-23")),   # a room number, not an id: no match
        (2, 1, _d("2023-06-21"), _d("2023-06-23")),
        (3, 1, _d("2023-06-22"), _d("2023-06-23")),     # check-in on the checkout day
        (4, 1, _d("2023-06-19"), _d("2023-06-21")),     # checkout on the check-in day
        (5, 1, _d("2023-06-23"), _d("2023-06-25")),     # free
        (6, None, _d("2023-06-23"), _d("2023-06-25")),  # null room
    ])
    got = {r.request_id: (r.overlap_count, r.availability)
           for r in availability.check_room_availability(requests, reservation).collect()}
    assert got == {
        1: (0, "Room 101 is available ."), 2: (1, "Room 1 is not available. "),
        3: (1, "Room 1 is not available. "), 4: (1, "Room 1 is not available. "),
        5: (0, "Room 1 is available ."), 6: (0, None)}
    dump = {r.request_id: r.availability
            for r in availability.check_room_availability_dump(requests, reservation).collect()}
    assert dump[1] == "Room 101 is not available for the specified date range."
    assert dump[2] == "Room 1 is available for the specified date range."


def test_long_and_reversed_ranges_pair_once(spark):
    # A 400-night stay spans many date buckets; a reversed stay is matched literally.
    reservation = _seed_reservations(spark, [
        (4, 1, 5, _d("2023-01-01"), _d("2024-02-05")),
        (5, 1, 5, _d("2023-07-10"), _d("2023-07-20")),
        (6, 1, 5, _d("2023-09-10"), _d("2023-09-01")),
    ])
    requests = _requests(spark, [(1, 5, _d("2023-07-01"), _d("2023-12-31"))])
    pairs = sorted(r.reservation_id for r in
                   availability.interval_overlap_join(requests, reservation).collect())
    assert pairs == [4, 5, 6]
    doubles = sorted((r.first_id, r.second_id, r.overlap_days)
                     for r in availability.double_booking_pairs(reservation).collect())
    assert doubles == [(4, 5, 11), (4, 6, 0)]


def test_stay_prices(spark):
    reservation = _seed_reservations(spark, [(4, 1, 9, _d("2023-06-21"), _d("2023-06-21"))])
    room = spark.createDataFrame(
        [(1, 101, "Standard", decimal.Decimal("100.00")), (2, 202, "Deluxe", decimal.Decimal("200.00")),
         (3, 303, "VIP", decimal.Decimal("400.00")), (4, 404, "Suite", decimal.Decimal("999999.99"))],
        "id bigint, room_number int, type string, price decimal(8,2)")
    got = {r.reservation_id: r.total_price
           for r in pricing.reservation_total_price(reservation, room).collect()}
    assert got == {1: decimal.Decimal("200.00"), 2: decimal.Decimal("1200.00"),
                   3: decimal.Decimal("800.00"), 4: None}
    long_stay = _seed_reservations(spark, [(7, 1, 4, _d("2023-01-01"), _d("2023-04-11"))])
    clamp = pricing.reservation_total_price(long_stay, room).filter("reservation_id = 7").collect()
    assert clamp[0].total_price == decimal.Decimal("99999999.99")
    ids = spark.createDataFrame([(1,), (99,)], "id bigint")
    looked_up = {r.reservation_id: r.total_price
                 for r in pricing.reservation_total_price(reservation, room, ids).collect()}
    assert looked_up == {1: decimal.Decimal("200.00"), 99: None}
