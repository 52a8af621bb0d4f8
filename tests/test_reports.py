from __future__ import annotations

import decimal

import pytest

from stay_analytics import jobs
from stay_analytics.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    (jobs.total_money_gained, reports.TOTAL_MONEY_GAINED_SQL, False),
    (jobs.collated_grouped_sum, reports.COLLATED_GROUPED_SUM_SQL, False),
    (jobs.top_spenders, reports.TOP_SPENDERS_SQL, True),
    (jobs.high_value_reservations, reports.HIGH_VALUE_RESERVATIONS_SQL, False),
    (jobs.room_availability, reports.ROOM_AVAILABILITY_SQL, False),
    (jobs.total_revenue, reports.TOTAL_REVENUE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ordered_views(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    got = assert_same(jobs.revenue_report(spark, data_dir), con, reports.REVENUE_REPORT_SQL)
    # Order: start_date ascending with nulls first, then reservation id.
    keys = [(r[1] is not None, r[1], r[0]) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))
    got = assert_same(jobs.reservations_by_date(spark, data_dir), con,
                      reports.RESERVATIONS_BY_DATE_SQL)
    keys = [(r[1] is not None, r[1], r[0]) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def _seed(spark):
    """The database's own three-row seed; guest names and contacts are made up for the test."""
    guest = spark.createDataFrame(
        [(1, "Guest A", "a@example.com", "0000000001"), (2, "Guest B", "b@example.com", "0000000002"),
         (3, "Guest C", "c@example.com", "0000000003")],
        "id bigint, name string, email string, phone string")
    reservation = spark.createDataFrame(
        [(1, 1, 1, "2023-06-21", "2023-06-22"), (2, 2, 3, "2023-06-24", "2023-06-26"),
         (3, 3, 2, "2023-06-27", "2023-06-30")],
        "id bigint, customer_id bigint, room_id bigint, start_date string, end_date string",
    ).selectExpr("id", "customer_id", "room_id", "to_date(start_date) start_date",
                 "to_date(end_date) end_date")
    transaksi = spark.createDataFrame(
        [(1, 1, 1, decimal.Decimal("100.00")), (2, 2, 2, decimal.Decimal("200.00")),
         (3, 3, 3, decimal.Decimal("400.00"))],
        "id bigint, reservation_id bigint, facility_id bigint, room_price decimal(8,2)")
    return guest, reservation, transaksi


def test_seed_results(spark):
    guest, reservation, transaksi = _seed(spark)
    total = reports.total_money_gained(transaksi, reservation).collect()[0][0]
    assert total == decimal.Decimal("1700.00")
    top = [tuple(r) for r in reports.top_spenders(guest, reservation, transaksi).collect()]
    assert top == [("Guest C", decimal.Decimal("400.00")), ("Guest B", decimal.Decimal("200.00")),
                   ("Guest A", decimal.Decimal("100.00"))]
    high = [tuple(r) for r in reports.high_value_reservations(reservation, guest, transaksi).collect()]
    assert high == [(3, "Guest C", decimal.Decimal("400.00"))]
    lines = {r.reservation_id: (r.duration_of_stay, r.total_revenue)
             for r in reports.total_revenue(reservation, guest, transaksi).collect()}
    assert lines == {1: (1, decimal.Decimal("100.00")), 2: (2, decimal.Decimal("400.00")),
                     3: (3, decimal.Decimal("1200.00"))}


def test_empty_charges_and_namesakes(spark):
    guest, reservation, transaksi = _seed(spark)
    empty = transaksi.limit(0)
    assert reports.total_money_gained(empty, reservation).collect()[0][0] is None
    assert reports.revenue_report(reservation, guest, empty).count() == 0
    renamed = spark.createDataFrame(
        [(1, "José", "a", "1"), (2, "JOSE ", "b", "2"), (3, "Guest C", "c", "3")],
        "id bigint, name string, email string, phone string")
    top = [tuple(r) for r in reports.top_spenders(renamed, reservation, transaksi).collect()]
    assert top == [("Guest C", decimal.Decimal("400.00")), ("JOSE ", decimal.Decimal("300.00"))]


def test_repeated_rows_multiply(spark):
    guest, reservation, transaksi = _seed(spark)
    doubled = reservation.union(reservation.filter("id = 2"))
    total = reports.total_money_gained(transaksi, doubled).collect()[0][0]
    assert total == decimal.Decimal("2100.00")
    rows = reports.revenue_report(doubled, guest, transaksi).filter("reservation_id = 2").collect()
    assert rows[0].total_price == decimal.Decimal("400.00")
