"""Other rooms for taken ones, bills, shortages and merged guests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from stay_analytics import jobs
from stay_analytics.plans import alternatives, demand, guests, invoices
from stay_analytics.sources.tables import load_tables
from tests.oracle import assert_same, duck

SQL = {"request_alternatives": alternatives.REQUEST_ALTERNATIVES_SQL,
       "reservation_invoices": invoices.RESERVATION_INVOICES_SQL,
       "room_type_shortage": demand.ROOM_TYPE_SHORTAGE_SQL}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", SQL)
def test_same_as_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    con.execute(f"CREATE OR REPLACE VIEW payment AS "
                f"SELECT * FROM read_parquet('{data_dir}/payment.parquet')")
    assert assert_same(getattr(jobs, name)(spark, data_dir), con, SQL[name])


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_alternatives_among_mostly_full_rooms(spark):
    """Equal prices, reversed stays and requests, and a walk over several rounds."""
    prices = [Decimal(100 + i // 3) for i in range(120)]
    kinds = ["studio" if i in (50, 51) else "suite" for i in range(120)]
    rooms = [(i, i, f" {k.title()}" if i % 2 else k, p) for i, (k, p) in enumerate(zip(kinds, prices))]
    # Only rooms 3 and 117 to 119 are free in the first fortnight; room 7 has a reversed stay.
    stays = [(i, 1, i, _day(0), _day(13)) for i in range(120) if i not in (3, 7, 117, 118, 119)]
    stays += [(900, 1, 7, _day(8), _day(5)), (901, 1, 3, _day(40), _day(60))]
    asked = [(1, 60, _day(2), _day(3)), (2, 60, _day(2), _day(9)), (3, 60, _day(9), _day(8)),
             (4, 60, _day(1), _day(50)), (5, 8, _day(2), _day(3)), (6, 60, _day(20), _day(21)),
             (7, 110, _day(3), _day(4)), (8, 110, _day(3), _day(4)), (9, 50, _day(3), _day(4))]
    requests = spark.createDataFrame(asked, "request_id long, room long, start_date date, end_date date")
    room = spark.createDataFrame(rooms, "id long, room_number int, type string, price decimal(8,2)")
    reservation = spark.createDataFrame(
        stays, "id long, customer_id long, room_id long, start_date date, end_date date")
    got = {r.request_id: (r.alternative_room_id, r.price_difference) for r in
           alternatives.request_alternatives(requests, room, reservation).collect()}

    def meets(room_id, start, end):
        return any(s[2] == room_id and s[3] <= end and s[4] >= start for s in stays)

    want = {}
    for number, wanted, start, end in asked:
        if meets(wanted, start, end):
            free = [(abs(p - prices[wanted]), i) for i, p in enumerate(prices)
                    if kinds[i] == kinds[wanted] and not meets(i, start, end)]
            want[number] = (min(free)[1], prices[min(free)[1]] - prices[wanted]) if free \
                else (None, None)
    assert got == want and {a for a, _ in got.values()} == {None, 3, 7, 117}


def test_every_known_charge_is_on_one_bill(spark, sf_small):
    t = load_tables(spark, sf_small, ["transaksi", "reservation"])
    known = {r.id for r in t["reservation"].collect()}
    charges = sorted({r.id for r in t["transaksi"].collect() if r.reservation_id in known})
    bills = jobs.reservation_invoices(spark, sf_small).collect()
    assert sorted(line.charge_id for b in bills for line in b.lines) == charges
    assert all(b.due == b.total - b.paid for b in bills)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_merged_guests(spark, request, which):
    t = load_tables(spark, request.getfixturevalue(which), ["guest", "reservation"])
    clusters = guests.guest_identity_clusters(t["guest"])
    person = {r.guest_id: r.cluster_id for r in clusters.collect()}
    stored = t["reservation"].collect()
    merged = guests.merged_reservations(t["reservation"], clusters)
    moved = [r.asDict() | {"customer_id": person.get(r.customer_id, r.customer_id)} for r in stored]
    assert sorted(map(str, (r.asDict() for r in merged.collect()))) == sorted(map(str, moved))

    want = defaultdict(lambda: (set(), set(), set(), set()))
    for g in t["guest"].collect():
        for known, value in zip(want[person[g.id]], g):
            known.update({value} - {None})
    stays = defaultdict(set)
    for r in moved:
        stays[r["customer_id"]].add(r["id"])
    got = jobs.merge_duplicate_guests(spark, request.getfixturevalue(which)).collect()
    assert {r.guest_id: tuple(r[1:5]) for r in got} == \
        {p: tuple(sorted(v) for v in lists) for p, lists in want.items()}
    assert all(r.stays == len(stays[r.guest_id]) for r in got) and len(got) < len(person)
