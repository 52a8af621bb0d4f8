"""Booking a feed in one commit: all effects or none, and nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest

from stay_analytics.plans import booking, ingest
from stay_analytics.sources.table_set import ConcurrentCommitError
from stay_analytics.sources.tables import load_tables, table_path

TABLES = ("reservation", "payment", "room")
NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class PowerCut(Exception):
    """Ends a run at a chosen point."""


@pytest.fixture()
def stored(spark, sf_tiny, scratch):
    tables = booking.booking_tables(spark, f"{scratch}/bookings")
    tables.commit(tables.snapshot(), replace={n: table_path(sf_tiny, n) for n in TABLES})
    t = load_tables(spark, sf_tiny, ["guest", "reservation_feed"])
    return tables, t["reservation_feed"], t["guest"]


def _contents(tables):
    at = tables.snapshot()
    return {n: sorted(map(str, tables.read(n, at).collect())) for n in TABLES}


def test_effects_match_the_single_jobs(stored):
    tables, feed, guest = stored
    old = tables.snapshot()
    got = {r.event_id: r for r in booking.commit_reservation_feed(tables, feed, guest, NOW).collect()}
    room, reservation = tables.read("room", old), tables.read("reservation", old)
    decisions = ingest.decide(feed, guest, room, reservation)
    assert {e: (r.reservation_id, r.status) for e, r in got.items()} == \
        {r.event_id: (r.reservation_id, r.status) for r in decisions.collect()}
    accepted = ingest.accepted_reservations(decisions)
    counts = ingest.reservation_overlap_count(accepted, reservation)
    booked = {r.reservation_id: r for r in got.values() if r.status == ingest.ACCEPTED}
    assert booked and {i: r.overlap_count for i, r in booked.items()} == \
        {r.reservation_id: r.overlap_count for r in counts.collect()}
    assert {i: r.amount for i, r in booked.items()} == \
        {r.reservation_id: r.amount for r in ingest.process_payment(accepted, room, NOW).collect()}
    assert all(r.amount is None and r.overlap_count is None
               for r in got.values() if r.status != ingest.ACCEPTED)

    new_payments = tables.read("payment").exceptAll(tables.read("payment", old)).collect()
    assert {p.reservation_id for p in new_payments} == set(booked)
    assert len({p.id for p in new_payments}) == len(booked)
    assert min(p.id for p in new_payments) > ingest.max_id(tables.read("payment", old))
    new_stays = tables.read("reservation").exceptAll(reservation)
    assert sorted(new_stays.collect()) == sorted(
        accepted.select(*reservation.columns).collect())
    flagged = ingest.update_room_availability(room, counts)
    assert sorted(map(str, tables.read("room").collect())) == sorted(map(str, flagged.collect()))


@pytest.mark.parametrize("after_marker", [False, True])
def test_interrupted_run_and_repeats(stored, monkeypatch, after_marker):
    tables, feed, guest = stored
    old, publish = _contents(tables), tables._publish

    def interrupted(new):
        if after_marker:
            publish(new)
        raise PowerCut

    monkeypatch.setattr(tables, "_publish", interrupted)
    with pytest.raises(PowerCut):
        booking.commit_reservation_feed(tables, feed, guest, NOW)
    monkeypatch.undo()
    assert (_contents(tables) == old) == (not after_marker)

    first = sorted(map(str, booking.commit_reservation_feed(tables, feed, guest, NOW).collect()))
    new = _contents(tables)
    accepted = sum(ingest.ACCEPTED in r for r in first)
    assert len(new["reservation"]) - len(old["reservation"]) == accepted
    assert len(new["payment"]) - len(old["payment"]) == accepted
    again = sorted(map(str, booking.commit_reservation_feed(tables, feed, guest, NOW).collect()))
    assert again == first and _contents(tables) == new


def test_feed_in_two_parts_books_like_one(stored):
    tables, feed, guest = stored
    whole = ingest.decide(feed, guest, tables.read("room"), tables.read("reservation"))
    want = {r.event_id: (r.reservation_id, r.status) for r in whole.collect()}
    middle = sorted(want)[len(want) // 2]
    booking.commit_reservation_feed(tables, feed.where(feed.event_id < middle), guest, NOW)
    flags = {r.id for r in tables.read("room").where("availability = 'Not Available'").collect()}
    got = booking.commit_reservation_feed(tables, feed, guest, NOW).collect()
    assert {r.event_id: (r.reservation_id, r.status) for r in got} == want
    assert flags <= {r.id for r in
                     tables.read("room").where("availability = 'Not Available'").collect()}


def test_second_writer_is_refused(stored):
    tables, feed, guest = stored
    stale = tables.snapshot()
    booking.commit_reservation_feed(tables, feed, guest, NOW)
    with pytest.raises(ConcurrentCommitError):
        tables.commit(stale)
