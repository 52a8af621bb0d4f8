from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from stay_analytics import jobs
from stay_analytics.plans import ingest
from stay_analytics.sources.tables import load_tables


def _strict(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text[:4] == "0000":
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def simulate(feed, guest_ids, room_ids, stored_ids):
    """Insert feed rows one at a time, exactly as the rules read: the brute-force answer."""
    seen, taken = set(), set(stored_ids)
    top = max(stored_ids, default=0)
    out = {}
    for r in sorted(feed, key=lambda r: r["event_id"]):
        key = (r["id"], r["customer_id"], r["room_id"], r["start_date"], r["end_date"], r["booked_at"])
        if key in seen:
            out[r["event_id"]] = (None, "redelivered")
            continue
        seen.add(key)
        ok = (_strict(r["start_date"]) and _strict(r["end_date"])
              and r["customer_id"] in guest_ids and r["room_id"] in room_ids
              and (r["id"] is None or r["id"] not in taken))
        if not ok:
            out[r["event_id"]] = (None, "rejected")
            continue
        rid = r["id"] if r["id"] is not None else top + 1
        taken.add(rid)
        top = max(top, rid)
        out[r["event_id"]] = (rid, "accepted")
    return out


def _load(spark, data_dir):
    t = load_tables(spark, data_dir, ["guest", "room", "reservation", "reservation_feed"])
    feed = [r.asDict() for r in t["reservation_feed"].collect()]
    guest_ids = {r.id for r in t["guest"].select("id").collect() if r.id is not None}
    room_ids = {r.id for r in t["room"].select("id").collect() if r.id is not None}
    stored = [r.asDict() for r in t["reservation"].collect()]
    return t, feed, guest_ids, room_ids, stored


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_decisions_match_row_by_row_insert(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t, feed, guest_ids, room_ids, stored = _load(spark, data_dir)
    want = simulate(feed, guest_ids, room_ids, [r["id"] for r in stored if r["id"] is not None])
    got = {r.event_id: (r.reservation_id, r.status) for r in
           ingest.decide(t["reservation_feed"], t["guest"], t["room"], t["reservation"]).collect()}
    assert got == want
    assert {s for _, s in got.values()} == {"accepted", "rejected", "redelivered"}


def _overlaps(a_start, a_end, b_start, b_end):
    return a_start <= b_end and a_end >= b_start


@pytest.mark.parametrize("include_self", [False, True])
def test_overlap_counts_and_flags_match_brute_force(spark, sf_small, include_self):
    t, feed, guest_ids, room_ids, stored = _load(spark, sf_small)
    decisions = simulate(feed, guest_ids, room_ids, [r["id"] for r in stored if r["id"] is not None])
    by_room = defaultdict(list)
    for r in stored:
        if r["room_id"] is not None and r["start_date"] and r["end_date"]:
            by_room[r["room_id"]].append((r["start_date"], r["end_date"], -1))
    accepted = []
    for r in sorted(feed, key=lambda r: r["event_id"]):
        rid, status = decisions[r["event_id"]]
        if status == "accepted":
            accepted.append((rid, r["room_id"], _strict(r["start_date"]), _strict(r["end_date"]),
                             r["event_id"]))
    for rid, room, s, e, ev in accepted:
        by_room[room].append((s, e, ev))
    want = {}
    for rid, room, s, e, ev in accepted:
        n = sum(1 for (s2, e2, ev2) in by_room[room]
                if (ev2 < ev or (include_self and ev2 == ev)) and _overlaps(s, e, s2, e2))
        want[rid] = (room, n)
    accepted_df = ingest.accepted_reservations(
        ingest.decide(t["reservation_feed"], t["guest"], t["room"], t["reservation"]))
    counts = ingest.reservation_overlap_count(accepted_df, t["reservation"], include_self)
    got = {r.reservation_id: (r.room_id, r.overlap_count) for r in counts.collect()}
    assert got == want
    flagged_rooms = {room for rid, (room, n) in want.items() if n == 0}
    rooms = ingest.update_room_availability(t["room"], counts).collect()
    assert len(rooms) == t["room"].count()
    assert {r.id for r in rooms if r.availability == "Not Available"} == flagged_rooms


def test_auto_increment_ids(spark, sf_small):
    got = {r.event_id: r.id for r in jobs.auto_increment_ids(spark, sf_small).collect()}
    t, feed, *_ , stored = _load(spark, sf_small)
    top = max([r["id"] for r in stored if r["id"] is not None]
              + [r["id"] for r in feed if r["id"] is not None] + [0])
    want, n = {}, 0
    for r in sorted(feed, key=lambda r: r["event_id"]):
        if r["id"] is None:
            n += 1
            want[r["event_id"]] = top + n
        else:
            want[r["event_id"]] = r["id"]
    assert got == want


def test_process_payment_and_update_where(spark, sf_small):
    payments = jobs.process_payment(
        spark, sf_small, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert payments and all(p.payment_date == dt.datetime(2026, 1, 1) for p in payments)
    assert len({p.reservation_id for p in payments}) == len(payments)
    rooms = jobs.update_where(spark, sf_small).collect()
    t = load_tables(spark, sf_small, ["room", "reservation_feed"])
    keys = {r.room_id for r in t["reservation_feed"].select("room_id").collect()}
    assert len(rooms) == t["room"].count()
    assert {r.id for r in rooms if r.availability == "Not Available"} == \
        {r.id for r in rooms if r.id in keys}


def test_bulk_and_validated_insert(spark, sf_small):
    t = load_tables(spark, sf_small, ["reservation", "reservation_feed"])
    after = jobs.bulk_insert(spark, sf_small)
    assert after.count() == t["reservation"].count() + t["reservation_feed"].count()
    offences = jobs.validated_insert(spark, sf_small).collect()
    kinds = {o.constraint_name for o in offences}
    assert {"not_null", "type", "primary_key", "fk_customer", "fk_room"} <= kinds
