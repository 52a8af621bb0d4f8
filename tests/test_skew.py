"""Hot keys: one room holding most stays and requests inside one date bucket."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from stay_analytics.operators import interval_counts
from stay_analytics.operators.interval_counts import PAIR_WORK_LIMIT, count_overlaps
from stay_analytics.plans import availability, reports
from stay_analytics.session import apply_runtime_settings

EPOCH = dt.date(1970, 1, 1)
# The first day of a 16-day date bucket, so that all test days share one bucket.
BASE = EPOCH + dt.timedelta(days=((dt.date(2024, 3, 1) - EPOCH).days // 16 + 1) * 16)


def _hot_rows(n, seed, hot_share=0.9):
    rng = np.random.default_rng(seed)
    rooms = np.where(rng.random(n) < hot_share, 1, rng.integers(2, 50, n))
    starts = rng.integers(1, 9, n)
    lengths = rng.integers(-1, 4, n)     # a few reversed ranges (end before start)
    return rooms, starts, starts + lengths


def test_hot_bucket_counts_without_pairs(spark, monkeypatch):
    n = 3000
    rooms, s, e = _hot_rows(n, 1)
    q_rooms, qs, qe = _hot_rows(n, 2)
    assert (rooms == 1).sum() * (q_rooms == 1).sum() > PAIR_WORK_LIMIT
    def day(k):
        return BASE + dt.timedelta(days=int(k))
    stored = spark.createDataFrame(
        [(i, int(r), day(a), day(b)) for i, (r, a, b) in enumerate(zip(rooms, s, e))],
        "id bigint, room_id bigint, start_date date, end_date date")
    probes = spark.createDataFrame(
        [(i, int(r), day(a), day(b)) for i, (r, a, b) in enumerate(zip(q_rooms, qs, qe))],
        "request_id bigint, room bigint, start_date date, end_date date")
    paired = []
    original = interval_counts.overlap_pairs

    def watching(left, right, **kw):
        paired.append(kw.get("left_carry"))
        return original(left, right, **kw)

    monkeypatch.setattr(interval_counts, "overlap_pairs", watching)
    got = {r.request_id: r.overlaps for r in count_overlaps(
        probes, stored, probe_id="request_id", probe_key="room", stored_key="room_id").collect()}
    # Only the reversed-range parts may pair; the forward bulk is counted by prefix sums.
    assert len(paired) == 2
    same_room = q_rooms[:, None] == rooms[None, :]
    overlap = (s[None, :] <= qe[:, None]) & (e[None, :] >= qs[:, None])
    want = (same_room & overlap).sum(axis=1)
    assert got == {i: int(w) for i, w in enumerate(want)}


def test_hot_guest_reports_stay_exact(spark):
    # Guest 1 holds most reservations; names and amounts are made up for the test.
    n = 2000
    guest = spark.createDataFrame([(i, f"Guest {i}", None, None) for i in range(1, 21)],
                                  "id bigint, name string, email string, phone string")
    reservation = spark.createDataFrame(
        [(i, 1 if i % 10 else 2 + i % 7, 1, BASE, BASE + dt.timedelta(days=i % 3)) for i in range(n)],
        "id bigint, customer_id bigint, room_id bigint, start_date date, end_date date")
    transaksi = spark.createDataFrame([(i, i % n, 1, 10) for i in range(3 * n)],
                                      "id bigint, reservation_id bigint, facility_id bigint, p int") \
        .selectExpr("id", "reservation_id", "facility_id", "cast(p as decimal(8,2)) room_price")
    top = reports.top_spenders(guest, reservation, transaksi).collect()
    assert top[0].name == "Guest 1" and top[0].total_spent == 30 * (n - n // 10)
    counts = availability.check_room_availability(
        spark.createDataFrame([(1, 1, BASE, BASE)], "request_id bigint, room bigint, "
                                                    "start_date date, end_date date"),
        reservation).collect()
    assert counts[0].overlap_count == n


def test_tasks_after_a_shuffle_stay_small(spark):
    apply_runtime_settings(spark)
    settings = {"spark.sql.shuffle.partitions": "200",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        keys = spark.range(8_000_000).select(F.xxhash64("id").alias("key")).distinct()
        assert keys.rdd.getNumPartitions() >= 5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
