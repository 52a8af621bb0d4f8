from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from stay_analytics.plans import ingest, reports
from stay_analytics.sources.tables import load_tables
from stay_analytics.streaming import aggregates, feed
from tests.oracle import assert_same, duck, norm_rows

NOW = dt.datetime(2026, 1, 1)


def _land_in_parts(spark, df, landing, parts, order_col):
    """Write ``df`` as ``parts`` files, oldest first, split on ``order_col`` ranges."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        out = f"{landing}-part{i}"
        df.where(cond).coalesce(1).write.parquet(out)
        (src,) = glob.glob(f"{out}/*.parquet")
        target = f"{landing}/part-{i:03d}.parquet"
        os.makedirs(landing, exist_ok=True)
        os.link(src, target)
        os.utime(target, (time.time() + i, time.time() + i))


@pytest.fixture(scope="module")
def feed_tables(spark, sf_small):
    return load_tables(spark, sf_small, ["guest", "room", "reservation", "reservation_feed"])


def _run(spark, tables, landing, work, sinks):
    store = feed.FeedStore(spark, f"{work}/store")
    handler = feed.FeedBatchHandler(store, tables["reservation"], tables["guest"], tables["room"],
                                    sinks)
    source = feed.read_feed_stream(spark, landing, max_files_per_trigger=1)
    feed.start_feed_stream(source, handler, f"{work}/checkpoint").awaitTermination()
    return store


def _batch_answers(tables):
    decisions = ingest.decide(tables["reservation_feed"], tables["guest"], tables["room"],
                              tables["reservation"])
    accepted = ingest.accepted_reservations(decisions)
    counts = ingest.reservation_overlap_count(accepted, tables["reservation"])
    return {
        "status": {tuple(r) for r in ingest.ingest_statuses(decisions).collect()},
        "payments": {tuple(r) for r in ingest.process_payment(accepted, tables["room"], NOW).collect()},
        "alerts": {tuple(r) for r in counts.where("overlap_count > 0").select(
            "reservation_id", "room_id", "overlap_count", "arrived_at").collect()},
        "rooms": {tuple(r) for r in ingest.update_room_availability(tables["room"], counts).collect()},
    }


def _stream_answers(store, room):
    return {
        "status": {tuple(r) for r in feed.ingest_statuses(store).collect()},
        "payments": {tuple(r) for r in feed.payments(store).collect()},
        "alerts": {tuple(r) for r in feed.alerts(store).collect()},
        "rooms": {tuple(r) for r in feed.current_rooms(store, room).collect()},
    }


ALL = feed.FeedSinks(payments=True, alerts=True, rooms=True, payment_time=NOW)


def test_stream_equals_batch_across_micro_batches(spark, feed_tables, scratch):
    landing = f"{scratch}/landing"
    _land_in_parts(spark, feed_tables["reservation_feed"], landing, 3, "event_id")
    store = _run(spark, feed_tables, landing, f"{scratch}/work", ALL)
    batches = store.read(feed.DECISIONS).select("batch_id").distinct().count()
    assert batches == 3
    got, want = _stream_answers(store, feed_tables["room"]), _batch_answers(feed_tables)
    for name in want:
        assert got[name] == want[name], name
    assert len(got["payments"]) == len({p[0] for p in got["payments"]})


def test_restart_and_replay_add_nothing_twice(spark, feed_tables, scratch):
    landing = f"{scratch}/landing"
    work = f"{scratch}/work"
    _land_in_parts(spark, feed_tables["reservation_feed"], landing, 3, "event_id")
    held = f"{scratch}/held"
    os.makedirs(held)
    os.rename(f"{landing}/part-002.parquet", f"{held}/part-002.parquet")
    _run(spark, feed_tables, landing, work, ALL)
    os.rename(f"{held}/part-002.parquet", f"{landing}/part-002.parquet")
    os.utime(f"{landing}/part-002.parquet", (time.time() + 10, time.time() + 10))
    store = _run(spark, feed_tables, landing, work, ALL)
    # Forget that the last micro-batch committed, so the restart replays it.
    commits = sorted(glob.glob(f"{work}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    store = _run(spark, feed_tables, landing, work, ALL)
    got, want = _stream_answers(store, feed_tables["room"]), _batch_answers(feed_tables)
    for name in want:
        assert got[name] == want[name], name


def test_hourly_bookings_stream(spark, sf_small, scratch):
    t = load_tables(spark, sf_small, ["reservation_feed"])
    landing = f"{scratch}/landing"
    _land_in_parts(spark, t["reservation_feed"], landing, 3, "event_id")
    source = feed.read_feed_stream(spark, landing, max_files_per_trigger=1)
    table = f"{scratch}/hourly"
    aggregates.start_upsert_stream(aggregates.hourly_booking_updates(source), table,
                                   f"{scratch}/ckpt").awaitTermination()
    assert_same(aggregates.hourly_bookings(spark, table), duck(sf_small),
                aggregates.HOURLY_BOOKINGS_SQL)


def test_revenue_stream_equals_report(spark, sf_small, scratch):
    t = load_tables(spark, sf_small, ["transaksi", "reservation", "guest"])
    landing = f"{scratch}/landing"
    _land_in_parts(spark, t["transaksi"], landing, 3, "id")
    charges = aggregates.read_charge_stream(spark, landing, max_files_per_trigger=1)
    table = f"{scratch}/revenue"
    updates = aggregates.charge_total_updates(charges)
    aggregates.start_upsert_stream(updates, table, f"{scratch}/ckpt").awaitTermination()
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 3
    got = aggregates.revenue_table(spark, table, t["reservation"], t["guest"])
    want = reports.revenue_report(t["reservation"], t["guest"], t["transaksi"])
    assert sorted(norm_rows(r for r in got.collect()), key=repr) == \
        sorted(norm_rows(r for r in want.collect()), key=repr)
