"""Streams over tables that are stored as folders of several files."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import partial

import pytest

from stay_analytics import jobs
from stay_analytics.sources.tables import load_tables

from .oracle import norm_rows, spark_rows

TABLES = ["guest", "room", "reservation", "reservation_feed", "transaksi"]


@pytest.fixture(scope="module")
def folders(spark, sf_tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name, rows in load_tables(spark, sf_tiny, TABLES).items():
        rows.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    jobs.stream_double_booking_alerts,
    jobs.stream_update_room_availability,
    jobs.stream_hourly_bookings,
    partial(jobs.stream_process_payment, now=dt.datetime(2026, 1, 1)),
    jobs.stream_reservation_ingest,
    jobs.stream_revenue_report,
])
def test_streams_read_folders_like_single_files(spark, sf_tiny, folders, job):
    want, got = (Counter(norm_rows(spark_rows(job(spark, path)))) for path in (sf_tiny, folders))
    assert want and got == want
