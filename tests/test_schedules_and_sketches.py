from __future__ import annotations

import datetime as dt
import math

import pytest

from stay_analytics import jobs
from stay_analytics.plans import approximate, catalog, pricing, reports, schedule
from stay_analytics.sources.tables import load_tables
from tests.oracle import assert_same, duck, norm_rows


@pytest.mark.parametrize("job,sql", [(jobs.booking_islands, schedule.BOOKING_ISLANDS_SQL),
                                     (jobs.room_free_gaps, schedule.ROOM_FREE_GAPS_SQL)],
                         ids=["booking_islands", "room_free_gaps"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_schedules_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_islands_on_handmade_rows(spark):
    d = dt.date.fromisoformat
    rows = [(1, 7, d("2024-01-01"), d("2024-01-05")), (2, 7, d("2024-01-05"), d("2024-01-06")),
            (3, 7, d("2024-01-07"), d("2024-01-09")), (4, 7, d("2024-01-20"), d("2024-01-21")),
            (5, 8, d("2024-01-02"), d("2024-01-03")), (6, 7, d("2024-01-02"), d("2024-01-02")),
            (7, 7, d("2024-01-10"), d("2024-01-08")), (8, None, d("2024-01-01"), d("2024-01-02"))]
    res = spark.createDataFrame(rows, "id bigint, room_id bigint, start_date date, end_date date") \
        .selectExpr("id", "cast(null as bigint) customer_id", "room_id", "start_date", "end_date")
    got = {r.reservation_id: (r.island_id, r.island_size)
           for r in schedule.booking_islands(res).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 6: (1, 3), 3: (3, 1), 4: (4, 1), 5: (5, 1)}
    gaps = sorted(tuple(r) for r in schedule.room_free_gaps(res).collect())
    assert gaps == [(7, d("2024-01-10"), d("2024-01-19"), 10)]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_identity_clusters_match_union_find(spark, request, which):
    import re
    data_dir = request.getfixturevalue(which)
    rows = load_tables(spark, data_dir, ["guest"])["guest"].collect()
    nodes = {r.id for r in rows if r.id is not None}
    by_key = {}
    for r in rows:
        if r.id is None:
            continue
        if r.email is not None and r.email.strip().lower():
            by_key.setdefault("e" + r.email.strip().lower(), []).append(r.id)
        digits = re.sub(r"[^0-9]", "", r.phone or "")
        if len(digits) >= 7:
            by_key.setdefault("p" + digits, []).append(r.id)
    pairs = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    root = _union_find(pairs, nodes)
    size = {}
    for n in nodes:
        size[root[n]] = size.get(root[n], 0) + 1
    want = {n: (root[n], size[root[n]]) for n in nodes}
    got = {r.guest_id: (r.cluster_id, r.cluster_size)
           for r in jobs.guest_identity_clusters(spark, data_dir).collect()}
    assert got == want
    assert max(s for _, s in got.values()) > 1


def test_sketches_within_bounds(spark, sf_small):
    con = duck(sf_small)
    exact = dict(con.execute(approximate.APPROX_DISTINCT_GUESTS_BY_MONTH_EXACT_SQL).fetchall())
    est = {r.month: r.guests_estimate for r in jobs.approx_distinct_guests_by_month(spark, sf_small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    from stay_analytics.plans import occupancy
    exact_days = {r[0]: r[1] for r in con.execute(occupancy.ROOM_OCCUPANCY_BY_DAY_SQL).fetchall()}
    est_days = {r.day: r.rooms_estimate for r in jobs.approx_daily_occupancy(spark, sf_small).collect()}
    assert set(est_days) == set(exact_days)
    assert all(abs(est_days[d] - exact_days[d]) <= 0.05 * exact_days[d] for d in exact_days)

    busy = {r.room_id: r.reservations_estimate for r in jobs.approx_busy_rooms(spark, sf_small).collect()}
    assert busy == dict(con.execute(approximate.APPROX_BUSY_ROOMS_SQL).fetchall())


def test_quantiles_are_data_values_within_rank_error(spark, sf_small):
    con = duck(sf_small)
    values = {
        "nights": sorted(r[0] for r in con.execute(
            "SELECT date_diff('day', start_date, end_date) FROM (SELECT DISTINCT * FROM reservation) "
            "WHERE start_date IS NOT NULL AND end_date IS NOT NULL").fetchall()),
        "charged": sorted(float(r[0]) for r in con.execute(
            "SELECT SUM(room_price) FROM (SELECT DISTINCT * FROM transaksi) t "
            "WHERE room_price IS NOT NULL AND reservation_id IN (SELECT id FROM reservation) "
            "GROUP BY reservation_id").fetchall()),
    }
    got = {(r.measure, r.q): r.value for r in jobs.approx_stay_quantiles(spark, sf_small).collect()}
    assert len(got) == 6
    for (measure, q), value in got.items():
        vals = values[measure]
        n = len(vals)
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert ranks, (measure, q, value)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_views_and_routines_in_sql(spark, sf_small):
    counts = {r.view_name: r.row_count for r in jobs.register_views(spark, sf_small).collect()}
    con = duck(sf_small)
    assert counts["keuntungan"] == counts["revenuereports"] == \
        con.execute(f"SELECT count(*) FROM ({reports.REVENUE_REPORT_SQL})").fetchone()[0]
    assert counts["totalrevenue"] == \
        con.execute(f"SELECT count(*) FROM ({reports.TOTAL_REVENUE_SQL})").fetchone()[0]
    assert_same(jobs.register_routines(spark, sf_small), con, pricing.RESERVATION_TOTAL_PRICE_SQL)
    got = spark.sql("SELECT * FROM CheckRoomAvailability(1, DATE'2025-08-01', DATE'2025-08-07')").collect()
    n = con.execute("SELECT count(*) FROM reservation WHERE room_id = 1 AND start_date <= DATE '2025-08-07' "
                    "AND end_date >= DATE '2025-08-01'").fetchone()[0]
    word = "is available ." if n == 0 else "is not available. "
    assert norm_rows([tuple(r) for r in got]) == [(f"Room 1 {word}",)]
    assert catalog.VIEW_NAMES
