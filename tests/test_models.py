from __future__ import annotations

import datetime as dt

from stay_analytics import jobs
from tests.oracle import duck


def test_forecast_matches_lagged_history(spark, sf_small):
    got = {r.day: r for r in jobs.occupancy_forecast(spark, sf_small).collect()}
    con = duck(sf_small)
    last, first = con.execute(
        "SELECT max(end_date), min(start_date) FROM (SELECT DISTINCT * FROM reservation) "
        "WHERE room_id IS NOT NULL AND start_date <= end_date").fetchone()
    assert sorted(got) == [last + dt.timedelta(days=i) for i in range(1, 91)]
    held = dict(con.execute(
        "SELECT d, COUNT(DISTINCT room_id) FROM (SELECT room_id, unnest(generate_series(start_date, "
        "end_date, INTERVAL 1 DAY))::DATE AS d FROM (SELECT DISTINCT * FROM reservation) "
        "WHERE room_id IS NOT NULL AND start_date <= end_date) GROUP BY d").fetchall())
    for day, row in got.items():
        past = [day - dt.timedelta(weeks=w) for w in (52, 104, 156)]
        values = [held.get(p, 0) for p in past if p >= first]
        assert row.years_used == len(values)
        if values:
            assert abs(row.rooms_forecast - sum(values) / len(values)) < 1e-9
            assert row.rooms_low == min(values) and row.rooms_high == max(values)
