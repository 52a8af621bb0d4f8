from __future__ import annotations

import pytest

from stay_analytics import jobs
from stay_analytics.plans import facilities, guests, occupancy, revenue
from tests.oracle import assert_same, duck

CASES = [
    (jobs.room_occupancy_by_day, occupancy.ROOM_OCCUPANCY_BY_DAY_SQL),
    (jobs.room_utilization, occupancy.ROOM_UTILIZATION_SQL),
    (jobs.stay_length_distribution, occupancy.STAY_LENGTH_DISTRIBUTION_SQL),
    (jobs.revenue_per_available_room, occupancy.REVENUE_PER_AVAILABLE_ROOM_SQL),
    (jobs.cumulative_daily_revenue, revenue.CUMULATIVE_DAILY_REVENUE_SQL),
    (jobs.revenue_by_month, revenue.REVENUE_BY_MONTH_SQL),
    (jobs.revenue_by_room_type, revenue.REVENUE_BY_ROOM_TYPE_SQL),
    (jobs.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    (jobs.top_rooms_by_revenue, revenue.TOP_ROOMS_BY_REVENUE_SQL),
    (jobs.top_spenders_by_room_type, guests.TOP_SPENDERS_BY_ROOM_TYPE_SQL),
    (jobs.guest_spend_rank, guests.GUEST_SPEND_RANK_SQL),
    (jobs.guest_spending, guests.GUEST_SPENDING_SQL),
    (jobs.repeat_guests, guests.REPEAT_GUESTS_SQL),
    (jobs.guest_cohorts, guests.GUEST_COHORTS_SQL),
    (jobs.guest_namesake_groups, guests.GUEST_NAMESAKE_GROUPS_SQL),
    (jobs.facility_usage, facilities.FACILITY_USAGE_SQL),
    (jobs.facility_charge_totals, facilities.FACILITY_CHARGE_TOTALS_SQL),
    (jobs.facility_detail_mismatch, facilities.FACILITY_DETAIL_MISMATCH_SQL),
    (jobs.uncharged_reservations, facilities.UNCHARGED_RESERVATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = assert_same(job(spark, data_dir), duck(data_dir), sql)
    assert got


def test_top_k_rounds_match_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [("a", i, (i * 37) % 11) for i in range(500)] + [("b", i, i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    order = [F.desc("v"), F.asc("k")]
    got = {tuple(r) for r in guests.top_k_per_group(df, "g", order, 4, "k", salts=7).collect()}
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    want = {tuple(r) for r in plain.where("rank <= 4").collect()}
    assert got == want
