"""Physical plans of every batch query: no Python UDFs, no pair-everything joins, and
no window that gathers a whole table into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stay_analytics import jobs

BATCH_JOBS = [
    "total_money_gained", "top_spenders", "collated_grouped_sum", "high_value_reservations",
    "reservations_by_date", "room_availability", "revenue_report", "total_revenue",
    "check_room_availability", "check_room_availability_dump", "interval_overlap_join",
    "filter_date_overlap", "available_rooms_in_range", "double_booking_pairs",
    "reservation_total_price", "list_vs_charged_price", "not_null_violations",
    "primary_key_violations", "foreign_key_violations", "type_domain_violations",
    "auto_increment_ids", "reservation_overlap_count", "room_occupancy_by_day",
    "room_utilization", "stay_length_distribution", "cumulative_daily_revenue",
    "revenue_by_month", "revenue_by_room_type", "revenue_rollup", "top_rooms_by_revenue",
    "top_spenders_by_room_type", "guest_spend_rank", "guest_spending", "repeat_guests",
    "guest_cohorts", "guest_namesake_groups", "facility_usage", "facility_charge_totals",
    "facility_detail_mismatch", "uncharged_reservations", "booking_islands", "room_free_gaps",
    "guest_identity_clusters", "approx_distinct_guests_by_month", "approx_daily_occupancy",
    "approx_stay_quantiles", "approx_busy_rooms", "occupancy_forecast", "typed_table_scan",
]
# Windows with no partitioning are allowed over the per-partition offset table of
# the ordered scan (one row per partition) and over the rows kept by a top-k limit.
LIMITED_WINDOWS = {"top_rooms_by_revenue"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "extended") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        first = spec.split(",")[0].strip()
        unpartitioned = first.endswith(("ASC NULLS FIRST", "ASC NULLS LAST",
                                        "DESC NULLS FIRST", "DESC NULLS LAST"))
        if unpartitioned:
            assert first.startswith("_scan_part") or name in LIMITED_WINDOWS, \
                f"{name} has an unpartitioned window: {spec[:120]}"


def test_scans_are_pruned_and_filtered(spark, sf_tiny):
    plan = _plan(jobs.filter_date_overlap(spark, sf_tiny), "formatted")
    assert ("LessThanOrEqual(start_date,2024-07-31), GreaterThanOrEqual(end_date,2024-07-01)]"
            in plan)
    plan = _plan(jobs.total_money_gained(spark, sf_tiny), "formatted")
    assert "ReadSchema: struct<reservation_id:bigint,room_price:decimal(8,2)>" in plan
    assert "ReadSchema: struct<id:bigint,start_date:date,end_date:date>" in plan
