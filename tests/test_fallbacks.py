"""The 'beyond the bound' branches give the same answers as the bounded ones."""

from __future__ import annotations

from stay_analytics import jobs
from stay_analytics.operators import joins
from stay_analytics.plans import ingest, reports
from stay_analytics.sources.tables import load_tables


def test_supplied_id_check_by_join_equals_in_list(spark, sf_small, monkeypatch):
    t = load_tables(spark, sf_small, ["reservation", "reservation_feed"])
    candidates = t["reservation_feed"].where("id IS NOT NULL").select("id")
    listed = sorted(r._stored for r in ingest.stored_ids_among(t["reservation"], candidates).collect())
    monkeypatch.setattr(ingest, "SUPPLIED_ID_FILTER_LIMIT", 2)
    joined = sorted(r._stored for r in ingest.stored_ids_among(t["reservation"], candidates).collect())
    assert listed == joined and listed


def test_reports_without_broadcast_match(spark, sf_small, monkeypatch):
    want = sorted(tuple(r) for r in jobs.revenue_report(spark, sf_small).collect())
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 1)
    monkeypatch.setattr(reports, "broadcast_if_small",
                        lambda df, max_rows=1, bound_by=None: joins.broadcast_if_small(df, 1, bound_by))
    got = sorted(tuple(r) for r in jobs.revenue_report(spark, sf_small).collect())
    assert got == want


def test_broadcast_hint_only_within_bound(spark):
    df = spark.range(10)
    assert joins.broadcast_if_small(df, max_rows=5) is df
    assert joins.broadcast_if_small(df, max_rows=50) is not df
