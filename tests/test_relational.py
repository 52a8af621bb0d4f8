from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from stay_analytics import jobs
from stay_analytics.plans import relational
from stay_analytics.sources.tables import SchemaMismatchError, typed_table_scan
from tests.oracle import assert_same, duck

NAMES = ["project_alias", "derived_table", "filter_equals", "case_when_label", "having_filter",
         "inner_equi_join", "three_way_join", "in_subquery_flag", "scalar_lookup", "global_sum",
         "grouped_sum", "filtered_count", "order_by_date", "top_k", "date_diff_days", "to_days",
         "decimal_arithmetic", "concat_message"]
ORDERED = {"order_by_date", "top_k"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(relational, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql,
                ordered=name in ORDERED)


def test_now_timestamp_is_the_given_moment_or_the_current_one(spark, sf_tiny, monkeypatch):
    given = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    seconds = lambda df: [r[0] for r in df.select(
        F.col("stamped_at").cast("long")).distinct().collect()]
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert seconds(jobs.now_timestamp(spark, sf_tiny, given)) == [int(given.timestamp())]
        assert abs(seconds(jobs.now_timestamp(spark, sf_tiny))[0] - time.time()) < 60
    finally:
        monkeypatch.undo()
        time.tzset()


def test_typed_scan_keeps_rows_and_rejects_bad_files(spark, sf_small, scratch):
    df = jobs.typed_table_scan(spark, sf_small)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"), ("reservation_id", "bigint"), ("facility_id", "bigint"),
        ("room_price", "decimal(8,2)")]
    con = duck(sf_small)
    assert df.count() == con.execute("SELECT count(*) FROM transaksi").fetchone()[0]
    # Extra columns are ignored; a missing or mistyped column is an error.
    extra = df.withColumn("note", F.lit("x"))
    extra.write.parquet(f"{scratch}/extra")
    assert typed_table_scan(spark, f"{scratch}/extra", "transaksi").columns == df.columns
    df.drop("facility_id").write.parquet(f"{scratch}/missing")
    with pytest.raises(SchemaMismatchError):
        typed_table_scan(spark, f"{scratch}/missing", "transaksi")
    df.withColumn("room_price", F.col("room_price").cast("string")).write.parquet(f"{scratch}/typed")
    with pytest.raises(SchemaMismatchError):
        typed_table_scan(spark, f"{scratch}/typed", "transaksi")
    df.withColumn("id", F.col("id").cast("int")).write.parquet(f"{scratch}/narrow")
    assert typed_table_scan(spark, f"{scratch}/narrow", "transaksi").schema == df.schema
