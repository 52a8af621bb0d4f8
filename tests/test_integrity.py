from __future__ import annotations

import pytest

from stay_analytics import jobs
from stay_analytics.plans import integrity, loading
from stay_analytics.sources.store import VersionedStore
from tests.oracle import assert_same, duck, norm_rows

CASES = [
    (jobs.not_null_violations, integrity.NOT_NULL_VIOLATIONS_SQL),
    (jobs.primary_key_violations, integrity.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.foreign_key_violations, integrity.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.type_domain_violations, integrity.TYPE_DOMAIN_VIOLATIONS_SQL),
    (jobs.quarantine_bad_rows, integrity.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_checks_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = assert_same(job(spark, data_dir), duck(data_dir), sql)
    assert got, "the dirty tables must show violations"


def _clean_tables(spark):
    # One clean row per table; the guest's name and contacts are made up for the test.
    guest = spark.createDataFrame([(1, "Guest A", "a@example.com", "0000000001")],
                                  "id bigint, name string, email string, phone string")
    room = spark.createDataFrame([(1, 101, "Standard", 100)],
                                 "id bigint, room_number int, type string, price int") \
        .selectExpr("id", "room_number", "type", "cast(price as decimal(8,2)) price")
    reservation = spark.createDataFrame([(1, 1, 1)], "id bigint, customer_id bigint, room_id bigint") \
        .selectExpr("*", "date'2023-06-21' start_date", "date'2023-06-22' end_date")
    facility = spark.createDataFrame([(1, "Gym")], "id bigint, name string")
    booking = spark.createDataFrame([(1, 1, 1)], "id bigint, reservation_id bigint, facility_id bigint")
    detail = spark.createDataFrame([(1, 1, 1)],
                                   "id bigint, facility_reservation_id bigint, hotel_facility_id bigint")
    charge = spark.createDataFrame([(1, 1, 1)], "id bigint, reservation_id bigint, facility_id bigint") \
        .selectExpr("*", "cast(100 as decimal(8,2)) room_price")
    return {"guest": guest, "room": room, "reservation": reservation, "hotelfacility": facility,
            "facilityreservation": booking, "reservationdetail": detail, "transaksi": charge}


def test_snapshot_publishes_only_clean_versions(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    clean = _clean_tables(spark)
    first = loading.snapshot_restore(spark, clean, store).collect()
    assert all(r.published for r in first) and sum(r.violations for r in first) == 0
    good_version = store.current_version()
    assert store.read("reservation").count() == 1
    # A child row pointing at a missing parent must keep the old version current.
    dirty = dict(clean)
    dirty["transaksi"] = clean["transaksi"].union(
        clean["transaksi"].selectExpr("2 id", "99 reservation_id", "facility_id", "room_price"))
    second = loading.snapshot_restore(spark, dirty, store).collect()
    assert not any(r.published for r in second)
    assert {r.table_name: r.violations for r in second}["transaksi"] == 1
    assert store.current_version() == good_version
    assert store.read("transaksi").count() == 1


@pytest.mark.parametrize("which", ["sf_small"])
def test_snapshot_restore_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.table_name: (r.row_count, r.violations, r.published)
           for r in jobs.snapshot_restore(spark, data_dir).collect()}
    con = duck(data_dir)
    violations = {}
    for sql, col in [(integrity.NOT_NULL_VIOLATIONS_SQL, "table_name"),
                     (integrity.PRIMARY_KEY_VIOLATIONS_SQL, "table_name"),
                     (integrity.TYPE_DOMAIN_VIOLATIONS_SQL, "table_name")]:
        for (t, n) in con.execute(f"SELECT {col}, count(*) FROM ({sql}) GROUP BY 1").fetchall():
            violations[t] = violations.get(t, 0) + n
    for (c, n) in con.execute(
            f"SELECT constraint_name, count(*) FROM ({integrity.FOREIGN_KEY_VIOLATIONS_SQL}) GROUP BY 1"
    ).fetchall():
        t = integrity.FK_CHILD_TABLE[c]
        violations[t] = violations.get(t, 0) + n
    violations.pop("reservation_feed", None)
    for t, (rows, v, published) in got.items():
        assert rows == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert v == violations.get(t, 0)
        assert published is False


def test_quarantine_splits_rows(spark, scratch):
    tables = _clean_tables(spark)
    tables["guest"] = tables["guest"].union(
        spark.createDataFrame([(2, None, "b@example.com", "1")], tables["guest"].schema))
    reasons = loading.quarantine_bad_rows(tables, f"{scratch}/q")
    assert norm_rows([tuple(r) for r in reasons.collect()]) == norm_rows([("guest", 2, ["not_null"])])
    clean_guest = spark.read.parquet(f"{scratch}/q/clean/guest")
    assert [r.id for r in clean_guest.collect()] == [1]
