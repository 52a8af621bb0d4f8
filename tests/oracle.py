"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLE_NAMES = ("guest", "room", "reservation", "hotelfacility", "facilityreservation",
               "reservationdetail", "transaksi", "payment", "room_request", "reservation_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, float_digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, int):
        return decimal.Decimal(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, float_digits) for v in value)
    return value


def norm_rows(rows, float_digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, float_digits) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql: str, ordered: bool = False, float_digits: int = 6):
    got = norm_rows(spark_rows(spark_df), float_digits)
    want = norm_rows(duck_rows(con, sql), float_digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert got == want
    else:
        diff_a = Counter(got) - Counter(want)
        diff_b = Counter(want) - Counter(got)
        assert not diff_a and not diff_b, (
            f"only in spark: {list(diff_a.items())[:5]}; only in oracle: {list(diff_b.items())[:5]}")
    return got
