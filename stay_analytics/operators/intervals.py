"""Date-range overlap joins that stay linear on busy keys.

Joining two tables on a key plus an inclusive date-range overlap is a theta
join.  Joined on the key alone, a busy room compares every one of its
requests with every one of its reservations.  Here both sides are first
spread over fixed-width date buckets (a range touching buckets 7..9 becomes
three rows), and the join key becomes ``(key, bucket)``: only rows that share a
bucket meet, which bounds the work per task by the traffic of one room in
one bucket instead of in all time.  A pair that shares several buckets is kept
only in the first bucket both ranges touch, so each pair appears once.

Null keys or dates never match.  Reversed ranges (end before start) keep
the literal overlap predicate ``a.start <= b.end and a.end >= b.start``:
bucketing spans each range from its earlier to its later date, which
covers every pair that predicate can accept.

When the left side is a small set of probes (requests, a micro-batch of new
bookings) and the right side a long history, ``prune_right`` first reads the
probes' date span (one small aggregate) and keeps only right rows that can
meet it: ``start <= latest probe end`` and ``end >= earliest probe start``.
Both are plain comparisons with literals, so they reach the Parquet scan as
pushed filters and skip row groups outside the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 16


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(width)).cast("bigint")


def spread_over_buckets(df: DataFrame, key: str, start: str, end: str, prefix: str,
                        carry: list[str], bucket_days: int) -> DataFrame:
    """One row per (row of ``df``, date bucket its range touches).

    Output columns are ``{prefix}key``, ``{prefix}start``, ``{prefix}end``,
    ``{prefix}first_bucket``, ``bucket`` and the ``carry`` columns renamed with
    ``prefix``.
    """
    s, e = F.col(start), F.col(end)
    lo_bucket = _bucket(F.least(s, e), bucket_days)
    hi_bucket = _bucket(F.greatest(s, e), bucket_days)
    kept = df.where(F.col(key).isNotNull() & s.isNotNull() & e.isNotNull())
    return kept.select(
        F.col(key).alias(f"{prefix}key"),
        s.alias(f"{prefix}start"),
        e.alias(f"{prefix}end"),
        lo_bucket.alias(f"{prefix}first_bucket"),
        F.explode(F.sequence(lo_bucket, hi_bucket)).alias("bucket"),
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )


def overlap_pairs(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
                  left_carry: list[str], right_carry: list[str],
                  left_range: tuple[str, str] = ("start_date", "end_date"),
                  right_range: tuple[str, str] = ("start_date", "end_date"),
                  condition=None,
                  bucket_days: int = DEFAULT_BUCKET_DAYS,
                  prune_right: bool = False) -> DataFrame:
    """All (left row, right row) pairs with equal keys and overlapping inclusive ranges.

    Output columns: ``l_<c>`` for each left carry column, ``r_<c>`` for each
    right carry column, plus ``l_start``, ``l_end``, ``r_start``, ``r_end`` and
    ``key``.  ``condition`` is an optional extra predicate over those columns.
    Repeated input rows give repeated pairs.
    """
    if prune_right:
        right = within_span(left, right, left_range, right_range)
    lb = spread_over_buckets(left, left_key, *left_range, "l_", left_carry, bucket_days)
    rb = spread_over_buckets(right, right_key, *right_range, "r_", right_carry, bucket_days)
    on = (lb["l_key"] == rb["r_key"]) & (lb["bucket"] == rb["bucket"])
    joined = lb.join(rb, on, "inner")
    keep = (
        (F.col("l_start") <= F.col("r_end")) & (F.col("l_end") >= F.col("r_start"))
        & (lb["bucket"] == F.greatest(F.col("l_first_bucket"), F.col("r_first_bucket")))
    )
    if condition is not None:
        keep = keep & condition
    return joined.where(keep).select(
        F.col("l_key").alias("key"),
        "l_start", "l_end", "r_start", "r_end",
        *[f"l_{c}" for c in left_carry],
        *[f"r_{c}" for c in right_carry],
    )


def within_span(left: DataFrame, right: DataFrame, left_range: tuple[str, str],
                 right_range: tuple[str, str]) -> DataFrame:
    """Right rows that can satisfy the overlap predicate with at least one left row."""
    bounds = left.where(F.col(left_range[0]).isNotNull() & F.col(left_range[1]).isNotNull()) \
        .agg(F.max(left_range[1]).alias("hi"), F.min(left_range[0]).alias("lo")).first()
    if bounds is None or bounds.hi is None:
        return right.limit(0)
    return right.where((F.col(right_range[0]) <= F.lit(bounds.hi))
                       & (F.col(right_range[1]) >= F.lit(bounds.lo)))
