"""Counting overlapping date ranges without forming pairs.

For a probe range ``[S, E]`` and stored ranges ``[a, b]`` of the same key,
both with start <= end, the inclusive overlap predicate ``a <= E and b >= S``
counts as

    #{a <= E}  -  #{b < S}

because a stored range that ends before ``S`` also starts before ``E``.  Both
terms are prefix counts over the key's stored starts (or ends) in date order.
Stored ranges are first reduced to per-(key, day) counts, so each key
contributes at most one row per calendar day, however many ranges it holds.
The probes' dates are merged into the same order and one distributed ordered
scan (range partitions plus per-partition offsets) gives every probe both
running counts at once; subtracting the count reached before the key's first row
(a grouped minimum) leaves the count within the key.  No pair of rows is ever
formed, so a key holding a third of all rows costs no more than any other.

Ranges written backwards (end before start) do not fit the formula; pairs
that involve one are counted with the bucketed overlap join, with the literal
predicate.

The prefix scan has a fixed cost (a range shuffle and a checkpoint), so when
the busiest (key, date bucket) is provably small the bucketed pair join is
used instead: one aggregate over both sides measures the largest bucket on
each side, and pairs are formed only if their product, the most comparisons
any one task can make, stays within ``PAIR_WORK_LIMIT``.  Beyond it the
prefix counts above handle every key exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.operators.intervals import (
    DEFAULT_BUCKET_DAYS,
    overlap_pairs,
    spread_over_buckets,
    within_span,
)
from stay_analytics.operators.ordered_scan import running_aggregates


# Most row comparisons one (key, date bucket) may cost before pairing gives
# way to prefix counting.
PAIR_WORK_LIMIT = 5_000_000

# Order of rows sharing a key and a day in the prefix scan: a probe's start
# comes before stored ends of that day (they do not end before it), stored
# starts come before a probe's end (they start on or before it).
PROBE_START, STORED_START, PROBE_END, STORED_END = 0, 1, 2, 3


def _prefix_counts(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """``(pid, started, ended)``: stored ranges of the probe's key with start <= its end,
    and with end < its start.

    One ordered scan over (key, day, phase, pid) carries both running counts.
    """
    starts = stored.groupBy("key", F.col("s").alias("day")).agg(
        F.count(F.lit(1)).alias("w_start")).select(
        "key", "day", F.lit(STORED_START).alias("phase"), F.lit(None).cast("bigint").alias("pid"),
        "w_start", F.lit(0).cast("bigint").alias("w_end"))
    ends = stored.groupBy("key", F.col("e").alias("day")).agg(
        F.count(F.lit(1)).alias("w_end")).select(
        "key", "day", F.lit(STORED_END).alias("phase"), F.lit(None).cast("bigint").alias("pid"),
        F.lit(0).cast("bigint").alias("w_start"), "w_end")
    zero = F.lit(0).cast("bigint")
    probe_starts = probes.select("key", F.col("s").alias("day"),
                                 F.lit(PROBE_START).alias("phase"), "pid", zero.alias("w_start"),
                                 zero.alias("w_end"))
    probe_ends = probes.select("key", F.col("e").alias("day"), F.lit(PROBE_END).alias("phase"),
                               "pid", zero.alias("w_start"), zero.alias("w_end"))
    events = starts.unionByName(ends).unionByName(probe_starts).unionByName(probe_ends)
    scanned = running_aggregates(events, ["key", "day", "phase", "pid"],
                                 sums={"cum_start": "w_start", "cum_end": "w_end"})
    # One row per key; adaptive execution broadcasts it once its size is measured.
    base = scanned.groupBy("key").agg(
        F.min(F.col("cum_start") - F.col("w_start")).alias("base_start"),
        F.min(F.col("cum_end") - F.col("w_end")).alias("base_end"))
    at_probes = scanned.where(F.col("pid").isNotNull()).join(base, "key", "inner")
    started = at_probes.where(F.col("phase") == PROBE_END).select(
        "pid", (F.col("cum_start") - F.col("base_start")).alias("started"))
    ended = at_probes.where(F.col("phase") == PROBE_START).select(
        "pid", (F.col("cum_end") - F.col("base_end")).alias("ended"))
    return started.join(ended, "pid", "inner")


def count_overlaps(probes: DataFrame, stored: DataFrame, *, probe_id: str, probe_key: str,
                   stored_key: str, probe_range: tuple[str, str] = ("start_date", "end_date"),
                   stored_range: tuple[str, str] = ("start_date", "end_date"),
                   pair_work_limit: int = PAIR_WORK_LIMIT) -> DataFrame:
    """``(probe_id, overlaps)``: stored rows (repeats count) overlapping each probe.

    Every probe row appears once (``probe_id`` must be unique); null keys or
    dates overlap nothing.  Stored rows outside the probes' date span are
    dropped first with filters that reach the scan.
    """
    stored = within_span(probes, stored, probe_range, stored_range)
    ps, pe = F.col(probe_range[0]), F.col(probe_range[1])
    ss, se = F.col(stored_range[0]), F.col(stored_range[1])
    p = probes.select(F.col(probe_id).alias("pid"), F.col(probe_key).alias("key"),
                      ps.alias("s"), pe.alias("e"))
    s = stored.select(F.col(stored_key).alias("key"), ss.alias("s"), se.alias("e")) \
        .where(F.col("key").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    p_valid = p.where(F.col("key").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    most_probes, most_stored = _busiest_buckets(p_valid, s)
    if most_probes * most_stored <= pair_work_limit:
        pairs = overlap_pairs(p_valid, s, left_key="key", right_key="key", left_carry=["pid"],
                              right_carry=[], left_range=("s", "e"), right_range=("s", "e"))
        counted = pairs.groupBy(F.col("l_pid").alias("pid")).agg(F.count(F.lit(1)).alias("n"))
        return _one_row_per_probe(p, counted, probe_id)
    p_forward = p_valid.where(F.col("s") <= F.col("e"))
    s_forward = s.where(F.col("s") <= F.col("e"))

    forward = _prefix_counts(p_forward, s_forward).select(
        "pid", (F.col("started") - F.col("ended")).alias("n"))

    # Pairs with a backwards range on either side keep the literal predicate.
    p_backward = p_valid.where(F.col("s") > F.col("e"))
    s_backward = s.where(F.col("s") > F.col("e"))
    with_backward_probe = overlap_pairs(
        p_backward, s, left_key="key", right_key="key", left_carry=["pid"], right_carry=[],
        left_range=("s", "e"), right_range=("s", "e"), prune_right=True)
    with_backward_stored = overlap_pairs(
        p_forward, s_backward, left_key="key", right_key="key", left_carry=["pid"],
        right_carry=[], left_range=("s", "e"), right_range=("s", "e"))
    backward = with_backward_probe.unionByName(with_backward_stored) \
        .groupBy(F.col("l_pid").alias("pid")).agg(F.count(F.lit(1)).alias("n"))

    counted = forward.unionByName(backward).groupBy("pid").agg(F.sum("n").alias("n"))
    return _one_row_per_probe(p, counted, probe_id)


def _busiest_buckets(p: DataFrame, s: DataFrame) -> tuple[int, int]:
    """Largest number of probe rows and of stored rows sharing a (key, date bucket)."""
    width = DEFAULT_BUCKET_DAYS
    sides = (spread_over_buckets(p, "key", "s", "e", "l_", [], width)
             .select(F.lit("probe").alias("side"), F.col("l_key").alias("key"), "bucket")
             .unionByName(spread_over_buckets(s, "key", "s", "e", "r_", [], width)
                          .select(F.lit("stored").alias("side"), F.col("r_key").alias("key"),
                                  "bucket")))
    sizes = {r.side: r.most for r in sides.groupBy("side", "key", "bucket").count()
             .groupBy("side").agg(F.max("count").alias("most")).collect()}
    return int(sizes.get("probe") or 0), int(sizes.get("stored") or 0)


def _one_row_per_probe(p: DataFrame, counted: DataFrame, probe_id: str) -> DataFrame:
    return p.select("pid").join(counted, "pid", "left").select(
        F.col("pid").alias(probe_id),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("overlaps"))
