"""The core operators against brute-force versions on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics.operators.graph import component_labels
from stay_analytics.operators.intervals import overlap_pairs
from stay_analytics.operators.islands import number_islands
from stay_analytics.operators.ordered_scan import running_aggregates

BASE = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

day = st.one_of(st.none(), st.integers(0, 60).map(lambda n: BASE + dt.timedelta(days=n)))
interval_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), day, day),
                         min_size=0, max_size=25)


def _frame(spark, rows, name):
    data = [(i, k, s, e) for i, (k, s, e) in enumerate(rows)]
    return spark.createDataFrame(data, f"{name} bigint, k bigint, s date, e date")


@SETTINGS
@given(left=interval_rows, right=interval_rows, width=st.sampled_from([1, 3, 16]))
def test_overlap_pairs_match_brute_force(spark, left, right, width):
    lf, rf = _frame(spark, left, "lid"), _frame(spark, right, "rid")
    got = sorted((r.l_lid, r.r_rid) for r in overlap_pairs(
        lf, rf, left_key="k", right_key="k", left_carry=["lid"], right_carry=["rid"],
        left_range=("s", "e"), right_range=("s", "e"), bucket_days=width,
        prune_right=True).collect())
    want = sorted((i, j) for i, (k1, s1, e1) in enumerate(left) for j, (k2, s2, e2) in enumerate(right)
                  if None not in (k1, s1, e1, k2, s2, e2) and k1 == k2 and s2 <= e1 and e2 >= s1)
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40),
       parts=st.integers(1, 5), inclusive=st.booleans())
def test_running_aggregates_match_prefix_loops(spark, values, parts, inclusive):
    df = spark.createDataFrame([(i * 7, v) for i, v in enumerate(values)], "pos bigint, v bigint")
    got = {r.pos: (r.total, r.top) for r in running_aggregates(
        df, "pos", sums={"total": "v"}, maxes={"top": "v"}, partitions=parts,
        inclusive=inclusive).collect()}
    want = {}
    for i in range(len(values)):
        seen = values[: i + 1] if inclusive else values[:i]
        present = [v for v in seen if v is not None]
        want[i * 7] = (sum(present), max(present) if present else None)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 6)),
                     min_size=1, max_size=30),
       gap=st.sampled_from([0, 1]))
def test_islands_match_merging_by_hand(spark, rows, gap):
    data = [(i, k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n))
            for i, (k, s, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k bigint, s date, e date")
    numbered = {r.id: r.island for r in number_islands(df, "k", "s", "e", "id", gap).collect()}
    # Brute force: union ranges of one key whose days come within `gap` of each other.
    parent = list(range(len(data)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(data)):
        for b in range(len(data)):
            ia, ka, sa, ea = data[a]
            ib, kb, sb, eb = data[b]
            if ka == kb and sa <= sb <= ea + dt.timedelta(days=gap):
                parent[find(a)] = find(b)
    for a in range(len(data)):
        for b in range(len(data)):
            assert (numbered[a] == numbered[b]) == (find(a) == find(b))


@SETTINGS
@given(links=st.lists(st.tuples(st.integers(1, 30), st.integers(1, 8)), max_size=40))
def test_components_match_union_find(spark, links):
    nodes = spark.createDataFrame([(n,) for n in range(1, 31)], "node bigint")
    edges = spark.createDataFrame(links or [(1, 1)], "node bigint, key bigint") \
        .withColumn("key", F.col("key").cast("string"))
    got = {r.node: r.label for r in component_labels(nodes, edges).collect()}
    parent = {n: n for n in range(1, 31)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for n, k in (links or [(1, 1)]):
        if k in first:
            a, b = find(n), find(first[k])
            parent[max(a, b)] = min(a, b)
        else:
            first[k] = n
    want = {}
    for n in range(1, 31):
        members = [m for m in range(1, 31) if find(m) == find(n)]
        want[n] = min(members)
    assert got == want


@SETTINGS
@given(probes=interval_rows, stored=interval_rows, limit=st.sampled_from([0, 10_000]))
def test_overlap_counts_match_brute_force(spark, probes, stored, limit):
    """Both ways of counting: prefix counts (limit 0) and bucketed pairs."""
    from stay_analytics.operators.interval_counts import count_overlaps

    pf, sf = _frame(spark, probes, "pid"), _frame(spark, stored, "sid")
    got = {r.pid: r.overlaps for r in count_overlaps(
        pf, sf, probe_id="pid", probe_key="k", stored_key="k",
        probe_range=("s", "e"), stored_range=("s", "e"), pair_work_limit=limit).collect()}
    want = {i: sum(1 for (k2, s2, e2) in stored
                   if None not in (k1, s1, e1, k2, s2, e2) and k1 == k2 and s2 <= e1 and e2 >= s1)
            for i, (k1, s1, e1) in enumerate(probes)}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.booleans(), st.one_of(st.none(), st.integers(-20, 60))),
                     min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_count_and_gap_scan_matches_loop(spark, rows, parts):
    from stay_analytics.operators.ordered_scan import running_count_and_gap

    df = spark.createDataFrame([(i, int(f), v) for i, (f, v) in enumerate(rows)],
                               "pos bigint, flag int, v bigint")
    got = {r.pos: (r.c, r.g) for r in running_count_and_gap(
        df, "pos", "flag", "v", "c", "g", partitions=parts).collect()}
    want, count, best = {}, 0, None
    for i, (f, v) in enumerate(rows):
        count += int(f)
        if v is not None:
            best = v - count if best is None else max(best, v - count)
        want[i] = (count, best)
    assert got == want
