"""Positions of regular-expression matches in whole texts, with SQL functions only.

Spark returns the matching strings but not where they stand.  Splitting the text at
the same matches gives the gaps between them, and the running sum of gaps and
matches gives every position, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,found:string>"
# Positions are summed up block by block: appending to one long array would copy it each time.
_BLOCK = 64


def _positions(steps: Column) -> Column:
    """Spans from an array of (gap, found), the gap standing before the match."""
    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        end = start + F.coalesce(F.char_length(step["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), step["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block(state: Column, number: Column) -> Column:
        start = F.struct(state["at"].alias("at"),
                         F.array().cast(f"array<{SPAN}>").alias("spans"))
        done = F.aggregate(F.slice(steps, number * _BLOCK + 1, _BLOCK), start, advance)
        return F.aggregate(F.array(done), state, lambda s, d: F.struct(
            d["at"].alias("at"), F.concat(s["spans"], F.array(d["spans"])).alias("spans")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
    last = F.floor((F.size(steps) - 1) / _BLOCK).cast("int")
    numbers = F.when(F.size(steps) > 0, F.sequence(F.lit(0), last)).otherwise(F.array())
    spans = F.flatten(F.aggregate(numbers, start, block, lambda s: s["spans"]))
    return F.filter(spans, lambda s: s["found"].isNotNull())


def with_spans(df: DataFrame, text: str, patterns: dict[str, str],
               wanted: dict[str, Column] | None = None) -> DataFrame:
    """Add one array of spans per pattern, leftmost and without overlaps.

    ``text`` must not be null.  Where a condition in ``wanted`` is false, the pattern
    is not searched and its array is empty.  Each step is a projection of its own,
    used more than once by the next, so that no array is computed once per element.
    """
    wanted = wanted or {}
    found = {k: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()}
    df = df.withColumns({k: F.when(wanted[k], v) if k in wanted else v for k, v in found.items()})
    df = df.withColumns({k: F.when(F.size(k) > 0, F.zip_with(
        F.split(text, p, -1), k, lambda g, m: F.struct(g.alias("gap"), m.alias("found"))))
        for k, p in patterns.items()})
    none = F.array().cast("array<struct<gap:string,found:string>>")
    steps = F.array(*[F.coalesce(k, none) for k in patterns])
    df = df.withColumn("_spans", F.transform(steps, _positions))
    return df.withColumns({k: F.get("_spans", F.lit(i)) for i, k in enumerate(patterns)}).drop(
        "_spans")


def labelled(spans: dict[str, Column]) -> Column:
    """All spans as one array of (start, place of the kind in ``spans``, end, kind)."""
    def of(rank: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"),
            F.lit(kind).alias("kind")))

    return F.concat(*[of(i, kind, found) for i, (kind, found) in enumerate(spans.items())])


def written(spans: Column) -> Column:
    """``kind:start:end`` of each labelled span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
