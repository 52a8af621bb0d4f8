"""Running totals over a global order without a single-partition window.

``Window.orderBy(x)`` with no partitioning moves the whole table into one
task.  Here the table is range-partitioned on the order column instead, and
the range-partitioned copy is saved with a reliable checkpoint so that its
partition boundaries are fixed (a recomputation could otherwise sample
different boundaries).  Then:

1. each partition computes its own running value (a window per partition);
2. one summary row per partition gives the partition's total;
3. a window over those summary rows (at most the configured number of
   partitions, so a proven small bound) gives each partition's offset;
4. the offsets are broadcast back and combined with the local values.

The order columns must form a total order (unique, non-null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.session import checkpoint_root, shuffle_partitions

_PART = "_scan_part"


def _ranged(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    fixed = df.repartitionByRange(n, *[F.col(c) for c in order]).checkpoint(eager=True)
    return fixed.withColumn(_PART, F.spark_partition_id())


def running_aggregates(df: DataFrame, order_col: str | list[str],
                       sums: dict[str, str] | None = None,
                       maxes: dict[str, str] | None = None,
                       partitions: int | None = None, inclusive: bool = True) -> DataFrame:
    """Add running sums and maxima over the order given by ``order_col``.

    ``sums`` and ``maxes`` map an output column to the input column it runs
    over.  A running sum treats null as 0; a running max ignores nulls and is
    null until the first non-null value (maxima work on any orderable type,
    structs included).  With ``inclusive=False`` each row sees only the rows
    strictly before it.
    """
    sums, maxes = sums or {}, maxes or {}
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ranged = _ranged(df, order, partitions)
    local_w = (Window.partitionBy(_PART).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding,
                            Window.currentRow if inclusive else -1))
    local = ranged
    for out, col in sums.items():
        local = local.withColumn(f"_loc_{out}", F.sum(F.coalesce(F.col(col), F.lit(0))).over(local_w))
    for out, col in maxes.items():
        local = local.withColumn(f"_loc_{out}", F.max(col).over(local_w))

    summary = ranged.groupBy(_PART).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_tot_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"_tot_{o}") for o, c in maxes.items()],
    )
    before_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        _PART,
        *[F.coalesce(F.sum(f"_tot_{o}").over(before_w), F.lit(0)).alias(f"_off_{o}") for o in sums],
        *[F.max(f"_tot_{o}").over(before_w).alias(f"_off_{o}") for o in maxes],
    )
    out = local.join(F.broadcast(offsets), _PART, "inner")
    for o in sums:
        out = out.withColumn(o, F.col(f"_off_{o}") + F.coalesce(F.col(f"_loc_{o}"), F.lit(0)))
    for o in maxes:
        out = out.withColumn(o, F.greatest(F.col(f"_off_{o}"), F.col(f"_loc_{o}")))
    return out.select(*df.columns, *sums.keys(), *maxes.keys())


def running_count_and_gap(df: DataFrame, order_col: str | list[str], flag: str, value: str,
                          count_out: str, gap_out: str,
                          partitions: int | None = None) -> DataFrame:
    """One scan for ``C`` = running sum of ``flag`` and ``G`` = running max of ``value - C``.

    Both are inclusive; ``G`` ignores rows whose ``value`` is null.  Within a
    partition ``value - C`` equals ``value - c_local - offset``, so each
    partition reports its flag total and its largest ``value - c_local``; the
    offsets of both follow from those summary rows (one per partition).
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ranged = _ranged(df, order, partitions)
    local_w = (Window.partitionBy(_PART).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_lc", F.sum(F.coalesce(F.col(flag), F.lit(0))).over(local_w)) \
        .withColumn("_lgap", F.col(value) - F.col("_lc")) \
        .withColumn("_lg", F.max("_lgap").over(local_w))
    summary = local.groupBy(_PART).agg(F.sum(F.coalesce(F.col(flag), F.lit(0))).alias("_t"),
                                       F.max("_lgap").alias("_m"))
    before_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    with_count = summary.withColumn("_off_c", F.coalesce(F.sum("_t").over(before_w), F.lit(0)))
    offsets = with_count.withColumn("_v", F.col("_m") - F.col("_off_c")) \
        .withColumn("_off_g", F.max("_v").over(before_w)).select(_PART, "_off_c", "_off_g")
    out = local.join(F.broadcast(offsets), _PART, "inner")
    return out.select(*df.columns,
                      (F.col("_off_c") + F.col("_lc")).alias(count_out),
                      F.greatest(F.col("_off_g"), F.col("_lg") - F.col("_off_c")).alias(gap_out))
