"""Merging date ranges per key into islands, without a per-key window.

Rows are ordered globally by ``(key, start, id)``.  A row opens a new island
when its start lies beyond every earlier end *of the same key* (plus a
tolerance: 0 days for "share a day", 1 day for "touch on adjacent days").
That earlier end is found with a running maximum of the struct ``(key, end)``
over the global order: because rows are sorted by key first, the maximum
struct over earlier rows carries the current key exactly when the key has
earlier rows, and then its end is the largest earlier end of that key.  The
running maximum and the island numbering are distributed ordered scans, so a
key holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.operators.ordered_scan import running_aggregates


def number_islands(df: DataFrame, key: str, start: str, end: str, row_id: str,
                   gap_days: int = 0) -> DataFrame:
    """Add ``island``: a number shared by rows of one island, unique across keys.

    Ranges of one key join an island when ``start <= max(earlier end) + gap_days``.
    Rows must have non-null key, start, end and a unique non-null ``row_id``.
    """
    order = [key, start, row_id]
    with_prev = running_aggregates(
        df.withColumn("_key_end", F.struct(F.col(key).alias("k"), F.col(end).alias("e"))),
        order, maxes={"_prev": "_key_end"}, inclusive=False)
    opens = F.col("_prev").isNull() | (F.col("_prev.k") != F.col(key)) \
        | (F.col(start) > F.date_add(F.col("_prev.e"), gap_days))
    flagged = with_prev.withColumn("_opens", F.when(opens, F.lit(1)).otherwise(F.lit(0)))
    numbered = running_aggregates(flagged, order, sums={"island": "_opens"})
    return numbered.drop("_key_end", "_prev", "_opens")
