"""Join helpers with explicit, checked size bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows of ``bound_by`` (default
    ``df`` itself), so it is cheap on a large table.  Pass as ``bound_by`` a
    plain projection whose row count bounds ``df``'s (the table a ``distinct``
    or filter is taken from): a limit over a scan stops early, while a limit
    over an aggregate has to finish the aggregate first.  Beyond the bound the
    side is returned unchanged and the optimizer plans a shuffled join
    (sort-merge, with adaptive skew splitting).
    """
    probe = df if bound_by is None else bound_by
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
