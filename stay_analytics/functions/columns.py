"""Column expressions shared by the reports and jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types of money measures.  Stored amounts are DECIMAL(8,2); sums are
# widened before aggregation so that they stay exact at any table size.
CHARGE_SUM_TYPE = "decimal(30,2)"
REVENUE_SUM_TYPE = "decimal(38,2)"
STAY_PRICE_TYPE = "decimal(10,2)"
CHARGE_LINE_TYPE = "decimal(14,2)"

# Largest magnitude a DECIMAL(10,2) stay price can hold; larger prices are clamped.
STAY_PRICE_LIMIT = "99999999.99"

# Collation under which guest names compare: case, accents and trailing spaces ignored.
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"

# Availability texts of the two availability-check variants, spaces as stored.
AVAILABLE_TEXT = " is available ."
NOT_AVAILABLE_TEXT = " is not available. "
AVAILABLE_RANGE_TEXT = " is available for the specified date range."
NOT_AVAILABLE_RANGE_TEXT = " is not available for the specified date range."
ROOM_FLAG_AVAILABLE = "Available"
ROOM_FLAG_TAKEN = "Not Available"


def nights(start: Column | str = "start_date", end: Column | str = "end_date") -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(_c(end), _c(start))


def charge_sum(amount: Column | str) -> Column:
    """Exact sum of stored amounts, typed DECIMAL(30,2); null when all are null."""
    return F.sum(_c(amount).cast("decimal(20,2)"))


def revenue_sum(amount: Column | str, stay_nights: Column | str) -> Column:
    """Exact sum of amount times nights, typed DECIMAL(38,2)."""
    return F.sum((_c(amount) * _c(stay_nights)).cast("decimal(28,2)"))


def stay_price(daily_price: Column | str, stay_nights: Column | str) -> Column:
    """List price of a stay: daily price times (nights + 1), clamped to DECIMAL(10,2)."""
    raw = _c(daily_price).cast("decimal(20,2)") * (_c(stay_nights).cast("bigint") + F.lit(1))
    limit = F.lit(STAY_PRICE_LIMIT).cast("decimal(20,2)")
    # least/greatest skip nulls, so a null price must be kept null explicitly.
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, -limit), limit)).cast(STAY_PRICE_TYPE)


def strict_date(text: Column | str) -> Column:
    """Parse text that is exactly ``YYYY-MM-DD`` naming a real calendar date, else null."""
    t = _c(text)
    shape = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(shape, F.try_to_date(t, "yyyy-MM-dd"))


def name_group_key(name: Column | str) -> Column:
    """Guest name under the comparison used by name-based reports."""
    return F.collate(_c(name), NAME_COLLATION)


def room_type_key(room_type: Column | str) -> Column:
    """Room type trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(_c(room_type)))


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """Inclusive date-range overlap; a shared check-in/checkout day counts."""
    return (a_start <= b_end) & (a_end >= b_start)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
