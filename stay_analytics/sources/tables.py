"""Typed reads of stored tables.

A stored table is read with exactly its declared columns, in declared order
and with declared types.  The file's own footer schema is checked first, so a
file that lacks a declared column or stores one under an incompatible type is
rejected before any row is read, instead of silently yielding nulls.
Extra columns in the file are ignored and never read, because only the
declared columns reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.schema import TABLES, TableSpec


class SchemaMismatchError(ValueError):
    """A stored file does not carry a table's declared columns and types."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` is exactly representable as ``declared``."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return False
    if isinstance(stored, (T.CharType, T.VarcharType)) and isinstance(declared, T.StringType):
        return True
    return False


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns of ``spec``, or raise."""
    by_name = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    columns = []
    for name, declared in spec.columns:
        field = by_name.get(name.lower())
        if field is None:
            problems.append(f"missing column {name}")
            continue
        if not _fits(field.dataType, declared):
            problems.append(
                f"column {name} is {field.dataType.simpleString()}, "
                f"declared {declared.simpleString()}")
            continue
        col = F.col(f"`{field.name}`")
        if field.dataType != declared:
            col = col.cast(declared)
        columns.append(col.alias(name))
    if problems:
        raise SchemaMismatchError(f"table {spec.name}: " + "; ".join(problems))
    return df.select(*columns)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Where a stream finds the files of a stored table, be it one file or a folder of them.

    A stream takes a plain path for a folder; a pattern, here of one name, may match either.
    """
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def typed_table_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` as table ``table`` with its declared columns and types."""
    return conform(spark.read.parquet(path), TABLES[table])


def load_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Typed scans of several tables stored as ``<data_dir>/<name>.parquet``."""
    return {name: typed_table_scan(spark, table_path(data_dir, name), name) for name in names}


# The charges table read with its declared columns, as a DuckDB statement.
TYPED_TRANSAKSI_SCAN_SQL = "SELECT id, reservation_id, facility_id, room_price FROM transaksi"
