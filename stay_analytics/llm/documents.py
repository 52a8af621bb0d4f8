"""Reading the text tables, and a key for their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def computed_here(value: Column) -> Column:
    """``value``, kept where it stands.

    Spark copies a deterministic column into filters that it moves below the projection.
    For a column made of nested array functions, the copy would compute whole arrays anew
    for each of their elements.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def text_hash(text: str = "text") -> Column:
    """Together with ``doc_id`` this names a row; rows that repeat both are one document."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
