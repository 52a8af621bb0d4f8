from __future__ import annotations

from pyspark.sql import functions as F

from stay_analytics.session import apply_runtime_settings


def test_large_shuffles_are_split_whatever_the_default_number_of_partitions(spark):
    apply_runtime_settings(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rows = spark.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x"))
        assert rows.repartition("x").rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
