"""Session settings and the shared work area.

Jobs never pick a machine-local folder for intermediate or output tables.
They work under the folder the cluster names in ``spark.checkpoint.dir`` and
cut long lineages with reliable checkpoints there, so that a lost executor
only costs a recomputation from durable data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and a UTC session clock so
# dates and timestamps mean the same on every executor.
#
# Shuffles start with many partitions, which adaptive execution merges up to the advisory
# size.  It never splits an even one, so with few of them a task's memory grows with the input.
#
# Broadcasting is decided from measured sizes only.  The static planner's
# threshold works from file-size estimates, which understate the in-memory
# size of compressed Parquet, so it is switched off; adaptive execution turns
# a shuffled join into a broadcast join only after the small side's shuffle
# output has been measured below its threshold.  Explicit broadcasts go
# through ``operators.joins.broadcast_if_small``, which counts rows first.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4MB",
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a cluster job must not invent a local
    folder on its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/stay_analytics/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
