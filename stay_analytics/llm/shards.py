"""Shards of nearly equal bytes that keep documents of similar metadata together.

A k-d tree over the documents' metadata: a node is cut at the weighted median of the
dimension along which its documents differ most, until there is one leaf per shard.
The medians of all nodes of a level are found together, by histograms that narrow a
cut down digit by digit, so only sums per node leave the tasks and no document does.  Documents with equal metadata are told apart by a hash; that lets a
cut pass through a group of them, however large.

A null text has no bytes.  Null metadata counts as a value of its own.  Every row gets a
place, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.session import checkpoint_root

SHARDS = 24
FIXED_BYTES = 8  # stored with each document besides its text
# A position along a dimension has 16 bits for the value and 20 for the tie-breaking hash,
# and is found 18 bits at a time.
VALUE_BITS, TIE_BITS, DIGIT_BITS = 16, 20, 18
SLOT_GROUP = 20_000  # documents numbered together in one task


def _by_node(values: dict[int, object], node: Column) -> Column:
    """The value of each row's node; there are at most as many nodes as shards."""
    out = F.lit(None)
    for key, value in values.items():
        out = F.when(node == key, F.lit(value)).otherwise(out)
    return out


def _cuts(points: DataFrame, lower: dict[int, float]) -> dict[int, int]:
    """Per node, the largest ``position`` on the side of its cut that gets the ``lower`` bytes."""
    prefix, below = dict.fromkeys(lower, 0), dict.fromkeys(lower, 0)
    for shift in range(VALUE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        node = F.col("node")
        inside = points.where(F.shiftright("position", shift + DIGIT_BITS) == _by_node(prefix, node))
        bins = inside.groupBy("node", F.shiftright("position", shift).alias("bin")).agg(
            F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        wanted = _by_node({k: float(lower[k] - below[k]) for k in lower}, node)
        # The bin whose sum comes to the wanted bytes, or the last one.
        first = bins.withColumn("upto", upto).groupBy("node").agg(
            F.coalesce(F.min(F.when(F.col("upto") >= wanted, F.struct("bin", "upto", "bytes"))),
                       F.max(F.struct("bin", "upto", "bytes"))).alias("at"))
        for r in first.collect():
            prefix[r["node"]] = r["at"]["bin"]
            below[r["node"]] += r["at"]["upto"] - r["at"]["bytes"]
    return prefix


def kd_shards(points: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard``.  ``dimensions`` are numbers from 0 to 1, ``size`` is the weight, ``tie`` a hash.

    ``points`` is saved once per level, so pass narrow rows without texts.
    """
    points = points.withColumn("node", F.lit(0))
    leaves = {0: shards}  # first shard of each node, and how many it will hold
    while max(leaves.values()) > 1:
        open_nodes = {k: n for k, n in leaves.items() if n > 1}
        spread = points.where(F.col("node").isin(*open_nodes)).groupBy("node").agg(
            F.sum("size").alias("bytes"),
            *[F.coalesce(F.stddev_pop(d), F.lit(0.0)).alias(d) for d in dimensions]).collect()
        widest = {r["node"]: max(dimensions, key=lambda d, r=r: r[d]) for r in spread}
        value = F.lit(0.0)
        for d in dimensions:
            value = F.when(F.col("node").isin(*[k for k, w in widest.items() if w == d] or [-1]),
                           F.col(d)).otherwise(value)
        scaled = F.least(F.floor(value * (1 << VALUE_BITS)), F.lit((1 << VALUE_BITS) - 1))
        position = F.shiftleft(scaled, TIE_BITS) + F.pmod("tie", F.lit(1 << TIE_BITS))
        # Saved for each level: filters on lazily nested conditions would repeat them all.
        placed = points.withColumn("position", position).checkpoint()
        cuts = _cuts(placed.where(F.col("node").isin(*open_nodes)),
                     {r["node"]: r["bytes"] * (open_nodes[r["node"]] // 2) / open_nodes[r["node"]]
                      for r in spread})
        upper = F.coalesce(F.col("position") > _by_node(cuts, F.col("node")), F.lit(False))
        half = _by_node({k: n // 2 for k, n in open_nodes.items()}, F.col("node"))
        points = placed.withColumn("node", F.when(upper, F.col("node") + half)
                                   .otherwise(F.col("node"))).drop("position")
        leaves = {k: n for k, n in leaves.items() if n == 1} | {
            k + shift: part for k, n in open_nodes.items()
            for shift, part in ((0, n // 2), (n // 2, n - n // 2))}
    return points.withColumnRenamed("node", "shard")


def with_slots(placed: DataFrame, rows: int) -> DataFrame:
    """Number the rows of each ``shard`` from 0, in groups small enough for one task each."""
    groups = rows // SLOT_GROUP + 1
    placed = placed.withColumn("group", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(groups)))
    counts = placed.groupBy("shard", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("group")
    counts = counts.select("shard", "group", (F.sum("n").over(before) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id", "tie"))
    return (placed.withColumn("within", within).join(counts, ["shard", "group"])
            .withColumn("slot", F.col("before") + F.col("within") - 1)
            .drop("within", "before", "group"))


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + FIXED_BYTES
    share = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 20)) / (1 << 20)
    points = docs.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id", text).alias("tie"), share("lang").alias("lang"),
        share("source").alias("source"), (F.log2(size.cast("double")) / 40).alias("length"))
    points = points.checkpoint()
    return with_slots(kd_shards(points, ["length", "lang", "source"], shards), points.count())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; the shards hold nearly equal bytes."""
    return document_shards(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
