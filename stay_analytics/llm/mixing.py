"""Mixing sources to target weights by weighted fair queueing.

Sources share a budget of words by weight.  A source never gets more than its texts give when
each is used ``repeats`` times; what is left over is shared again by weight.

Within a source the documents stand in a shuffled order.  The source sends its words at a
constant rate, its target per unit of time, and starts anew when it is through.  Each copy of
a document is due when half of it is sent, so that rounding to whole documents favours no
source.  Ordered by due time, the copies of all sources form the mix, which ends where the
budget is used up.  Its parts have the same proportions as the whole.

A null text has no words, and documents without a source are a source of their own, the last
one.  Documents without words take nothing from the budget.  Rows that repeat both ``doc_id``
and text are used equally often.  The order depends on ids and texts only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.operators.ordered_scan import running_aggregates
from stay_analytics.session import checkpoint_root

SHARE = 1.5  # words in the mix, as a multiple of all words
REPEATS = 2
WEIGHTS = [3, 1, 2]  # of the sources in order, repeating
SOURCE = ["no_source", "source_name"]  # orders null last


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, source, number of words and place in the shuffled order of each document."""
    return docs.select(
        "doc_id", F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_name"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long").alias("size"),
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("shuffled"))


def source_targets(sized: DataFrame, weights: list[int], share: float, repeats: int) -> DataFrame:
    """Per source its words, those of the sources before it, and its target."""
    sources = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    ranked = running_aggregates(sources.withColumn("one", F.lit(1)), SOURCE,
                                sums={"rank": "one", "upto": "source_size"})
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    most = repeats * F.col("source_size")
    ranked = ranked.select(*SOURCE, "source_size", (F.col("upto") - F.col("source_size")).alias("before"),
                           weight.alias("weight"), most.alias("most")).checkpoint()
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # Words per unit of weight.  It rises as long as further sources turn out to be full.
    level, full = 0.0, F.col("most") <= 0
    while True:
        left = ranked.agg(F.sum(F.when(full, F.col("most"))).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        raised = (budget - (left["full"] or 0)) / left["weight"] if left["weight"] else level
        if raised <= level:
            break
        level, full = raised, F.col("most") <= raised * F.col("weight")
    target = F.when(full, F.col("most")).otherwise(level * F.col("weight"))
    return ranked.select(*SOURCE, "source_size", "before", target.cast("double").alias("target"))


def mixed_documents(docs: DataFrame, weights: list[int], share: float = SHARE,
                    repeats: int = REPEATS) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``due``.

    ``due`` holds one time for each copy that the mix takes, and none for a document that it
    leaves out.  Exploded and sorted by it, the documents stand in the order of the mix.
    """
    checkpoint_root(docs.sparkSession)
    sized = sized_documents(docs).checkpoint()
    sources = source_targets(sized, weights, share, repeats).checkpoint()
    queued = running_aggregates(sized, [*SOURCE, "shuffled"], sums={"upto": "size"})
    sent = F.col("upto") - F.col("before") - F.col("size") / 2
    due = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.coalesce(
        F.try_divide(k * F.col("source_size") + sent, "target"), F.lit(0.0)))
    queued = queued.join(broadcast_if_small(sources), SOURCE).withColumn("due", due).checkpoint()

    copies = queued.select("size", "shuffled", F.explode("due").alias("time"))
    budget = int(share * (sized.agg(F.sum("size")).first()[0] or 0))
    last = running_aggregates(copies, ["time", "shuffled"], sums={"words": "size"}).where(
        F.col("words") <= budget).agg(F.max(F.struct("time", "shuffled")).alias("at")).first()["at"]
    time, shuffled = last or (-1.0, 0)
    taken = F.filter("due", lambda t: (t < time) | ((t == time) & (F.col("shuffled") <= shuffled)))
    source = F.when(~F.col("no_source"), F.col("source_name"))
    return queued.select("doc_id", source.alias("source"), "size", "source_size", "target",
                         taken.alias("due"))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes."""
    mix = mixed_documents(read_documents(spark, data_dir), WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.size("due")).alias("taken"))
