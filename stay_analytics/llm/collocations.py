"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph.

Texts are split into pieces at punctuation.  An edge of the graph is a run of three words; it
leads from the node of its first two to the node of its last two and weighs as much as it
occurs.  Only edges are counted in the texts.  Each word position starts one edge,
cut short at the end of a piece, so a shorter phrase occurs as often as the edges that begin
with it weigh together: the flow out of its node plus the pieces that end there.

Edges that follow each other without any other way in or out are one path.  Its phrase is a
fixed expression: wherever a part of it occurs, all of it does.

A phrase is rated by its frequency against that of its parts, at the weakest cut.  It is left
out if a longer frequent phrase accounts for half of its places or more.

Everything is counted per language, null being ``und``.  Only A-Z are lower-cased.  Null and
empty texts have no phrases; repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.session import checkpoint_root

LONGEST = 3  # words of an edge
MIN_COUNT = 10
TOP = 2000
COVERED_PERCENT = 50  # share of a phrase's places within one longer phrase
SCALE = 1_000_000
SAMPLE = 0.01  # share of the documents that shows which nodes are busy
_SALTS = 64
_EDGES_IN_MEMORY = 700_000
_PIECES = re.compile(rb"[.,;:!?\x0A-\x0D]")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges with their counts so far, whenever many different ones have come together."""
    found: dict[str, Counter] = defaultdict(Counter)

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, edges in found.items():
            first, second, third = zip(*edges, strict=True)
            nodes = [a if b is None else a + b" " + b for a, b in zip(first, second, strict=True)]
            # Neighbours that begin alike take less room on their way.
            yield pa.record_batch([
                pa.repeat(lang, len(nodes)), pa.array(nodes, pa.binary()).cast(pa.string()),
                pa.array(third, pa.binary()).cast(pa.string()), pa.array(edges.values(), pa.int64())],
                ["lang", "node", "next", "n"]).sort_by("node")
        found.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                              strict=True):
            edges = found[lang]
            for piece in _PIECES.split(text.lower()):  # bytes: only A-Z have a lower case
                if words := piece.split():
                    edges.update(zip(words, [*words[1:], None], [*words[2:], None, None]))
            if not edges:
                del found[lang]
            elif len(edges) > _EDGES_IN_MEMORY:
                yield from counts()
    yield from counts()


def edges(docs: DataFrame) -> DataFrame:
    """(lang, node, next, n): two words and the one after them, counted in parts.

    At the end of a piece ``next`` is null, and the last word is a node by itself.
    """
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _counted, "lang string, node string, next string, n long")


def busy_nodes(docs: DataFrame) -> list[str]:
    """Nodes with a thousandth of all edges or more, as far as a sample of the texts tells.

    They are only spread over more tasks, so the counts don't depend on the sample.
    """
    nodes = edges(docs.sample(SAMPLE, seed=1)).groupBy("node").agg(F.sum("n").alias("n")).checkpoint()
    least = (nodes.agg(F.sum("n")).first()[0] or 0) / 1000
    return [r["node"] for r in nodes.where((F.col("n") >= least) & F.contains("node", F.lit(" ")))
            .select("node").collect()]


def phrase_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all phrases up to three words found ``MIN_COUNT`` times or more.

    Single words are all there, however rare.  Edges move once, to the task of their node, where
    both are counted; only sums for words and frequent phrases move again.
    """
    spread = F.concat("node", F.lit(" "), F.coalesce("next", F.lit("")))
    placed = edges(docs).withColumn("node", F.when(F.col("node").isin(busy_nodes(docs)), spread)
                                    .otherwise(F.col("node")))
    # One text instead of two takes a good deal less room on its way.  No word holds a tab.
    edge = placed.select("lang", F.concat("node", F.lit("\t"), F.coalesce("next", F.lit(""))).alias("edge"), "n")
    start, end = F.substring_index("edge", "\t", 1), F.substring_index("edge", "\t", -1)
    counted = edge.repartition("lang", start).select(
        "lang", start.alias("node"), F.nullif(end, F.lit("")).alias("next"), "n").groupBy(
        "lang", "node", "next").agg(F.sum("n").alias("n"))
    frequent = F.when(F.col("next").isNotNull() & (F.col("n") >= MIN_COUNT), F.array(F.lit(None), "next"))
    flows = counted.select("lang", "node", F.explode(F.coalesce(frequent, F.array(F.lit(None)))).alias(
        "next"), "n").groupBy("lang", "node", "next").agg(F.sum("n").alias("n"))

    node, word = F.substring_index("node", " ", 2), F.substring_index("node", " ", 1)
    # The edges of a busy node are in many tasks, and none of them knows the whole flow.
    kept = (F.col("n") >= MIN_COUNT) | (F.col("node") != node)
    phrases = (F.when(F.col("next").isNotNull(), F.array(F.concat_ws(" ", node, "next")))
               .when(kept & (node != word), F.array(word, node)).otherwise(F.array(word)))
    return flows.select("lang", F.explode(phrases).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).where((F.col("n") >= MIN_COUNT) | (n_words() == 1))


def n_words(phrase: str = "phrase") -> Column:
    spaces = F.char_length(phrase) - F.char_length(F.replace(F.col(phrase), F.lit(" "), F.lit("")))
    return spaces + 1


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def rated(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two words or more, at their weakest cut."""
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), _part(words, 1, k).alias("left"),
        _part(words, k + 1, F.size(words) - k).alias("right")))
    cut = frequent.where(n_words() > 1).select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cut = cut.join(parts, ["lang", side])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cut = cut.withColumns({"above": exact["a"] * exact["a"] * F.lit(SCALE).cast("decimal(7,0)"),
                           "below": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    return cut.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def uncovered(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly stand within one longer phrase."""
    words = F.split("phrase", " ")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: _part(words, i, size))))
    longer = phrases.where(n_words() > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))).drop("longer")


def fixed_expressions(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, expression): the path of each frequent edge that has neighbours on it."""
    checkpoint_root(frequent.sparkSession)
    words = F.split("phrase", " ")
    edge = frequent.where(n_words() == LONGEST).select(
        "lang", "phrase", "n", _part(words, 1, LONGEST - 1).alias("start"),
        _part(words, 2, LONGEST - 1).alias("end"))
    # A node that passes all it holds from one edge on to one other joins the two.
    through = frequent.select("lang", F.col("phrase").alias("node"), "n")
    before = edge.select("lang", F.col("end").alias("node"), "n", F.col("phrase").alias("before"))
    after = edge.select("lang", F.col("start").alias("node"), "n", "phrase")
    joined = through.join(before, ["lang", "node", "n"]).join(after, ["lang", "node", "n"])
    # Each edge looks ever further back: in every round twice as far as in the one before.
    seen = joined.select("lang", "phrase", F.col("before").alias("first"), F.lit(1).alias("steps")).checkpoint()
    total = None
    while total != (now := seen.agg(F.sum("steps")).first()[0]):
        total = now
        back = seen.select("lang", F.col("phrase").alias("first"), F.col("first").alias("further"),
                           F.col("steps").alias("more"))
        seen = seen.join(back, ["lang", "first"], "left").select(
            "lang", "phrase", F.coalesce("further", "first").alias("first"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
    path = F.transform(F.sort_array(F.collect_list(F.struct("steps", "phrase"))), lambda e: e["phrase"])
    added = F.transform("path", lambda e: F.substring_index(e, " ", -1))
    paths = seen.groupBy("lang", "first").agg(path.alias("path")).select(
        "lang", F.concat(F.array("first"), "path").alias("path"),
        F.concat_ws(" ", "first", added).alias("expression"))
    return paths.select("lang", F.explode("path").alias("phrase"), "expression")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language with ``rank``, counts, score and fixed expression."""
    checkpoint_root(docs.sparkSession)
    counted = phrase_counts(docs).checkpoint()
    frequent = counted.where(F.col("n") >= MIN_COUNT)
    phrases = uncovered(rated(frequent).checkpoint())
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A first selection in parts leaves few rows for the ranking of a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))).orderBy(*best)
    phrases = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    phrases = phrases.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    words = counted.where(n_words() == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    return (phrases.join(broadcast_if_small(words), "lang")
            .join(fixed_expressions(frequent), ["lang", "phrase"], "left")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score",
                    F.coalesce("expression", "phrase").alias("expression")))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_documents(spark, data_dir))
