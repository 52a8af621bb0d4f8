"""Removal of repeated blocks of lines.

A block is two or more lines with text in a row.  Each line and the next one with text make
a pair, with any blank lines between them.  A pair that occurs more than once in the corpus
stays where it occurs first, by ``doc_id`` and place, and its lines are removed elsewhere.
As every line starts a pair, a repeated block goes as a whole wherever it starts, and the
first place of every line is kept.  A line repeated on its own stays, as do blank lines
around a block.

Pairs are compared by SHA-256, so texts move only once, to the places found in them.  A null
text has no lines and stays null.  Rows that repeat both id and text are one document and
keep or lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import computed_here, read_documents, text_hash
from stay_analytics.session import checkpoint_root

KEY = ["_id", "_hash"]


def _key() -> list[Column]:
    return [F.coalesce(F.col("doc_id"), F.lit(-1)).alias("_id"), text_hash().alias("_hash")]


def line_pairs(docs: DataFrame) -> DataFrame:
    """(pair, at): the digest of each pair of lines, and its document, first and last line."""
    rows = docs.select(*_key(), F.split("text", "\n").alias("lines"))
    rows = rows.withColumn("filled", F.filter(F.transform("lines", lambda x, i: F.when(
        x.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull()))

    def pair(first: Column, last: Column) -> Column:
        both = F.array_join(F.slice("lines", first + 1, last - first + 1), "\n")
        return F.when(last.isNotNull(), F.struct(
            first.alias("first"), last.alias("last"), F.unhex(F.sha2(both, 256)).alias("pair")))

    # The last line has no next one and gives a null.  explode_outer adds no filter on the
    # array; pushed down, that filter would build the digests a second time.
    pairs = F.zip_with("filled", F.slice("filled", 2, F.greatest(F.size("filled"), F.lit(1))), pair)
    return (rows.select(*KEY, F.explode_outer(pairs).alias("x")).where("x IS NOT NULL")
            .select("x.pair", F.struct(*KEY, "x.first", "x.last").alias("at")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(_id, _hash, repeats): the lines of each document that are part of an earlier block."""
    checkpoint_root(docs.sparkSession)
    places = line_pairs(docs).checkpoint()
    groups = places.groupBy("pair").agg(F.min("at").alias("kept"), F.count("*").alias("n"))
    # One line three times in a row is two equal pairs, but no block that is repeated.
    apart = "at._id <> kept._id OR at._hash <> kept._hash OR at.first > kept.last"
    later = places.join(groups.where("n > 1").select("pair", "kept"), "pair").where(
        f"at <> kept AND ({apart})")
    return later.groupBy(*[F.col(f"at.{k}").alias(k) for k in KEY]).agg(F.flatten(F.collect_set(
        F.sequence("at.first", "at.last"))).alias("repeats"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated blocks taken out of ``text``."""
    joined = docs.select(F.struct("*").alias("_document"), *_key()).join(
        repeated_lines(docs), KEY, "left")
    whole = F.col("_document")["text"]
    cut = joined.withColumn("_lines", F.when(F.col("repeats").isNotNull(), F.split(whole, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "repeats")
    text = F.when(F.col("repeats").isNull(), whole).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    return cut.withColumn("_text", computed_here(text)).select(*[
        F.col("_text").alias(c) if c == "text" else F.col("_document")[c].alias(c)
        for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated blocks, and the number of lines it lost."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", F.size(
        F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", F.when(F.col("text").isNull(), 0).otherwise(
            F.greatest(F.col("n_lines") - left, F.lit(0))).alias("n_removed"), "text")
