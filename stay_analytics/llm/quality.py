"""Quality rules for documents, made stricter for hosts whose documents often fail.

Each document is measured on its own (``measure``).  Two hard rules reject it
outright.  Softer rules, about symbols and repeated lines, are too weak to judge
one document, so they are first counted per host: the host's failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to them
(``host_verdicts``), which keeps a host with three documents from being judged by
one of them.  In a host whose shrunk rate is too high, a soft failure rejects the
document as well.  A document that passes every rule is kept whatever its host.

A null or empty text has no words and is rejected.  Documents without a host form
one host.  Repeated rows are judged alike and all returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Soft rules: symbols per 100 words, and repeated lines per 100 lines.
MAX_SYMBOL_PERCENT = 30
MAX_REPEATED_LINES_PERCENT = 30
# A host whose shrunk failure rate exceeds this has its soft failures rejected.
MAX_HOST_FAILURE_RATE = 0.1

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "soft_failed"]


def _windows(words: Column) -> Column:
    """Hash of every run of five words, in order."""
    one = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)])
    return F.when(F.size(words) >= WINDOW,
                  F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), one))


def _covered(places: Column) -> Column:
    """Words covered by windows that start at the ascending ``places``."""
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    step = lambda a, p: F.struct(
        p.alias("last"), (a["total"] + F.least(F.lit(WINDOW), p - a["last"])).alias("total"))
    return F.aggregate(places, start, step, lambda a: a["total"])


def measure(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` and the ``MEASURES`` of each document."""
    carried = [F.col(c) for c in carry or []]
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = lambda *names: [F.col("_carried"), *names]
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(
        F.struct(*carried, F.lit(0).alias("_")).alias("_carried"),
        F.array_remove(F.split(whole, SPACE), "").alias("words"),
        lines.alias("lines"),
        (F.octet_length(whole) - F.octet_length(F.regexp_replace(whole, "[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"))
    step = step.select(*kept(
        F.size("words").cast("long").alias("n_words"), "n_symbols",
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.char_length(w))
        .alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows")))
    # Only texts that hold some window twice need their windows in sorted order.
    ranked = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    step = step.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked)
                       .alias("ranked"))
    near = lambda x, j: ((x["w"] == F.get("ranked", j - 1)["w"])
                         | (x["w"] == F.get("ranked", j + 1)["w"]))
    places = F.sort_array(F.transform(F.filter("ranked", near), lambda x: x["i"]))
    repeated = F.coalesce(_covered(places), F.lit(0)).cast("long")
    step = step.select("*", repeated.alias("n_repeat_words"))
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    soft = (base | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("n_lines")))
    return (step.select("*", base.alias("base_failed"), soft.alias("soft_failed"))
            .select(*[F.col("_carried")[c].alias(c) for c in carry or []], *MEASURES))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """(host, failure_rate, strict) for each host, rates shrunk by a prior fitted to all hosts.

    The counts per host are saved, as both the prior and the verdicts read them.
    """
    hosts = measured.groupBy(host).agg(F.count("*").alias("n"),
                                       F.sum(F.col("soft_failed").cast("long")).alias("failed")).checkpoint()
    rate = F.col("failed") / F.col("n")
    seen = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"),
                     F.sum("failed").alias("failed"),
                     F.sum(F.col("n") * rate * rate).alias("squares")).first()
    n = seen["n"] or 1
    mean = (seen["failed"] or 0) / n
    # Spread between hosts beyond what chance gives documents of equal hosts.
    chance = mean * (1 - mean) * seen["hosts"] / n
    between = max((seen["squares"] or 0) / n - mean * mean - chance, 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select(host, shrunk.alias("failure_rate"),
                        (shrunk > MAX_HOST_FAILURE_RATE).alias("strict"))


def _joined(measured: DataFrame, hosts: DataFrame, host: str) -> DataFrame:
    hosts = hosts.select(F.col(host).alias("_host"), "strict")
    # One condition over both sides: a filter on it stays above the join.  Pushed below the
    # projections, it would compute the word arrays anew for every window.
    rejected = F.when(F.coalesce("strict", F.lit(False)), F.col("soft_failed")).otherwise(
        F.col("base_failed"))
    return (measured.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~rejected))


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document: one scan, then a join of narrow rows."""
    checkpoint_root(spark)
    measured = measure(docs, carry=["doc_id", "source"]).checkpoint()
    return _joined(measured, host_verdicts(measured, "source"), "source").drop("_host", "strict")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    The texts are measured twice, once for the hosts and once to decide, because
    saving them in between would cost more than measuring.
    """
    checkpoint_root(spark)
    whole = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"),
                        F.col("source").alias("host"))
    hosts = host_verdicts(measure(whole, carry=["host"]), "host")
    return (_joined(measure(whole, carry=["document", "host"]), hosts, "host")
            .where("kept").select("document.*"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base verdict and final verdict of every document."""
    judged = judge(spark, read_documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")
