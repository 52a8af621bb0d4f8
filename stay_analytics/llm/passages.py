"""Removal of passages that stand in more than one place of the corpus.

Seen as a tree, the suffixes of all texts that begin with the same words share a path, and
a node 35 words deep with two suffixes below it is a repeated passage.  The tree is grown
by prefix length and only where it can get that deep:

1. Every window of 35 words is filed under the run of eight of its words with the smallest
   hash.  Equal windows choose equal runs, so a run that stands in one place only ends its
   branch (``anchors``).
2. The windows left are grouped by all their words.  A group of two or more is a deep node,
   and each word it covers is removed (``windows``).

Groups are counted, never gathered, so a passage found in a third of all texts costs no
task more than another.  Copies of a text enter the tree once with their number.  Words
are compared by 128 bits of hashes.  A null text has no words; repeated rows are copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.llm.near_duplicates import text_id
from stay_analytics.llm.words import gram_hashes, hashed_words, mixed, whole_grams

WINDOW = 35
PREFIX = 8
SPAN = WINDOW - PREFIX + 1  # runs of PREFIX words in a window


def _slide(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every SPAN neighbours."""
    width = 1
    while 2 * width <= SPAN:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[:len(x) - (SPAN - width)], x[SPAN - width:])


def _lowest_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one text: hashes of its runs, and the smallest one in each window."""
    runs = gram_hashes(hashes, PREFIX)
    return runs, _slide(runs, np.minimum)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in hashed_words(batch["text"]):
            found, owner = [], []
            for i in np.flatnonzero(np.diff(block.rows) >= WINDOW).tolist():
                runs, lowest = _lowest_runs(block.hashes[block.rows[i]:block.rows[i + 1]])
                # A run is chosen if some window around it has no smaller one.
                edge = np.zeros(SPAN - 1, np.uint64)
                chosen = runs[_slide(np.concatenate([edge, lowest, edge]), np.maximum) == runs]
                found.append(chosen)
                owner.append(np.full(len(chosen), block.first + i))
            if found:
                yield pa.record_batch([batch["text_id"].take(pa.array(np.concatenate(owner))),
                                       pa.array(np.concatenate(found).view(np.int64))],
                                      ["text_id", "run"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["text_id", "copies", "start", "high", "low"]
    for batch in batches:
        runs_of = batch["runs"]
        for block in hashed_words(batch["text"]):
            high = gram_hashes(block.hashes, WINDOW)
            low = gram_hashes(mixed(block.hashes + np.uint64(1)), WINDOW)
            for i in np.flatnonzero(np.diff(block.rows) >= WINDOW).tolist():
                first, row = block.rows[i], block.first + i
                _, lowest = _lowest_runs(block.hashes[first:block.rows[i + 1]])
                repeated = runs_of[row].values.to_numpy().view(np.uint64)
                start = np.flatnonzero(np.isin(lowest, repeated))
                same = pa.array(np.full(len(start), row))
                yield pa.record_batch([
                    batch["text_id"].take(same), batch["copies"].take(same),
                    pa.array(start.astype(np.int32)), pa.array(high[first + start].view(np.int64)),
                    pa.array(low[first + start].view(np.int64))], names)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, digests = [], [], []
        for text, copied, starts in zip(batch["text"], batch["copied"], batch["starts"], strict=True):
            words = text.as_py().encode().split()  # bytes split at ASCII white space only
            total = len(words)
            if copied.as_py() and total >= WINDOW:
                words = []
            elif starts.is_valid:
                change = np.zeros(total + 1, np.int64)
                begin = starts.values.to_numpy()
                np.add.at(change, begin, 1)
                np.add.at(change, begin + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            counts.append(total)
            removed.append(total - len(words))
            digests.append(b" ".join(words))
        yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()),
                               pa.array(removed, pa.int64()), pa.array(digests, pa.large_binary())
                               .cast(pa.binary()).cast(pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by spaces."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_id().alias("text_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    copies = texts.groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")).where("copies > 1")
    anchors = texts.select("text_id", "text").mapInArrow(_anchors, "text_id binary, run long")
    repeated = anchors.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    branches = anchors.join(repeated, "run").groupBy("text_id").agg(F.collect_set("run").alias("runs"))
    branches = branches.join(copies, "text_id", "left")
    windows = (texts.join(branches, "text_id")
               .where(F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id")))
               .select("text_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "runs")
               .mapInArrow(_windows, "text_id binary, copies long, start int, high long, low long"))
    deep = windows.groupBy("high", "low").agg(F.sum("copies").alias("n")).where("n > 1")
    starts = (windows.where("copies = 1").join(deep.select("high", "low"), ["high", "low"])
              .groupBy("text_id").agg(F.collect_list("start").alias("starts")))
    marked = starts.select("text_id", F.lit(False).alias("copied"), "starts").union(
        copies.select("text_id", F.lit(True), F.lit(None).cast("array<int>")))
    return texts.join(marked, "text_id", "left").select("doc_id", "text", "copied", "starts").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document and a digest of the rest."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
