from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from stay_analytics.llm import quality

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_measures_match_brute_force(spark):
    rows = quality.judge(spark, documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == measured(ODD_TEXTS[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_soft_failures_count_only_in_failing_hosts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    odd = " ".join(f"word{i}###" for i in range(40))
    texts = [odd if i % 2 else good for i in range(200)] + [good] * 199 + [odd]
    docs = documents(spark, texts).withColumn(
        "source", F.when(F.col("doc_id") < 200, "bad").otherwise("fine"))
    kept = {r.doc_id: r.kept for r in quality.judge(spark, docs).collect()}
    assert all(kept[i] == (i % 2 == 0) for i in range(200))
    assert all(kept[i] for i in range(200, 400))


def test_keep_good_keeps_columns_and_repeated_rows(spark):
    docs = odd_documents(spark).withColumn("kept", F.lit("own")).withColumn("words", F.lit(1))
    out = quality.keep_good(spark, docs)
    assert out.columns == docs.columns
    ids = sorted(r.doc_id for r in out.collect() if r.doc_id is not None)
    assert ids.count(7) == 3 and 0 not in ids
    assert quality.keep_good(spark, spark.createDataFrame([], SCHEMA)).count() == 0
