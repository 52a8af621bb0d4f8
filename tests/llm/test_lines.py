from __future__ import annotations

from pyspark.sql import functions as F

from stay_analytics.llm import lines

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def _left(spark, texts):
    out = lines.without_repeated_lines(documents(spark, texts)).collect()
    assert len(out) == len(texts)
    return [r.text for r in sorted(out, key=lambda r: r.doc_id)]


def test_repeated_blocks_stay_only_where_first(spark):
    block = "\n".join(f"shared line {i}" for i in range(12))
    texts = [f"own {i} a\nown {i} b\n{block}\nend {i} a\nend {i} b" for i in range(30)]
    texts += ["single line"] * 5 + [None, ""]
    own = [f"own {i} a\nown {i} b\nend {i} a\nend {i} b" for i in range(1, 30)]
    assert _left(spark, texts) == [texts[0], *own, *texts[30:]]


def test_short_blocks_go_as_a_whole(spark):
    texts, expected = [], []
    for size in (2, 3, 4):
        for k in range(20):
            block = "\n".join(f"block {size} {k} line {i}" for i in range(size))
            texts += [f"a {size} {k}\n{block}\nb {size} {k}", f"c {size} {k}\n{block}", block]
            expected += [texts[-3], f"c {size} {k}", ""]
    assert _left(spark, texts) == expected


def test_blank_and_single_lines(spark):
    texts = ["title\n\nfirst", "title\n\nsecond", "x\n\ntitle\n\nfirst\n\ny",
             "la\nla\nla", "do\ndo\ndo\ndo", "z\n\n\n\nz"]
    assert _left(spark, texts) == [*texts[:2], "x\n\n\ny", "la\nla\nla", "do\ndo", texts[5]]


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("chunks", F.lit("own")).withColumn("repeats", F.lit(1))
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert out.count() == len(ODD_TEXTS) + 3
    assert lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
