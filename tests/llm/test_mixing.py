from __future__ import annotations

from collections import Counter

import pytest

from stay_analytics.llm import mixing

from .rows import SCHEMA, documents, odd_documents


def filled(sizes: dict, weights: dict, budget: float, repeats: int) -> dict:
    """Targets by pouring the budget in small steps."""
    level, out = 0.0, dict.fromkeys(sizes, 0.0)
    while sum(out.values()) < budget and any(out[s] < repeats * sizes[s] for s in sizes):
        level += budget / 200_000
        out = {s: min(repeats * sizes[s], level * weights[s]) for s in sizes}
    return out


def test_sources_come_to_their_targets(spark):
    lengths = {"a": 30, "b": 11, "c": 3, "d": 70}
    texts = [f"w{i} " * lengths["abcd"[i % 4]] for i in range(800)]
    docs = documents(spark, texts, list("abcd"))
    mix = mixing.mixed_documents(docs, [3, 1, 2]).collect()
    sizes = {s: 200 * n for s, n in lengths.items()}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3}
    want = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    taken = Counter()
    for r in mix:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]], rel=1e-3)
        assert len(r["due"]) <= 2
        taken[r["source"]] += r["size"] * len(r["due"])
    for source, words in taken.items():
        assert abs(words - want[source]) <= lengths[source]
    assert {r["doc_id"]: r["due"] for r in mix} == {
        r["doc_id"]: r["due"] for r in mixing.mixed_documents(docs.repartition(5), [3, 1, 2]).collect()}


def test_every_part_of_the_mix_has_the_same_proportions(spark):
    docs = documents(spark, [f"w{i} " * 10 for i in range(3000)], ["a", "a", "b"])
    mix = mixing.mixed_documents(docs, [1, 1], share=0.5).selectExpr("source", "explode(due) at")
    order = [r["source"] for r in mix.orderBy("at").collect()]
    assert len(order) == 1500
    for start in range(0, 1500, 100):
        assert abs(Counter(order[start:start + 100])["a"] - 50) <= 1


def test_odd_rows(spark):
    docs = odd_documents(spark)
    mix = mixing.mixed_documents(docs, [3, 1, 2])
    assert mix.count() == docs.count()
    assert {r["source"] for r in mix.collect()} == {None, "s"}
    assert all(r["size"] > 0 or r["target"] is not None for r in mix.collect())
    clash = docs.withColumn("size", docs["doc_id"]).withColumn("due", docs["text"])
    assert mixing.mixed_documents(clash, [1]).count() == docs.count()
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA), [1]).count() == 0
    empty = mixing.mixed_documents(documents(spark, [None, ""]), [1]).collect()
    assert [(r["size"], r["target"]) for r in empty] == [(0, 0.0)] * 2
