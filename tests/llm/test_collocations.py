from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stay_analytics.llm import collocations as c

from .rows import SCHEMA, documents, odd_documents

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def counted(rows):
    """The same ranking from counts of all phrases."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            found[lang].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = set()
    for lang, n in found.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) == 3 and p in (q[:2], q[1:])]
            if 100 * max(longer, default=0) >= 50 * a:
                continue
            score, k = min((10 ** 6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:c.TOP])}
    return out


def made_up_rows():
    rng = random.Random(3)
    words = ["The", "of", "é", "ÉÉ", "new", "york", "city", "x y", "hall", "a"]
    texts = []
    for _ in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(0, 30))]
        for i in range(2, len(text), 7):
            text[i] += rng.choice([",", ".", "\n", " \t", "\x0b"])
        texts.append((rng.choice(["en", None, "de"]), " ".join(text)))
    return texts + [("en", "once upon a time there was. " * 20), ("en", None), ("fr", "")]


def test_ranking_matches_counts_of_all_phrases(spark):
    rows = made_up_rows()
    got = c.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert {tuple(r)[:8] for r in got} == counted(rows)
    assert len(got) == len({(r["lang"], r["rank"]) for r in got})


def test_fixed_expressions(spark):
    text = "we hold these truths to be self evident. " * 12 + "these truths to go. " * 10
    got = {r["phrase"]: r["expression"] for r in c.collocations(
        spark.createDataFrame([("en", text)], "lang string, text string")).collect()}
    assert got["we hold these"] == "we hold these truths"
    assert got["to be self"] == got["be self evident"] == "truths to be self evident"
    assert got["these truths to"] == "these truths to"


def test_a_part_of_the_ranking_is_its_beginning(spark):
    docs = spark.createDataFrame(made_up_rows(), "lang string, text string")
    first = {tuple(r) for r in c.collocations(docs, top=5).collect()}
    assert first == {tuple(r) for r in c.collocations(docs).where("rank <= 5").collect()}


def test_counts_beyond_64_bits(spark):
    rows = [("en", "a", 3 * 10 ** 12), ("en", "b", 2 * 10 ** 12),
            ("en", "a b", 10 ** 12)]
    r = c.rated(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert r["score"] == 10 ** 6 // 6


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = c.collocations(docs.withColumn("phrase", docs["text"]).withColumn("n", docs["doc_id"]))
    assert {tuple(r)[:8] for r in got.collect()} == counted(
        [(r["lang"], r["text"]) for r in docs.collect()])
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_busy_nodes_are_counted_whole(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(c, "SAMPLE", 1.0)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert "new york" in c.busy_nodes(docs)
    assert {tuple(r)[:8] for r in c.collocations(docs).collect()} == counted(rows)


def test_edges_move_once_and_as_one_text(spark):
    counts = c.phrase_counts(documents(spark, ["one two three. one", "four"] * 12))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 2
    assert "edge" in moves[1]
    assert {(r.phrase, r.n) for r in counts.collect()} == {
        ("one", 24), ("two", 12), ("three", 12), ("four", 12), ("one two", 12), ("two three", 12),
        ("one two three", 12)}
