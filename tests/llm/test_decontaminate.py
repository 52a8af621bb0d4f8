from __future__ import annotations

import random

from stay_analytics.llm import decontaminate as d

from .rows import SCHEMA, documents, odd_documents


def distance_within(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def test_distance_matches_dynamic_programming():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 90), rng.randint(0, 120)))
        assert d.best_match(item, text)[0] == distance_within(item, text)


def test_finds_edited_items_only(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(n))
    items = [prose(35) for _ in range(20)]
    texts, want = [None, ""], set()
    for i in range(120):
        item, text = items[i % 20], list(items[i % 20])
        for _ in range(i // 6):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice(["", "x", "yz"])
        whole = prose(60) + " " + "".join(text).upper() + "\n" + prose(60)
        if distance_within(item, d.normal(whole)) <= int(len(item) * d.MAX_EDIT_SHARE):
            want.add((len(texts), i % 20))
        texts.append(whole)
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (97, "short")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in d.find_items(docs, bench).collect()} == want
    kept = {r.doc_id for r in d.without_items(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {doc for doc, _ in want}


def test_odd_rows(spark):
    bench = spark.createDataFrame([(1, "no id " * 20), (None, "zzz " * 20)], "item_id long, text string")
    docs = odd_documents(spark)
    assert d.without_items(docs, bench).count() == docs.count() - 1
    assert d.find_items(docs, bench).count() == 1
    assert d.find_items(docs, bench.limit(0)).count() == 0
    assert d.without_items(spark.createDataFrame([], SCHEMA), bench).count() == 0
