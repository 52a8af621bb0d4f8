from __future__ import annotations

import random
import re

from stay_analytics.llm import licenses

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def places(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_phrases_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    parts = ["MIT", "license", "License.", "apache", "general", "public", "the", "é", "\n", "mit-license"]
    notice = list(licenses.NOTICES)[3]
    texts = ODD_TEXTS + [" ".join(rng.choices(parts, k=40)) for _ in range(200)]
    texts += ["x " * 500 + notice.replace("binary forms", "any form") + " y" * 30,
              "general public", "license", " MIT License" * 400]
    docs = documents(spark, texts)
    monkeypatch.setattr(licenses, "read_documents", lambda *_: docs)
    rows = licenses.license_labels(spark, "").collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, found = places(texts[r.doc_id])
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base) == (n, len(found)), texts[r.doc_id]
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)
    assert next(r.labels for r in rows if r.doc_id == len(texts) - 4) == "bsd"


def test_score_tells_how_much_of_a_notice_stands_in_the_text(spark, monkeypatch):
    notice = list(licenses.NOTICES)[3]
    words = notice.split()
    texts = ["no terms here", "renew the license now " * 10, notice, " ".join([*words[:9], "kind", *words[9:]]),
             " ".join(reversed(words)), " filler ".join(words), f"{notice} {notice}", "MIT license"]
    monkeypatch.setattr(licenses, "read_documents", lambda *_: documents(spark, texts))
    rows = {r.doc_id: (r.labels, r.score) for r in licenses.license_labels(spark, "").collect()}
    pairs = len(words) - 1
    assert rows == {0: ("", 0), 1: ("", 0), 2: ("bsd", 1), 3: ("bsd", (pairs - 1) / pairs),
                    4: ("", 0), 5: ("", 0), 6: ("bsd", 1), 7: ("mit", 1)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert licenses.find_licenses(docs).count() == docs.count()
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
