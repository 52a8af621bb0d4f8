from __future__ import annotations

import hashlib
import random
import re

from stay_analytics.llm import privacy

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [f"{k}:{m.start()}:{m.end()}" for k, rx, ok in rules
            for m in re.finditer(rx, text or "") if ok(m)]


def test_rules_match_brute_force(spark, monkeypatch):
    # All addresses and numbers are made up for the test.
    rng = random.Random(2)
    parts = ["a.b", "@", "x-y", ".com", "_", " ", "12", "255", "256", ".", "+", "(", ")", "-", "é", "0"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=50)) for _ in range(250)]
    texts += ["a@b.c_d@e.f 4111 1111 1111 1111 call +1 (017) 555-7713 1.2.3.4.5.6.7.8 010.0.0.1",
              "4111-1111-1111-1111 " * 200, "9" * 5000 + "@" + "a" * 5000]
    texts += [f"phone +1 (0{i}) 555-{1000 + i} or number {i}" for i in range(10, 60)]
    docs = documents(spark, texts)
    monkeypatch.setattr(privacy, "read_documents", lambda *_: docs)
    rows = privacy.personal_data_spans(spark, "").collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r.doc_id])
        got = [s for s in r.spans.split(",") if s and not s.startswith("number")]
        assert got == want, texts[r.doc_id][:200]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)


def test_model_learns_and_spares_plain_numbers(spark):
    texts = [f"call phone +1 ({100 + i}) 555-{1000 + i} today" for i in range(300)]
    texts += [f"part{i}/{1000000 + i} of stock" for i in range(300)]
    texts += ["call phone 1 (345) 555-1234 today", "part7/7654321 of stock"]
    rows = {r.doc_id: r.number for r in privacy.find_personal_data(documents(spark, texts)).collect()}
    assert len(rows[600]) == 1 and not rows[601]


def test_model_learns_from_rare_examples_in_a_large_corpus(spark):
    # 200,000 runs of digits made up for the test, all but a few of them plain numbers.
    rows = spark.range(200_000).selectExpr(
        "id AS doc_id", "array(named_struct('start', 0L, 'end', 9L, 'found', 'x', 'taken', id % 50000 = 7, "
        + ", ".join(f"'{name}', IF(id % 50000 = 7, 1D, 0D)" for name in privacy.FEATURES)
        + ")) AS candidates")
    assert privacy.fit(rows) is not None


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert privacy.find_personal_data(docs).count() == docs.count()
    assert privacy.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
