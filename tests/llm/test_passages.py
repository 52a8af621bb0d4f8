from __future__ import annotations

import random
import re
from collections import Counter

from stay_analytics.llm import passages

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def test_kept_words_match_brute_force(spark):
    rng = random.Random(9)
    prose = lambda k, n=5000: [f"w{rng.randrange(n)}" for _ in range(k)]
    shared = [prose(k) for k in (34, 35, 36, 50, 120)]
    texts = list(ODD_TEXTS)
    for i in range(120):
        text = prose(rng.randint(0, 60)) + shared[i % 5][: rng.randint(20, 130)] + prose(rng.randint(0, 60))
        texts.append(" ".join(text))
    texts += [texts[-1]] * 3 + ["a b c " * 30, "z " * 34, "y " * 35, "v " * 36, "b c a " * 13]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    rows = passages.without_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = words[r.doc_id]
        gone = {i + j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone)), (r.doc_id, texts[r.doc_id][:80])
        assert r.kept == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert passages.without_repeats(docs).count() == docs.count()
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
