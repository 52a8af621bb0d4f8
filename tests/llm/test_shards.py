from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from stay_analytics.llm import shards

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents


def test_shards_hold_equal_bytes_and_gapless_slots(spark, monkeypatch):
    # A third of the rows are copies of one text from one host.
    texts = [None, ""] + [f"text {i} " * (i % 50) for i in range(3000)] + ["the same copy " * 20] * 1500
    docs = documents(spark, texts, sources=["a", "a", "b", "c"])
    monkeypatch.setattr(shards, "SLOT_GROUP", 100)
    monkeypatch.setattr(shards, "read_documents", lambda *_: docs)
    rows = shards.balanced_shards(spark, "").collect()
    assert len(rows) == len(texts)
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(24))
    assert max(size.values()) - min(size.values()) < 3 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert shards.document_shards(docs).count() == docs.count() == len(ODD_TEXTS) + 3
    assert shards.document_shards(spark.createDataFrame([], SCHEMA)).count() == 0
