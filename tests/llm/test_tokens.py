from __future__ import annotations

import hashlib
import os
import random

import tiktoken

from stay_analytics.llm import tokens

from .rows import ODD_TEXTS, SCHEMA, documents, odd_documents

# As the vocabulary's authors write the pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_tokens_as_library(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rng = random.Random(3)
    letters = "aeth sn'd\n\té漢٠\x85\xa0\x1c 😀.,9éßfi "
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=80)) for _ in range(300)] + ["ab" * 20000]
    rows = tokens.encoded_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids), repr(text[:100])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert tokens.encoded_documents(docs).count() == docs.count()
    assert tokens.encoded_documents(spark.createDataFrame([], SCHEMA)).count() == 0
