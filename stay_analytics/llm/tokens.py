"""Byte-level byte-pair encoding of whole texts, and decoding.

Spark splits a text by the vocabulary's pattern, and each distinct word of a batch is
encoded once: starting from its bytes, the neighbouring pair whose union has the lowest
rank is merged until no union is in the vocabulary.  Decoding joins the tokens' bytes.
The rank table, whose size is that of the vocabulary, is sent
to every task.

A null text counts as empty and has no tokens.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The vocabulary's split pattern, with white space as Unicode defines it.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|["
           + _SPACE + "]+(?![^" + _SPACE + "])|[" + _SPACE + "]+")
# Longer words, in bytes, are encoded one by one, as many steps of one word would hold up the rest.
LONG_WORD = 64
ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one word, in time n log n for a word of n bytes."""
    if word in ranks:
        return (ranks[word],)
    n = len(word)
    end = list(range(1, n + 1)) + [0]  # end of the part that starts here, 0 if none does
    start = list(range(-1, n))  # start of the part that ends here
    pairs = [(rank, i, i + 1, i + 2) for i in range(n - 1)
             if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, left, middle, right = heappop(pairs)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle], start[right] = right, 0, left
        if left and (rank := ranks.get(word[start[left]:right])) is not None:
            heappush(pairs, (rank, start[left], left, right))
        if right < n and (rank := ranks.get(word[left:end[right]])) is not None:
            heappush(pairs, (rank, left, right, end[right]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return tuple(ids)


class Merges:
    """All merges of a vocabulary as arrays, to encode many short words at once."""

    NONE = 1 << 30

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the union of each pair of tokens, which is also its id; NONE if there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the number of tokens of each word."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        done = [(np.flatnonzero(whole >= 0), whole[whole >= 0], np.ones((whole >= 0).sum(), int))]
        short = [i for i in np.flatnonzero(whole < 0).tolist() if len(words[i]) <= LONG_WORD]
        for i in np.flatnonzero(whole < 0).tolist():
            if len(words[i]) > LONG_WORD:
                ids = merged(words[i], self.ranks)
                done.append((np.array([i]), np.array(ids), np.array([len(ids)])))
        word = np.array(short, np.int64)
        size = np.array([len(words[i]) for i in short], np.int64)
        ids = self.bytes[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        rank = np.full(len(ids), self.NONE)
        if len(ids):
            rank[:-1] = self.rank(ids[:-1], ids[1:])
            rank[np.cumsum(size) - 1] = self.NONE
        while len(word):
            first = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, first)
            active = lowest < self.NONE
            inside = np.repeat(active, size)
            if not active.all():
                done.append((word[~active], ids[~inside], size[~active]))
                word, size, lowest = word[active], size[active], lowest[active]
                ids, rank = ids[inside], rank[inside]
                first = np.cumsum(size) - size
                if not len(word):
                    break
            # The leftmost pair of lowest rank in each word becomes one token.
            owner = np.repeat(np.arange(len(word)), size)
            lows = np.flatnonzero(rank == lowest[owner])
            at = lows[np.concatenate([[True], owner[lows[1:]] != owner[lows[:-1]]])]
            ids[at] = lowest
            after = at[at + 2 < first + size]
            rank[at] = self.NONE
            rank[after] = self.rank(ids[after], ids[after + 2])
            before = at[at > first]
            rank[before - 1] = self.rank(ids[before - 1], ids[before])
            ids, rank = np.delete(ids, at + 1), np.delete(rank, at + 1)
            size = size - 1
        order = np.argsort(np.concatenate([w for w, _, _ in done]), kind="stable")
        counts = np.concatenate([c for _, _, c in done])
        flat = np.concatenate([i for _, i, _ in done])
        return taken(flat, ends(counts), counts, order), counts[order]


def taken(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray,
          chosen: np.ndarray) -> np.ndarray:
    """The ``chosen`` lists, one after the other, of lists stored flat."""
    n = counts[chosen]
    return flat[np.repeat(starts[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def ends(counts: np.ndarray) -> np.ndarray:
    """Offsets of lists with these lengths: 0, then the end of each."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the token ``ids`` of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(Merges(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().dictionary_encode()
            chosen = words.indices.to_numpy()
            flat, counts = shared.value.encode(words.dictionary.cast(pa.binary()).to_pylist())
            starts = ends(counts)
            rows = ends(batch["words"].value_lengths().to_numpy())
            for first in range(0, len(batch), ROWS):  # bounds what is held at once
                edges = rows[first:first + ROWS + 1]
                own = chosen[edges[0]:edges[-1]]
                ids = taken(flat, starts, counts, own).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends(counts[own])[edges - edges[0]].astype(np.int32)), pa.array(ids))
                yield pa.record_batch([batch["doc_id"][first:first + ROWS], lists],
                                      ["doc_id", "ids"])

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), words.alias("words")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of its ids as ``bytes``."""
    pieces = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        counts = np.array([len(piece) for piece in shared.value])
        starts = ends(counts)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                ids = part["ids"].flatten().to_numpy()
                edges = ends(part["ids"].value_lengths().to_numpy())
                offsets = ends(counts[ids])[edges].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(offsets), pa.py_buffer(taken(flat, starts, counts, ids))])
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "bytes"])

    return encoded.mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, VOCABULARY))
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encoded_documents(read_documents(spark, data_dir))
