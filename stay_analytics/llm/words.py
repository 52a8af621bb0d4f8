"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

Tasks that compare word sequences need the words' identity, not their letters.
``hashed_words`` turns an Arrow column of texts into one array of word hashes,
and ``gram_hashes`` into hashes of every run of k consecutive words.  Both are
sums modulo 2^64, so one pass of numpy covers a whole block of texts.  A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Odd multipliers, hence invertible modulo 2^64; the values have no meaning.
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BLOCK_BYTES = 1 << 21

# A word is a maximal run of bytes that this table marks: everything but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
              *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass
class Block:
    """Consecutive texts of a batch: row ``first + i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    first: int
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte offsets of the words in ``data``
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_WORD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_BYTE)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _block_scales() -> tuple[np.ndarray, np.ndarray]:
    return powers(_BYTE, _BLOCK_BYTES), powers(pow(_BYTE, -1, 1 << 64), _BLOCK_BYTES)


def _scales(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte multiplier and of its inverse, kept for blocks of the usual size."""
    if size <= _BLOCK_BYTES:
        return _block_scales()
    return powers(_BYTE, size), powers(pow(_BYTE, -1, 1 << 64), size)


def hashed_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE,
                 lower: bool = False) -> Iterator[Block]:
    """Blocks of about two megabytes of text; one longer text is a block of its own."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    letters = np.arange(256, dtype=np.uint8)
    if lower:
        letters[ord("A"):ord("Z") + 1] += 32
    values = mixed(letters.astype(np.uint64) + np.uint64(1))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        size = int(offsets[last] - offsets[first])
        data = (np.frombuffer(texts.buffers()[2], np.uint8, size, offsets[first]) if size
                else np.zeros(0, np.uint8))
        edges = offsets[first:last + 1] - offsets[first]
        inside = is_word[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        inner = edges[(edges > 0) & (edges < size)]
        begins[inner] = inside[inner]
        stops[inner - 1] = inside[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        # Each byte counts by its place in the block; dividing by the power at the word's
        # start leaves its place in the word.
        up, down = _scales(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data] * up[:size], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield Block(first, np.searchsorted(starts, edges), hashes, starts, ends, data)
        first = last


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of words i to i + k - 1 for each i; the caller skips runs that cross two texts."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, weight in enumerate(powers(_WORD, k)):
        total += hashes[j:j + n] * weight
    return mixed(total)


def whole_grams(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, first word) of every run of k words that lies within one text."""
    counts = np.maximum(np.diff(rows) - k + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, rows[row] + within
