"""Documents that contain benchmark items, word for word or with a few edits.

An item may differ from the text by up to 8% of its characters.  Split into one piece
more than that budget of edits, at least one piece is unharmed and stands in the text as
it is.  One automaton finds all pieces of all items in a pass over the text, and the
text around each hit is compared with the whole item by Myers' bit-parallel distance.
Case and white space do not count.

Items go to every task in blocks of bounded size, one pass over the documents for each
block.  Items of under ``MIN_ITEM_CHARS`` characters could stand anywhere by chance and
are left out, null and empty ones included.  A null text contains nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents

MAX_EDIT_SHARE = 0.08
MIN_ITEM_CHARS = 40
BLOCK_BYTES = 4 << 20


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that is closest to ``item``."""
    where = defaultdict(int)
    for i, letter in enumerate(item):
        where[letter] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best = (edits, 0)
    for end, letter in enumerate(text, 1):
        equal = where.get(letter, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (full & ~(across | more)), more & across
        edits += bool(up & last) - bool(down & last)
        up, down, equal = up << 1, down << 1, equal | less
        more, less = (down | ~(equal | up)) & full, up & equal & full
        if edits < best[0]:
            best = (edits, end)
    return best


class Pieces:
    """All pieces of a block of items, and the search for the items in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        places = defaultdict(list)
        for i, (_, item) in enumerate(items):
            n = int(len(item) * MAX_EDIT_SHARE) + 1
            for j in range(n):
                first, end = len(item) * j // n, len(item) * (j + 1) // n
                places[item[first:end]].append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """(edits, end in the normal text) of each item within its budget."""
        text = normal(text)
        near = defaultdict(set)
        for at, where in self.automaton.iter(text):
            for i, end in where:
                budget = int(len(self.items[i][1]) * MAX_EDIT_SHARE)
                near[i].add((at + 1 - end) // (budget + 1))
        found = {}
        for i, blocks in near.items():
            item = self.items[i][1]
            budget = int(len(item) * MAX_EDIT_SHARE)
            for block in blocks:
                first = max(0, block * (budget + 1) - budget)
                edits, end = best_match(item, text[first:(block + 1) * (budget + 1) + len(item) + budget])
                if edits <= budget and edits < found.get(i, (budget + 1,))[0]:
                    found[i] = (edits, first + end)
        return found


def _blocks(benchmark: DataFrame) -> Iterator[Pieces]:
    items = benchmark.where(F.length("text") >= MIN_ITEM_CHARS).select(
        F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES)
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        known = [(r.item_id, x) for r in block if len(x := normal(r.text)) >= MIN_ITEM_CHARS]
        if known:
            yield Pieces(known)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, end): items found, with the closest place of each."""
    schema = "doc_id long, item_id long, edits int, end long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def search(pieces: Pieces) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(pieces.items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Pieces(shared.value)
            for batch in batches:
                rows = [(doc.as_py(), known.items[i][0], *place)
                        for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for i, place in known.find(text.as_py() or "").items()]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int64()),
                        strict=True)], ["doc_id", "item_id", "edits", "end"])

        return texts.mapInArrow(run, schema)

    found = [search(pieces) for pieces in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item, with their own columns."""
    for pieces in _blocks(benchmark):
        docs = _clean(docs, pieces)
    return docs


def _clean(docs: DataFrame, pieces: Pieces) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(pieces.items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pieces(shared.value)
        for batch in batches:
            yield batch.filter(pc.invert(pa.array(
                [bool(known.find(text.as_py() or "")) for text in batch["text"]], pa.bool_())))

    return docs.mapInArrow(run, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_documents(spark, data_dir),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
