"""A trie of conversations: which of them begin alike, and what a shared cache would save.

Conversations that begin with the same turns share a node for each of these turns.  The trie
is peeled from its deepest level upwards.  A level joins the conversations that end there with
the nodes below, cut by their last turn; what is equal now is one node.  So each node is found
and its figures are summed in the same step, from rows that are already merged.

Turns are ordered by ``turn``, null first, then by role and text; repeated rows are turns of
their own.  Null roles and texts count as empty.  Turns without a conversation id belong to no
conversation.  The root stands for no turns at all; without conversations there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.session import checkpoint_root, new_work_dir

PATH = "array<struct<turn:binary,words:int>>"


def whole_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the digest and number of words of each turn, in order.

    ``conversations`` may name further ids, for conversations that have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text)
    turn = F.struct(
        F.row_number().over(order).alias("place"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"),
                                allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("turn")),
                       lambda t: F.struct(t["turn"].alias("turn"), t["words"].alias("words")))
    return rows.groupBy("conv_id").agg(path.alias("path"))


def _peeled(level: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level from the conversations that end there and the nodes below."""
    words = F.coalesce(F.get("path", F.lit(depth - 1))["words"], F.lit(0))
    return level.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.sum("saved_tokens").alias("below")).select(
        "path", "conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * words).alias("saved_tokens"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over (conv_id, path).

    A node is named by its ``depth`` and ``conv_id``, the smallest conversation that begins
    with it.  ``n_convs`` counts these conversations, ``n_leaves`` the childless nodes below
    or at it.  ``saved_tokens`` are the words that need not be read again, in the node and
    below, if conversations share what they have in common.
    """
    spark = conversations.sparkSession
    ended, peeled = (new_work_dir(spark, f"trie/{part}") for part in ("ended", "nodes"))
    conversations.withColumn("depth", F.size("path")).write.partitionBy("depth").parquet(ended)
    ended = spark.read.schema(f"conv_id long, path {PATH}, depth int").parquet(ended)
    deepest = ended.agg(F.max("depth")).first()[0]
    zero, nodes = F.lit(0).cast("long"), None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = ended.where(F.col("depth") == depth).select(
            "path", "conv_id", F.lit(1).cast("long").alias("n_convs"), zero.alias("child"),
            zero.alias("n_leaves"), zero.alias("saved_tokens"))
        if nodes is not None:
            level = level.unionByName(nodes.select(
                F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs",
                F.lit(1).cast("long").alias("child"), "n_leaves", "saved_tokens"))
        found = _peeled(level, depth)
        found.write.parquet(f"{peeled}/depth={depth}")
        nodes = spark.read.parquet(f"{peeled}/depth={depth}")
    if nodes is None:
        nodes = _peeled(ended.selectExpr(
            "path", "conv_id", "0L n_convs", "0L child", "0L n_leaves", "0L saved_tokens"), 0)
        return nodes.withColumns({"depth": zero, "parent_conv_id": zero})
    nodes = spark.read.parquet(peeled).withColumn("depth", F.col("depth").cast("long"))
    parents = nodes.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))))
    return nodes.join(parents, above == F.col("above"), "left").drop("above")


def _runs(ids: pa.Array) -> Iterator[tuple[bytes, int, int]]:
    """(node, start, end) of each run of equal nodes."""
    codes = np.asarray(ids.dictionary_encode().indices)
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
        yield ids[int(start)].as_py(), int(start), int(end)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each run of nodes as one text."""
    for batch in batches:
        rows = [(node, batch["conv_id"][start].as_py(),
                 ",".join(map(str, batch["conv_id"][start:end].to_pylist())))
                for node, start, end in _runs(batch["node"])]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                  ["node", "first", "ids"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, whose texts follow each other."""
    last, digest = None, None
    result = lambda: pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])],
                                     ["node", "sha256"])
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node != last:
                if digest:
                    yield result()
                last, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield result()


def node_id(path: str = "path") -> Column:
    """128 bits that name a node."""
    joined = F.aggregate(path, F.lit(b""), lambda a, t: F.concat(a, t["turn"]))
    return F.unhex(F.md5(joined))


def ends_digests(conversations: DataFrame) -> DataFrame:
    """(node, sha256) of the ascending, comma-joined ids of the conversations that end there.

    Very many conversations can end in one node.  Ranges of their ids are written out side by
    side, and the texts are then hashed in order, without holding a node's ids in memory.
    """
    checkpoint_root(conversations.sparkSession)
    ends = conversations.select(node_id().alias("node"), "conv_id").checkpoint()
    ranges = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ranges.mapInArrow(_written, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _digested, "node binary, sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the ids of the conversations that end there."""
    checkpoint_root(turns.sparkSession)
    whole = whole_conversations(turns, conversations).checkpoint()
    ends = ends_digests(whole)
    nodes = conversation_trie(whole).withColumn("node", node_id())
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
