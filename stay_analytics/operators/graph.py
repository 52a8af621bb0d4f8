"""Connected components of a bipartite node-key graph, as DataFrame rounds.

Nodes (for example guest ids) are linked through shared keys (an email, a
phone).  Links are never expanded into node pairs: a key shared by a third of
all nodes stays one group.  Each round

1. gives every key the smallest label of its nodes (a grouped min),
2. gives every node the smallest label of its keys, and
3. lets every node jump to the label of its label (pointer jumping), which
   shortens long chains so that rounds grow with the logarithm of the chain
   length rather than the chain length itself.

Labels only decrease and always name a node of the same component, so at the
fixed point every node carries the smallest node id of its component.  Each
round's labels are saved with a reliable checkpoint to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.session import checkpoint_root


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` with ``label`` the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``node`` and ``key``.
    """
    checkpoint_root(nodes.sparkSession)
    edges = edges.select("node", "key").distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")) \
        .checkpoint(eager=True)
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_min, "key").groupBy("node") \
            .agg(F.min("key_label").alias("via_keys"))
        stepped = labels.join(via_keys, "node", "left").select(
            "node", F.least("label", F.coalesce("via_keys", "label")).alias("label"))
        parents = stepped.select(F.col("node").alias("parent"), F.col("label").alias("grand"))
        jumped = stepped.join(parents, stepped["label"] == parents["parent"], "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")) \
            .checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
