"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, as ``(node, label)``.

    ``nodes`` has a column ``node``; ``edges`` has ``(node, key)``, and nodes with a
    common key are linked.  Labels spread node -> key -> node by ``min`` aggregates
    (partial, so a key shared by a third of all rows is still reduced map-side), then
    jump to the label of their label.  The edges are stored once and every round is
    stored in the shared checkpoint folder; labels only ever fall, and the loop ends
    when none does, however long the chains.
    """
    edges = cut_lineage(edges.select("node", "key"))
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        via_keys = edges.join(key_min, "key").groupBy("node").agg(F.min("kl").alias("nl"))
        stepped = labels.join(via_keys, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = stepped.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = cut_lineage(stepped.join(hop, stepped["label"] == hop["_n"], "left").select(
            "node", "old", F.least("label", F.coalesce("_l", "label")).alias("label")))
        labels = jumped.select("node", "label")
        if jumped.filter(F.col("label") != F.col("old")).isEmpty():
            return labels
