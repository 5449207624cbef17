"""Offer identity groups: rows linked through shared links or shared natural keys.

Two rows are directly linked when they share a usable link (non-NULL, not
ending in '/') or the same (title, company, category, location) with a
non-NULL location.  Groups are the connected components, chains included.

Plan, without emitting pairs inside a group:

1. Every row joins at most two *hubs*: its link hub and its key hub.  Each hub
   is represented by its smallest member id (a partial aggregate), giving at
   most two edges per row: row -> hub minimum.  A hub with a third of all rows
   is still one aggregate row, and its edges are an ordinary skewed join that
   adaptive execution splits.
2. Connected components of that sparse graph by min-label propagation: each
   round a node takes the smallest label among itself and its neighbours, then
   jumps to its label's label.  Rounds stop when no label changes; each round's
   labels are checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hub_edges(offers: DataFrame) -> DataFrame:
    """``(src, dst)``: each row to the smallest id of each hub it belongs to."""
    link_ok = F.col("link").isNotNull() & ~F.col("link").endswith("/")
    by_link = offers.where(link_ok).select(
        "id", F.struct(F.lit("link").alias("kind"), F.col("link").alias("link"),
                       F.lit(None).cast("string").alias("title"),
                       F.lit(None).cast("string").alias("company"),
                       F.lit(None).cast("string").alias("category"),
                       F.lit(None).cast("string").alias("location")).alias("hub")
    )
    by_key = offers.where(F.col("location").isNotNull()).select(
        "id", F.struct(F.lit("key").alias("kind"), F.lit(None).cast("string").alias("link"),
                       "title", "company", "category", "location").alias("hub")
    )
    member = by_link.unionByName(by_key)
    smallest = member.groupBy("hub").agg(F.min("id").alias("hub_min"))
    return (
        member.join(smallest, "hub")
        .where(F.col("id") != F.col("hub_min"))
        .select(F.col("id").alias("src"), F.col("hub_min").alias("dst"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` with label = smallest node id of the node's component."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _checkpoint(both)
    labels = _checkpoint(nodes.select(F.col("id").alias("node"), F.col("id").alias("label")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        spread = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        jumped = spread.join(hop, spread["label"] == hop["via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))).alias("label")
        )
        jumped = _checkpoint(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def identity_groups(offers: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every row."""
    labels = connected_components(offers.select("id"), hub_edges(offers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id"), F.col("label").alias("group_id"), "group_size"
    )
