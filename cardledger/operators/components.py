"""Connected components, of plain links or of entities that share attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; a link counts in both
    directions, and links of a node to itself or holding a NULL are ignored. Returns
    ``node``, ``component`` for every node that has a link.

    Each round hangs the larger neighbours of a node on its smallest one, then the
    smaller ones likewise, which about halves the depth of every tree: the rounds grow
    with the logarithm of the longest chain. A node with very many neighbours is one
    aggregated row joined back to its links, so adaptive execution can split it. The
    links are checkpointed each round to the shared checkpoint folder.
    """
    tree = (links.where("a <> b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
            .distinct().checkpoint())
    state = _fingerprint(tree)
    while True:
        tree = _hang_smaller(_hang_larger(tree)).checkpoint()
        before, state = state, _fingerprint(tree)
        if state == before:
            roots = tree.select(F.col("low").alias("node"), F.col("low").alias("component"))
            return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                roots.distinct())


def _hang_larger(tree: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = tree.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        tree.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _hang_smaller(tree: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of these."""
    least = tree.groupBy("high").agg(F.min("low").alias("least"))
    moved = (tree.join(least, "high").where("low <> least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``memberships`` has columns ``node`` (bigint) and ``group`` (string): a node
    belongs to a group, and two nodes of one group are linked. Each member is linked
    to the smallest node of its group only, so a group holding a third of all nodes
    costs as many links as it has members, not one for every pair. A node without a
    group mate is a component of its own. Returns ``node``, ``component``.
    """
    members = memberships.select("node", "group").distinct()
    first = members.groupBy("group").agg(F.min("node").alias("first"))
    links = members.join(first, "group").select(F.col("node").alias("a"), F.col("first").alias("b"))
    labels = link_components(links).withColumnRenamed("component", "label")
    return (members.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("component")))


def components_with_size(labelled: DataFrame, min_size: int = 2) -> DataFrame:
    """Add the size of each component and keep components of at least ``min_size`` nodes."""
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes.where(F.col("size") >= min_size), "component").select(
        "node", "component", "size")
