"""Connected components of large graphs.

Each round every node joins the neighbour (or itself) that comes first in an order, and the graph
shrinks to the nodes that were joined.  Rounds take turns between two orders.  By the number of
links, a star of any size disappears at once.  Drawn at random, about a third or more of the nodes
disappear whatever the shape, so a chain of a thousand links takes some ten to twenty rounds.
Every step is a partial aggregation or a join that adaptive execution can split, and each round is
checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.runtime import materialize


def _place(node: str, links: str | None, draw: int) -> Column:
    """A node with its place in the order of one round: most links first, if given, then by lot."""
    most = -F.col(links) if links else F.lit(0).cast("long")
    return F.struct(most.alias("most"), F.xxhash64(node, F.lit(draw)).alias("lot"), F.col(node).alias("node"))


def pair_components(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Components of a graph of pairs: ``node, component``, the smallest node of each component.

    Nodes need an order and a hash.  Pairs may repeat or link a node with itself; pairs with a NULL
    are left out.
    """
    one = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = materialize(one.unionByName(one.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    edges = edges.where("a <> b")
    draw = 0
    while not edges.isEmpty():
        links = None
        if draw % 2 == 0:
            links = "links"
            edges = edges.join(edges.groupBy("b").agg(F.count("*").alias(links)), "b")
        # Links go both ways, so those that lead to a node are as many as those that leave it.
        first = edges.groupBy("a").agg(F.min(_place("b", links, draw)).alias("first"), F.count("*").alias("links"))
        joined = materialize(
            first.select(F.col("a").alias("old"), F.least("first", _place("a", links, draw))["node"].alias("new"))
        )
        labels = materialize(
            labels.join(joined, labels["label"] == joined["old"], "left").select(
                "node", F.coalesce("new", "label").alias("label")
            )
        )
        to_a = joined.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        to_b = joined.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        edges = materialize(
            edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        )
        draw += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def connected_components(
    edges: DataFrame, entity: str, value: str, entities: DataFrame | None = None
) -> DataFrame:
    """Label each entity with the smallest entity that a chain of shared values links it to.

    ``edges`` has columns ``entity`` and ``value`` (rows with a NULL value link nothing);
    ``entities`` optionally lists further entities (column ``entity``) that have no edge.
    Returns ``entity, component``.  Each entity is linked with the smallest one of its value, so no
    value gives more links than it has entities.
    """
    links = edges.where(F.col(entity).isNotNull() & F.col(value).isNotNull()).select(entity, value).distinct()
    smallest = links.groupBy(value).agg(F.min(entity).alias("_smallest"))
    pairs = links.join(smallest, value).select(entity, "_smallest")
    if entities is not None:
        pairs = pairs.unionByName(entities.select(entity, F.col(entity).alias("_smallest")))
    return pair_components(pairs, entity, "_smallest").withColumnRenamed("node", entity)
