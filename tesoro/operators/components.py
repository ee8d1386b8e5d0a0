"""Connected components by alternating large and small star steps.

Each round points every node at the smallest node it can see, first among its
larger neighbours and then among its smaller ones. The links shrink to one star
per component in a number of rounds that grows with the logarithm of the longest
chain. A round is two grouped ``min`` aggregates, combined map-side, and two
joins on the node, whose hot keys adaptive execution splits; no component is held
in one task. Each round's links are written to the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of a set of links."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with a link to another; component is the smallest node reachable.

    Links to null and from a node to itself are ignored. Node ids may have any
    orderable type.
    """
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull().alias("_a"),
                          F.col(b).isNotNull().alias("_b"))
             .where(F.col("_a") & F.col("_b") & (F.col("u") != F.col("v"))).select("u", "v").distinct())
    links = materialize(links, "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        links = materialize(small, "components")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_labels(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label) where nodes that share a key are linked; label is the component's smallest node.

    Every key's nodes are linked to its smallest one, never to each other. Only
    nodes that appear in ``memberships`` are returned.
    """
    m = materialize(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct(), "memberships")
    first = m.groupBy("k").agg(F.min("n").alias("first"))
    components = connected_components(m.join(first, "k"), "n", "first")
    return (m.select("n").distinct().join(components.withColumnRenamed("node", "n"), "n", "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("label")))
