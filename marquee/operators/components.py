"""Connected components of a graph, as DataFrame joins and grouped minimums.

Links are rewired towards the smallest neighbour until every component is a
star around its smallest node (alternating "large star" and "small star"
steps). The number of rounds grows with the logarithm of the longest chain,
not with its length. Minimums combine map-side and the joins are plain
equi-joins, so a node with very many links is split by adaptive execution.
Each round is checkpointed to cut lineage; only a count and a digest of the
links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("digest")).first()
    return row["n"], row["digest"]


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, cluster) for every node that has a link; cluster = smallest node of its component.

    Links with a null end and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull().alias("_a"), F.col(b).isNotNull().alias("_b"))
        .filter("_a and _b and high <> low")
        .select("high", "low")
        .distinct()
        .checkpoint()
    )
    before = _digest(links)
    while before[0]:
        # Large star: each node hands its larger neighbours to its smallest neighbour (or keeps them).
        smallest = links.groupBy(F.col("low").alias("node")).agg(F.min("low").alias("m"))
        below = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m"))
        smallest = smallest.unionByName(below).groupBy("node").agg(F.min("m").alias("m"))
        large = links.join(smallest, links["low"] == smallest["node"]).select("high", F.col("m").alias("low")).distinct()
        # Small star: each node joins itself and its smaller neighbours to the smallest of them.
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m"))
        rewired = large.join(least, large["high"] == least["node"]).select(F.col("low").alias("high"), F.col("m").alias("low")).filter("high <> low")
        links = rewired.unionByName(least.select(F.col("node").alias("high"), F.col("m").alias("low"))).distinct().checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("high").alias("node"), F.col("low").alias("cluster"))
    return members.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("cluster")).distinct())


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, cluster) for every node in ``memberships``: nodes that share a key are connected.

    A node whose keys are all its own forms a cluster of itself.
    """
    checkpoint_root(memberships.sparkSession)
    pairs = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    first = pairs.groupBy("key").agg(F.min("node").alias("first"))
    clusters = linked_components(pairs.join(first, "key"), "node", "first")
    return (
        pairs.select("node").distinct().join(clusters, "node", "left")
        .select("node", F.coalesce("cluster", "node").alias("cluster"))
    )
