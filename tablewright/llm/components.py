"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that links reach from it.

    ``links`` has long columns ``a`` and ``b``; nulls and self-links are ignored.
    Returns ``(node, component)`` with a row for each node that has a link.

    Two steps alternate until nothing changes. In the first, each node hands its
    larger neighbours to its smallest one; in the second, its smaller neighbours.
    Both keep components as they are and turn each into a star around its smallest
    node within a number of rounds that grows with the logarithm of its size. A hub
    with many neighbours is combined before the shuffle and split by adaptive joins.
    """
    edges = reliable_checkpoint(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.groupBy("a").agg(F.min("b").alias("low"))
        edges = (both.join(large, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        small = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(small, "a")
        edges = reliable_checkpoint(
            linked.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(small.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(b as decimal(38, 0)))")).first()
    return tuple(row)
