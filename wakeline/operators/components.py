"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ScratchTables


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node of its component (``node``, ``component``).

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of the graph's size, also on
    long chains. Links with a null end, and links of a node to itself, are
    ignored; repeated links count once. Neighbour minima combine before the
    shuffle, and both join sides are plain tables, so Spark can split the key of
    a node with very many links.
    """
    scratch = ScratchTables(links.sparkSession, "components")
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where(F.col("_a") != F.col("_b"))
        .select("hi", "lo")
        .distinct()
    )
    edges = scratch.write(edges, "edges")
    state = _fingerprint(edges)
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        nearest = scratch.write(both.groupBy("node").agg(F.least("node", F.min("other")).alias("low")), "nearest")
        larger = both.join(nearest, "node").where(F.col("other") > F.col("node"))
        larger = scratch.write(larger.select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct(), "larger")
        lowest = scratch.write(larger.groupBy("hi").agg(F.min("lo").alias("low")), "lowest")
        smaller = larger.join(lowest, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        following = smaller.unionByName(lowest.select("hi", F.col("low").alias("lo"))).distinct()
        scratch.discard("edges")
        edges = scratch.write(following, "edges")
        scratch.discard("nearest", "larger", "lowest")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    row = F.xxhash64("hi", "lo").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(row)).first())
