"""Connected components of large graphs by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where the component
    is its smallest node.

    Alternates two steps that hang nodes onto ever smaller neighbours until the
    graph is a set of stars, in a number of rounds that grows with the logarithm
    of the component size. No neighbourhood is ever gathered; each round is
    written to the shared checkpoint folder."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        hung = wide.join(low, "a")
        edges = (hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        edges, seen = materialize(edges, "components", n=F.count(F.lit(1)), check=F.sum(F.xxhash64("a", "b") % 1000003))
        if seen == before:
            break
        before = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
