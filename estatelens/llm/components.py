"""Connected components of large graphs by repeated aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``, both long).

    Returns one row ``node``, ``component`` for every node that can reach a smaller one; all others
    are the smallest of their own component. Each round points every neighbour of a node at the smallest node
    around it, first among larger and then among smaller neighbours, until nothing moves. No
    neighbourhood is gathered in one place: nodes meet their smallest neighbour by a join, which
    adaptive execution can split for nodes with very many edges.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.filter("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.filter("low < a")).filter("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(small.union(lowest).filter("a > b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
