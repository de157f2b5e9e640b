"""Connected components of a graph given as edges, in rounds of joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``; 64-bit integers) the smallest node it is connected to.

    Returns ``node`` and ``root`` for all nodes but the roots themselves.  Each
    round links all neighbours of a node to their smallest one, first the larger
    neighbours and then the smaller, which shortens every path by about half.
    Hubs shrink to one minimum before the shuffle.  Each round is checkpointed.
    """
    work_root(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour.
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        links = links.distinct()
        # Smaller neighbours, and the node itself, do the same.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        links = moved.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(a.alias("node"), b.alias("root"))
        before = now
