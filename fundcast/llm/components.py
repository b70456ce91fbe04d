"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.session import cut_lineage


def _to_least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with the least neighbour of ``a``, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component.

    ``edges`` has two columns of one orderable type.  Rounds alternate between
    linking larger and smaller neighbours to the least one, until nothing
    changes; the edge table never grows, and a node with very many neighbours
    is reduced to its least neighbour before rows meet.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = cut_lineage(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        links = cut_lineage(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
