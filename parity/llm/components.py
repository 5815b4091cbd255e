"""Connected components of a large graph, as alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Hang every neighbour ``b`` of ``a`` under the smallest node around ``a``."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
    return edges.join(least, "a")


def star_roots(links: DataFrame) -> DataFrame:
    """For ``links(a, b)`` between integer nodes, one row (node, root) for
    every linked node that is not itself the smallest of its component.

    Each round hangs first the larger, then the smaller neighbours of every
    node under the smallest node nearby; the number of rounds grows with the
    logarithm of the longest chain.  Links stay distributed throughout; only
    their count and checksum reach the driver, to see when nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        small = _hang(large)
        edges = stored(small.select(F.col("b").alias("a"), F.col("top").alias("b")).union(small.select("a", "top"))
                       .where("a != b").distinct(), "links")
