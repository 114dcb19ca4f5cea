"""Connected components of a large graph by rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns ``a`` and ``b``).

    The root is the smallest node of the component. Each round hangs all larger
    neighbours of a node below its smallest neighbour, then the same among smaller
    ones, until the links no longer change; their depth shrinks so fast that
    rounds grow with the logarithm of the component's size. Only minimums are
    taken per node, so a node with very many links is no burden to one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        below = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(below.unionByName(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "components")
