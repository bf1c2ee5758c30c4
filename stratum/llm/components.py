"""Connected components of a link table by alternating star contraction.

Every step rewires links to the smallest neighbour known, first for larger and
then for smaller nodes, until each component is a star around its smallest
node. The number of steps grows with the logarithm of the graph. Each step is
a stored table, so nothing is gathered anywhere and lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the smallest of its component."""
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node != root").distinct(), folder, "links-0")
    seen, step = None, 0
    while (state := _state(edges)) != seen and state[0]:
        seen, step = state, step + 1
        both = edges.union(edges.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.where("root > node").join(nearest, "node")
                 .select(F.col("root").alias("node"), F.col("m").alias("root")).distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = (large.join(smallest, "node").where("root != m")
                 .select(F.col("root").alias("node"), F.col("m").alias("root")).union(smallest))
        edges = stored(small.distinct(), folder, f"links-{step}")
    return edges
