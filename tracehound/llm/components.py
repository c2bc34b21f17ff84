"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracehound.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it reaches.

    Each round points the larger neighbours of every node at its smallest neighbour, then the
    smaller ones too, until only stars are left. Both steps take the smallest neighbour with
    map-side combining and join it back to the links, so a node with very many links is never
    gathered in one task. Rounds are stored, which bounds lineage; their number grows with
    the logarithm of the longest chain.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def tidy(edges: DataFrame) -> DataFrame:
        """Links from larger to smaller nodes, each once."""
        return stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct(), "links")

    edges, before = tidy(links.select("a", "b")), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = tidy(edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(smallest(both), "a")
                     .select(F.col("larger").alias("a"), F.least("a", "least").alias("b")))
        edges = tidy(edges.join(smallest(edges), "a").select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))))
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionAll(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
