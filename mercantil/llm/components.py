"""Connected components of links between rows, for graphs with hubs and long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b): the smallest node it reaches.

    Each round links every node's larger neighbours to its smallest one,
    then does the same among the smaller neighbours, until only stars are left:
    a few rounds for hubs, a logarithmic number for chains.  A hub's rows are
    aggregated before the shuffle and its join can be split, so no task needs
    them all.
    """
    edges = checkpointed(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.where("b <> m").selectExpr("b AS a", "m AS b").union(least.selectExpr("a", "m AS b"))
        edges = checkpointed(small.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.selectExpr("a AS node", "b AS component").union(
        edges.selectExpr("b AS node", "b AS component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, by count and two hash sums."""
    return tuple(edges.agg(
        F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(20)))"), F.expr("bit_xor(xxhash64(b, a))")).first())
