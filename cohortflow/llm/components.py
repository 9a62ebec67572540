"""Connected components of links between records, by alternating stars.

Every round first links each node's larger neighbours to its smallest one,
then does the same with its smaller neighbours, until every node hangs
directly on the smallest id it can reach. Links are stored between rounds,
and neither links nor components are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest id reachable. Links to oneself, repeated
    links and links with a null end change nothing.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Roots are stored, so that both sides of each join are dealt anew and
        # Spark can split the rows of a node with very many neighbours.
        root = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("root")), "roots")
        larger = both.where("v > u").join(root, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        root = saved(larger.groupBy("u").agg(F.min("v").alias("root")), "roots")
        smaller = larger.join(root, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        edges = saved(smaller.union(root).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
