"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.stored import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every node that has a link to another node; the
    component is its smallest node. Links with a null end are ignored.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Chains
    halve with each round, so rounds grow with the logarithm of the longest
    chain, and no step holds more links than the graph has. Each round is a
    stored table.
    """
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    edges, seen = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        seen = state
        edges = stored(_tie_smaller(_tie_larger(edges)), "links")


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        .distinct()
    )


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    return (
        edges.join(least, "hi").where("lo > least")
        .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .union(least)
        .distinct()
    )
