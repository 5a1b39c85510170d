"""Connected components of a table of links, by alternating large-star and small-star steps.

Every step is a partial aggregation and a join, so a vertex with a billion
links never meets in one task, and the number of steps grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id that can be reached) of every linked vertex but the smallest ones.

    ``links`` has two columns of integers in any order; nulls, loops and
    repeated links change nothing. A vertex that is the smallest of its
    component, or has no link, isn't listed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        # Large star: hang every larger neighbour of u on u's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: hang u and its smaller neighbours on the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
