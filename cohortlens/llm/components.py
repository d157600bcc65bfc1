"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node; a component is named by its smallest node.

    ``links`` has long columns ``a`` and ``b`` in any order. Each round points a
    node's larger neighbours, then its smaller ones, at the smallest neighbour,
    until only stars are left; the number of rounds grows with the logarithm of
    the longest chain. Minima are aggregated before they are joined back, so a
    node with very many neighbours is never gathered in one task. The smallest
    node itself has a row too. No links give no rows.
    """
    edges = materialize(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(_distinct(small.union(least.select("a", F.col("low").alias("b")))), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()
