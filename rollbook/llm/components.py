"""Connected components of a large link table, by alternating star contractions.

Each round hangs every neighbour of a node below the least node in its
neighbourhood: first the greater neighbours, then the others. The number of
rounds grows with the logarithm of the component size, links never gather in
one place, and a hot node's neighbours are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import checkpoint_dir


def least(pairs: DataFrame) -> DataFrame:
    """Least neighbour or self of each ``u``."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """The stars of ``edges`` whose ``u`` is always greater than ``v``."""
    low = least(edges)
    moved = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def settled(edges: DataFrame) -> bool:
    """Whether every ``u`` hangs below one node, which itself hangs below none."""
    ends = edges.select("u", F.lit(1).alias("below")).union(edges.select("v", F.lit(0)))
    counts = ends.groupBy("u").agg(F.sum("below").alias("below"), F.count("*").alias("n"))
    return counts.agg(F.count_if(F.expr("below > 0 and n > 1"))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (u, v) names; the component is its least node.

    Links to oneself and repeated links change nothing; no links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest("u", "v").cast("long").alias("u"), F.least("u", "v").cast("long").alias("v"))
    edges = pairs.where("u <> v").distinct().checkpoint()
    while not settled(edges):
        edges = small_star(large_star(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
