"""Connected components of a graph given as links, by alternating stars.

Each round links every node to the smallest node next to it: first its larger
neighbours, then its smaller ones. The links end up as stars around the smallest
node of each component. All steps are joins and grouped minima, so no task
and not the driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large_star(links: DataFrame) -> DataFrame:
    """Link all larger neighbours of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link all smaller neighbours of a node, and the node itself, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    `links` has two columns of one comparable type. Nulls and links of a node to
    itself don't count.
    """
    current = links.toDF("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(sums) == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
        state = tuple(sums)
        current = small_star(large_star(current)).checkpoint()
