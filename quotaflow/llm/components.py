"""Connected components of links between numbered things, by joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.session import store


def connected(links: DataFrame) -> DataFrame:
    """The component of everything that has a link, named by its smallest member: (id, component).

    ``links`` has columns a and b. Large-star and small-star steps point every node to ever smaller
    neighbours until each points to its component's smallest; the number of rounds grows with the
    logarithm of the component's size. The links of each round are stored.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Large star: every larger neighbour of a node is linked to the node's smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node's smaller neighbours, and the node itself, are linked to the smallest.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = store(small.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def roots(a, b) -> dict[int, int]:
    """Components of a few links inside one task: each node's smallest member."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (y := above.setdefault(x, x)) != x:
            above[x] = x = above[y]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        if x != y:
            above[max(x, y)] = min(x, y)
    return {x: root(x) for x in list(above)}
