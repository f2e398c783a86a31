"""Connected components of a graph given as a table of edges."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the smallest of them and itself."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = edges.join(smallest, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.select("b", "least").union(smallest).toDF("a", "b").where("a > b")


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b), the smallest node that it is connected with: (node, root).

    Alternates between linking larger and smaller neighbours to the smallest one until every
    component is a star. Each round is stored, and no node's neighbours meet in one place.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        stars = stored(_to_smallest(_to_smallest(stars, True), False).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select("b").distinct()
            return stars.union(roots.select("b", "b")).toDF("node", "root")
        before = now
