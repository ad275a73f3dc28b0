"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach.

    Returns node and component for every node with a link. Stars alternate:
    each node passes its smallest neighbour to the larger ones, then to the
    smaller ones, until nothing changes. The number of rounds grows with the
    logarithm of a component's size, and no step gathers the neighbours of a
    node. Each round is written to the shared checkpoint folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Edges (a above b) after each node hands on its smallest neighbour."""
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        low = F.least("a", "least")
        joined = both.join(least, "a")
        if large:
            return joined.where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()
        own = least.select("a", F.col("least").alias("b"))
        return (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionAll(own).distinct())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("mark")
    before, level = edges.agg(mark).first().mark, 0
    while before[0]:
        edges = stored(star(star(edges, True), False), f"round-{level}")
        now = edges.agg(mark).first().mark
        if now == before:
            break
        before, level = now, level + 1
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(roots.select("node", F.col("node").alias("component"))))
