"""Connected components of a link table, by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round points every neighbour of a node to the smallest node around it, first the
    larger neighbours and then the smaller ones, until only stars are left. Rounds are
    written to the shared run folder, so each starts from files. The smallest neighbour is
    an aggregate that combines before the shuffle, so a node with very many links is no
    hot group, and no component is ever gathered in one place.
    """
    spark = links.sparkSession
    path = run_dir(spark, "components")

    def written(edges: DataFrame, name: str) -> DataFrame:
        edges.where("a <> b").distinct().write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, step = None, 0
    while (now := state(edges)) != before:
        before, step = now, step + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(larger, f"{step}-larger")
        low = smallest(edges)
        smaller = edges.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.union(low.select("a", F.col("least").alias("b"))), f"{step}-smaller")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
