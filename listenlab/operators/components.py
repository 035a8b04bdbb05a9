"""Connected components of a link table, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.session import fresh_path
from listenlab.sources.sinks import write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its
    smallest node.

    Alternates two steps that keep the components: every node passes its larger
    neighbours to its smallest one, then its smaller ones. The links end as stars around
    the smallest nodes, after about log(n) passes. Each pass is written, and the smallest
    neighbour is a combined aggregate, so a node with very many links costs no task more
    than its share. NULL ends and links from a node to itself are ignored; no links give
    no rows."""
    def written(pairs: DataFrame) -> DataFrame:
        return write_and_reload(pairs, fresh_path(links.sparkSession, "components"))

    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = (both.join(nearest, "a").where("b > a and b <> root")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = (larger.join(lowest, "a")
                   .select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
                   .distinct())
        following = written(smaller)
        if _summary(following) == _summary(stars):
            break
        stars = following
    return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        following.select("b", "b").distinct().toDF("node", "component"))


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
