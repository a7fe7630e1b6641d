"""Connected components of a link table, in rounds of large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import output_dir, write_table


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m").toDF("a", "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column table ``links``.

    The component is the smallest node reachable over links in either
    direction.  Links from a node to itself and repeated links are ignored.
    The number of rounds grows with the logarithm of the largest component;
    each round is stored, so a lost executor costs one round at most.  A node
    with very many links is one pre-aggregated minimum and one join that
    adaptive execution can split.
    """
    spark = links.sparkSession
    links = write_table(links.toDF("a", "b").where("a <> b").distinct(), output_dir(spark, "links"))
    before = None
    while True:
        links = write_table(_small_star(_large_star(links)), output_dir(spark, "links"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component").union(
                links.select("b", "b").distinct().toDF("node", "component"))
        before = state
