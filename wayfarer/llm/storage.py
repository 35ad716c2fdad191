"""Intermediate tables in the cluster's shared folder, and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wayfarer.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once under the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation, and the planner knows the table's size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(edges: DataFrame, name: str) -> DataFrame:
    """Group the nodes of an undirected graph: rows (node, group), where group
    is the smallest node of the connected component.

    ``edges`` has columns a and b. Alternates the large-star and small-star
    steps (Kiveris et al., 2014) until every node points at its smallest node.
    Neighbourhoods are reduced with partial minima, never gathered, so a node
    with very many edges is no bottleneck.
    """
    def star(links: DataFrame, smaller_only: bool) -> DataFrame:
        both = links if smaller_only else links.unionByName(
            links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        joined = both.join(least.select("a", F.least("a", "least").alias("m")), "a")
        if smaller_only:
            moved = joined.select(F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        else:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.where("a > b").distinct()

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), name)
    state = None
    while True:
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = stored(star(star(links, smaller_only=False), smaller_only=True), name)
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
