"""Connected components of a link table, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Every end of the links (a, b) with the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: each node's larger neighbours are hung on its
    smallest neighbour, then its smaller ones are. That takes a number of rounds that grows with
    the logarithm of the longest chain, and a hub with millions of links is only ever a join key.
    Null ends and links of a node to itself are ignored.
    """
    links = saved(links.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.where("a <> low")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(larger.join(smallest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
