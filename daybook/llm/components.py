"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.tables import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, root) for each node of the links; root is the smallest node reachable.

    Alternates two steps that hang neighbours onto smaller nodes until every component is a star. Each
    keeps the number of links, so a component of any size and shape stays distributed. Links with a
    NULL end and links from a node to itself are ignored. No links give no rows.
    """
    pair = F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = stage(links.where(F.col(a) != F.col(b)).select(pair.alias("p")).select("p.*").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        # Larger neighbours move to the least neighbour.
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        # Smaller neighbours, and the node itself, move to the least neighbour.
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(least)
        stars = stage(small.where("node != root").distinct())
    return stars.union(stars.select("root", "root").distinct())
