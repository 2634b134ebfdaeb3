"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import kept


def _hung_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step on links (u, v) with u > v.

    ``both_ways``: every node links its larger neighbours to its least one.
    Otherwise every node links its smaller neighbours, and itself, to the least.
    """
    near = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else links
    least = kept(near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u")), "least")
    joined = near.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if both_ways else joined
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not both_ways:
        out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") > F.col("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node, root.

    Alternates two star steps until nothing changes; the number of passes grows
    with the logarithm of the longest path. A node with very many links is
    pre-aggregated, and its join is split by adaptive execution. Links with a
    null end and links of a node to itself join nothing; nodes without a link
    to another node are not returned.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct()
    before = None
    while True:
        edges = kept(edges, "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")) \
                .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
        edges = _hung_on_least(kept(_hung_on_least(edges, True), "stars"), False)
