"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.corpus import staged


def components(links: DataFrame) -> DataFrame:
    """Label nodes with the smallest node they can reach. ``links`` (a, b) are undirected, of a sortable type.

    Each round first ties every node's larger neighbours to its smallest one, then its smaller neighbours, so
    that components turn into stars in a logarithmic number of rounds. Neighbourhoods are reduced to their
    minimum before they meet the links again, so no node's neighbours gather in one task. Each round is written
    to the shared folder: lineage stays short and a lost executor costs one round at most.
    Returns (node, root), nodes without links being absent.
    """
    def nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first())

    links = staged(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    before = mark(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(nearest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        after = staged(large.join(small, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select(F.col("x.b").alias("a"), F.col("x.a").alias("b")).filter("a <> b").distinct(), "links")
        now = mark(after)
        if now == before:
            return after.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links, before = after, now
