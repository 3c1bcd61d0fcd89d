"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected to) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of rounds grows with the logarithm of the longest chain. A node
    with very many neighbours is only ever aggregated and joined, never held
    in one group. Each round is written, so later ones don't repeat it.
    """
    def toward_smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (node, other) become (other, smallest of node and its others)."""
        smallest = pairs.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("root"))
        return pairs.join(smallest, "node")

    def stars(df: DataFrame) -> DataFrame:
        both = df.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            df.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = (toward_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .where("node != other").distinct())
        small = toward_smallest(large)
        return (small.select(F.col("other").alias("a"), F.col("root").alias("b"))
                .union(small.select(F.col("node").alias("a"), F.col("root").alias("b")))
                .where("a != b").distinct())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = written(edges.where("a != b").select("a", "b").distinct(), "edges")
    before = mark(current)
    while before[0]:
        current = written(stars(current), "edges")
        now = mark(current)
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
