"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node
    of ``edges`` (columns a, b) that is not itself a root.

    Every round joins each node's larger neighbours to its smallest one, then
    the smaller ones to theirs, which unites trees like a union-find structure
    until all are stars. Rounds grow with the logarithm of the longest chain;
    each is written to the shared workspace, so a lost executor repeats one
    round at most."""
    def state(df: DataFrame) -> tuple:
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    now = state(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        rest = up.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(rest.union(low).distinct(), "links")
        before, now = now, state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
