"""Connected components of a graph that does not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _attach(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: links each node's larger (or smaller) neighbours to its smallest neighbour."""
    sides = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = stored(sides.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low")), "star-lows")
    joined = sides.join(low, "a")
    if larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("_low").alias("b")).unionByName(
            low.select("a", F.col("_low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links``.

    ``links`` has the node columns ``a`` and ``b``; repeated links, links in
    both directions and links of a node to itself are allowed.  Large and
    small star steps alternate until nothing changes, which takes few rounds
    even for long chains.  Each round's links are stored, so a lost executor
    costs one round at most.
    """
    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    seen = mark(links)
    while seen[0]:
        links = stored(_attach(_attach(links, larger=True), larger=False), "links")
        now = mark(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
