"""Connected components of a table of links, as repeated joins on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    node around it, until all components are stars.  The number of rounds grows with the
    logarithm of the longest chain, and links are only ever replaced, never multiplied.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "around")
        larger = staged(
            both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger"
        )
        below = staged(larger.groupBy("a").agg(F.min("b").alias("low")), "below")
        edges = staged(
            larger.join(below, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(below.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
