"""Connected components by alternating large-star and small-star steps.

Each step is a partial aggregation and a join, so a node with very many
neighbours is spread over tasks, and the number of steps grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``edges`` (columns ``a`` and ``b``, either way round) that is not itself
    the smallest of its component.  Edges with a null end are left out."""
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = stored(edges.filter("a <> b").select(low, high).distinct(), "links")
    state = None
    while True:
        both = links.select(F.col("low").alias("at"), F.col("high").alias("to")).union(links.select("high", "low"))
        nearest = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
        large = (both.filter("to > at").join(nearest, "at")
                 .select(F.col("least").alias("low"), F.col("to").alias("high")).distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        pairs = large.join(nearest, "high")
        small = pairs.select(F.col("least").alias("low"), "high").union(
            pairs.filter("low <> least").select("least", "low")).distinct()
        links = stored(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
