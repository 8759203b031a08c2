"""Connected components of a large graph, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from membership_analytics.llm.batches import settled


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node with the smallest node that it can reach: columns ``node``, ``component``.

    Links are a pair of long columns; repeated, reversed and self links and nulls do no harm. Each
    turn points every node's larger neighbours, then its smaller ones, at the smallest node it sees,
    until nothing changes; the number of turns grows with the logarithm of the longest chain. The
    smallest neighbour is found by a partial aggregate and joined back, so a node with very many
    links is spread over tasks. Turns are checkpointed.
    """
    links = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m")).where("v > m").distinct()
    links, before = settled(links), None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select(F.col("m"), F.col("v")))
        least = both.groupBy("v").agg(F.min("m").alias("low")).select(F.col("v").alias("u"), F.least("v", "low").alias("low"))
        wide = both.select(F.col("v").alias("u"), F.col("m").alias("w")).where("w > u")
        links = wide.join(least, "u").select(F.col("w").alias("v"), F.col("low").alias("m")).where("v > m").distinct()
        least = links.groupBy("v").agg(F.min("m").alias("low"))
        lower = links.join(least, "v").select(F.col("m").alias("v"), F.col("low").alias("m")).where("v > m")
        links = settled(lower.union(least.select("v", F.col("low").alias("m"))).distinct())
    roots = links.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()
    return links.select(F.col("v").alias("node"), F.col("m").alias("component")).union(roots)


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first())
