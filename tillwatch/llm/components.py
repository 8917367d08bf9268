"""Connected components of a graph of links, found by Spark in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import written


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link.

    Each round hangs the larger neighbours of a node on its smallest neighbour, and then the
    smaller ones too. That keeps components together and turns them into stars, in a number of
    rounds that grows with the logarithm of their size. Each round is written. No task needs
    all links of a node at once: minima are combined before the shuffle.
    """
    pairs = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct())
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(lowest.select("high", "least")).distinct()
        )
        after = written(small)
        changed = after.join(pairs, ["high", "low"], "left_anti").limit(1).count() or pairs.join(after, ["high", "low"], "left_anti").limit(1).count()
        pairs = after
        if not changed:
            break
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(pairs.select("low", "low")).distinct()
