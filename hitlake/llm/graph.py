"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node that isn't itself the smallest.

    ``links`` has two integer columns of any names; direction, repeats, nulls and self-links don't matter. Rounds of
    star contraction (each node's neighbours are linked to the smallest of them) leave one star for each component
    after a number of rounds that grows with the logarithm of its size. No list of neighbours is ever built, only
    minima, so a node with very many links needs no more memory than others.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((a != b)).distinct(), "links")
    while _unfinished(stars):
        both = stars.union(stars.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        outer = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = outer.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = materialize(inner.union(least).distinct(), "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _unfinished(stars: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or both a smaller and a larger one."""
    ends = stars.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(stars.select("low", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not counts.where("up > 1 or (up = 1 and down = 1)").isEmpty()
