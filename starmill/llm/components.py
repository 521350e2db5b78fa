"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import stored


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every
    node with a link. ``links`` has two integer columns ``a`` and ``b``.

    Two steps alternate until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    round shortens all paths, and only grouped minima are shuffled.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    state = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, F.col("a") == F.col("centre")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    known = links.join(least, F.col("a") == F.col("centre"))
    return known.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("centre", "least")).distinct()
