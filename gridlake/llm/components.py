"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct())


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("root"))
    below = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.unionByName(smallest.withColumnRenamed("root", "b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that its links reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``root``, one row per node that has a link to another one. Both
    steps of a round keep the graph connected and shorten its paths, so the
    number of rounds grows with the logarithm of the longest path. All work is in
    aggregates and joins, whose hot keys Spark combines before the shuffle or splits."""
    current = stored(links.select("a", "b").where("a != b").distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = stored(_to_smallest_below(_to_smallest_neighbour(current)))
