"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, shuffles_freed


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there afterwards.

    The shuffle files that led to it are deleted at once.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(frame.sparkSession))
    with shuffles_freed(frame.sparkSession):
        return frame.select("*").checkpoint(eager=True)


def _pull(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link: root is the smallest node it can reach.

    `links` has the columns a and b. Rounds of large-star and small-star links
    repeat until nothing changes; their number grows with the logarithm of the
    longest path, and each node keeps about one link.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_pull(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.where("a <> b")
        low = _pull(down)
        small = (down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
        links = checkpointed(small.where("a <> b").distinct())
