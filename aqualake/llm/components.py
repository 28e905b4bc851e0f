"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.texts import stored


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, or the node itself if that is smaller."""
    return (links.groupBy("a").agg(F.min("b").alias("low"))
            .select("a", F.least("a", "low").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with a link.

    ``links`` has two columns of comparable ids; direction, repeats and links
    of a node to itself do not matter, and links with a null end are ignored.
    Each pass hangs every node on the smallest node around it: first larger
    neighbours, then smaller ones. Links never outnumber those of the start, and
    each pass is two joins on node ids, so no component is gathered anywhere.
    """
    left, right = links.columns
    now = stored(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                 .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
                 .distinct(), "components")
    while True:
        # Larger neighbours move to the smallest neighbour of the node.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(both.where("b > a").join(_lowest(both), "a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")
        # Smaller neighbours, and the node itself, move to the smallest of them.
        low = _lowest(large)
        small = stored(large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        if small.exceptAll(now).isEmpty() and small.count() == now.count():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        now = small
