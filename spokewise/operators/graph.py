"""Groups of connected things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that links lead to, as ``group``, for every node in the links ``a``, ``b``.

    In each pass a node takes the smallest group around it and then the group
    of that one, so even a long chain needs few passes. Link the members of a
    large set to one of them rather than to each other.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("group")))
    while True:
        around = both.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("group").alias("_least"))
        near = groups.join(around, "node").select("node", F.least("group", "_least").alias("_near"), "group")
        ahead = groups.select(F.col("node").alias("_near"), F.col("group").alias("_ahead"))
        found = materialize(near.join(ahead, "_near").select(
            "node", F.least("_near", "_ahead").alias("_new"), "group"))
        groups = found.select("node", F.col("_new").alias("group"))
        if found.where("_new < group").isEmpty():
            return groups
