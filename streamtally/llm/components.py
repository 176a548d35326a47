"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b) that isn't the smallest of its component: id, component_id.

    Neighbours are attached to the smallest id around them, first the larger ones, then the smaller ones,
    until nothing moves; the number of rounds grows with the logarithm of the longest path.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id > to").distinct())
    before = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.withColumnRenamed("to", "component_id")
        before = now
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        larger = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        low = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(low, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).where("id > to")
        stars = cut_lineage(smaller.unionByName(low.select("id", F.col("least").alias("to"))).distinct())
