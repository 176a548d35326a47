"""Moving a topic to another number of partitions, and its consumer groups' positions with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.routing import key_hash_partition
from streamtally.operators.offsets import current_positions
from streamtally.operators.records import OFFSET_CHUNK, distinct_records
from streamtally.operators.sequence import count_below, first_at_or_after, number_in_order, running_max_before


def new_places(log: DataFrame, topic: str, partitions: int, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Where every record of ``topic`` goes: partition and offset (old), new_partition and new_offset.

    Keyed records go by key hash, others by their old offset. New offsets count from 0 in order of the largest timestamp
    that the old partition had reached, then old partition and offset, so records of an old partition keep their order.
    Only the complete log gives lasting places: records that come later may belong before others.
    """
    t = log.where(F.col("topic") == F.lit(topic))
    target = key_hash_partition(F.col("key"), partitions, F.pmod(F.col("offset"), F.lit(partitions)).cast("int"))
    records = running_max_before(distinct_records(t, target.alias("new_partition"), "timestamp"), ["topic", "partition"], "offset", "timestamp", chunk)
    records = records.select("partition", "offset", "new_partition", F.greatest("timestamp", "high").alias("reach"))
    # Numbered within minutes, and those by chunks of offsets, as one timestamp far ahead gives all later records the same reach.
    records = records.withColumn("minute", F.date_trunc("minute", "reach")).withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)))
    within = number_in_order(records, ["new_partition", "minute"], ["offset"], ["reach", "partition", "chunk"]).withColumnRenamed("seq", "within")
    sizes = records.groupBy("new_partition", "minute").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("new_partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("new_partition", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = within.join(sizes, ["new_partition", "minute"])
    return placed.select("partition", "offset", "new_partition", (F.col("earlier") + F.col("within")).alias("new_offset"))


def moved_records(log: DataFrame, places: DataFrame, topic: str, new_topic: str) -> DataFrame:
    """The records of ``topic`` under their new topic, partition and offset; everything else unchanged."""
    bodies = log.where(F.col("topic") == F.lit(topic)).drop("topic").dropDuplicates(["partition", "offset"])
    moved = bodies.join(places, ["partition", "offset"])
    rest = [c for c in log.columns if c not in ("topic", "partition", "offset")]
    return moved.select(F.lit(new_topic).alias("topic"), F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), *rest)


def moved_positions(places: DataFrame, ledger: DataFrame, topic: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Where every group goes on in each new partition: group_id, partition, until_offset, and how many records it reads again.

    A group goes on at its first unread record, so it misses none. Records of an old partition keep their order, so it is
    enough to look up each group's old positions, not to judge every record for every group.
    """
    lane = ["partition", "new_partition"]
    positions = current_positions(ledger.where(F.col("topic") == F.lit(topic))).select("topic", "group_id", "partition", "until_offset")
    lanes = places.groupBy(*lane).agg(F.count("*").alias("n"))
    # One row per group, old and new partition.
    points = positions.select("topic", "group_id").distinct().join(lanes.select(F.lit(topic).alias("topic"), *lane), "topic")
    points = points.join(positions.drop("topic"), ["group_id", "partition"], "left").select("group_id", *lane, F.coalesce("until_offset", F.lit(0)).alias("pos"))
    unread = first_at_or_after(places, points, "new_offset", chunk, lane)
    totals = lanes.groupBy("new_partition").agg(F.sum("n").alias("n"))
    until = unread.groupBy("group_id", "new_partition").agg(F.min("new_offset").alias("first")).join(totals, "new_partition")
    until = until.select("group_id", "new_partition", F.coalesce("first", "n").alias("until_offset"))
    had_read = count_below(places, points, chunk, lane).select("group_id", *lane, F.col("below").alias("had_read"))
    ends = points.select("group_id", *lane).join(until, ["group_id", "new_partition"]).withColumnRenamed("until_offset", "pos")
    skipped = count_below(places.select(*lane, F.col("new_offset").alias("offset")), ends, chunk, lane).select("group_id", *lane, F.col("below").alias("skipped"))
    again = had_read.join(skipped, ["group_id", *lane]).groupBy("group_id", "new_partition").agg(F.sum(F.col("had_read") - F.col("skipped")).alias("reread"))
    joined = until.join(again, ["group_id", "new_partition"])
    return joined.select("group_id", F.col("new_partition").alias("partition"), "until_offset", "reread")
