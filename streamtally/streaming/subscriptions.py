"""One stream per subscription: each group reads its topic from its own start positions.

Groups advance independently: each has its own checkpoint. Inside a micro-batch the records of a
partition are cut into capped batches of at most ``rate x interval`` offsets, counted separately, so
no written batch exceeds the subscription's rate cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.words import explode_words
from streamtally.sinks.tables import overwrite_partitions
from streamtally.streaming.common import start_until_caught_up
from streamtally.streaming.memory import once_per_record


class CappedCountWriter:
    """foreachBatch body: word counts per capped batch of one subscription."""

    def __init__(self, out_dir: str, group_id: str):
        self.out_dir = out_dir
        self.group_id = group_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch's first offset per partition: one row per partition, so it is broadcast back.
        firsts = batch.groupBy("topic", "partition").agg(F.min("offset").alias("first"))
        capped = batch.join(F.broadcast(firsts), ["topic", "partition"]).withColumn(
            "capped_batch",
            F.when(F.col("cap").isNull(), F.lit(0))
            .otherwise(F.floor((F.col("offset") - F.col("first")) / F.col("cap")))
            .cast("bigint"),
        )
        texts = capped.select("capped_batch", decode_utf8("value").alias("text"))
        counts = explode_words(texts).groupBy("capped_batch", "word").agg(F.count(F.lit(1)).alias("count"))
        counts = counts.select(
            F.lit(self.group_id).alias("group_id"), F.lit(batch_id).cast("bigint").alias("micro_batch"), "capped_batch", "word", "count"
        )
        overwrite_partitions(counts, self.out_dir, ["group_id", "micro_batch"])


def start_subscription(stream: DataFrame, starts: DataFrame, out_dir: str, memory_path: str, checkpoint: str, group_id: str) -> StreamingQuery:
    """Start one group's stream; ``starts`` holds its topic, partitions, start_offset and cap settings.

    ``memory_path`` keeps which records the group has read.
    """
    cap = (F.col("max_rate_per_partition").cast("bigint") * F.col("interval_s").cast("bigint")).alias("cap")
    s = starts.select("topic", "partition", "start_offset", cap)
    joined = stream.join(F.broadcast(s), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    return start_until_caught_up(joined, checkpoint, once_per_record(CappedCountWriter(out_dir, group_id), memory_path, checkpoint))
