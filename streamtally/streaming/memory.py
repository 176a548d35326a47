"""Which records a job has read, over all its micro-batches, restarts and checkpoints.

One bit per offset: a chunk of 32,768 offsets of a partition is a bitmap of 4 KB, which compresses to almost nothing once
the chunk is full. A copy that lands again, however late, is recognised, and a record that arrives late is still new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.records import KEY
from streamtally.sinks.versioned import VersionedTable

# What Spark's bitmap functions cover, and how many such chunks are rewritten together.
CHUNK, CHUNKS_PER_BUCKET = 32768, 16

_IS_SET = (
    f"getbit(cast(conv(hex(substring(read, cast(offset % {CHUNK} div 8 + 1 as int), 1)), 16, 10) as int), cast(offset % 8 as int)) = 1"
)


class RecordMemory:
    """The offsets read so far, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "topic string, partition int, chunk bigint, read binary"
        bucket = f"chunk div {CHUNKS_PER_BUCKET}"
        self.table = VersionedTable(spark, path, schema, ["topic", "partition", "chunk"], {"read": "bitmap_or_agg(read)"}, bucket)

    def unread(self, batch: DataFrame) -> DataFrame:
        """The records of ``batch`` that aren't remembered, each once. ``batch`` is read twice: persist it if it is costly."""
        columns = batch.columns
        chunked = batch.withColumn("chunk", F.expr(f"offset div {CHUNK}"))
        buckets = [r[0] for r in chunked.select(self.table.bucket.alias("bucket")).distinct().collect()]
        # One shuffle serves both the copies within the batch and the lookup; a chunk bounds what a task gets of a partition.
        once = chunked.repartition("topic", "partition", "chunk").dropDuplicates([*KEY, "chunk"])
        known = once.join(self.table.read(buckets), ["topic", "partition", "chunk"], "left")
        return known.where(F.expr(f"read is null or not {_IS_SET}")).select(*columns)

    def add(self, records: DataFrame, step: tuple[str, int]) -> None:
        """Remember ``records`` as read by this step (writer, number)."""
        chunked = records.select("topic", "partition", F.expr(f"offset div {CHUNK}").alias("chunk"), "offset")
        bitmaps = chunked.groupBy("topic", "partition", "chunk").agg(F.expr(f"bitmap_construct_agg(offset % {CHUNK})").alias("read"))
        self.table.merge(bitmaps, step)


def once_per_record(body: Callable[[DataFrame, int], None], memory_path: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body that hands ``body`` every record once, with the number under which to write its output.

    Numbers go on where the last remembered batch ended, whatever checkpoint it had. ``body`` runs again with the same
    records and number if the stream stopped before they were remembered, so it must replace what it wrote under that
    number. After a crash, restart the stream with the same checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        memory = RecordMemory(batch.sparkSession, memory_path)
        if memory.table.merged(checkpoint, batch_id):
            return
        batch = batch.persist()
        new = memory.unread(batch).persist()
        try:
            if not new.isEmpty():
                body(new, memory.table.version() + 1)
                memory.add(new, (checkpoint, batch_id))
        finally:
            new.unpersist()
            batch.unpersist()

    return write
