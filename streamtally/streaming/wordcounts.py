"""Per-batch word counts from a stream: each micro-batch counted on its own, as a DStream count job does.

The count of a micro-batch is computed inside ``foreachBatch``, so counts reset every batch (a
streaming ``groupBy().count()`` would carry running totals instead). Each micro-batch writes its own
output partition with dynamic overwrite: a batch replayed after a failure replaces its earlier output
rather than adding to it. The final table is the per-interval sum over micro-batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.functions.timebuckets import floor_time
from streamtally.operators.words import explode_words, top_words
from streamtally.sinks.tables import overwrite_partitions
from streamtally.sources.tables import read_parquet_or_empty
from streamtally.streaming.common import run_until_caught_up
from streamtally.streaming.memory import once_per_record

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
COUNTS_SCHEMA = "batch_start timestamp, word string, count bigint, micro_batch bigint"


def interval_tokens(records: DataFrame, seconds: int) -> DataFrame:
    """Tokens of records with the start of their epoch-aligned interval as ``batch_start``."""
    texts = records.select(floor_time("timestamp", seconds).alias("batch_start"), decode_utf8("value").alias("text"))
    return explode_words(texts)


class IntervalCountWriter:
    """foreachBatch body: counts per interval and word, a ten-row preview of each interval, one partition per batch."""

    def __init__(self, out_dir: str, seconds: int, show_preview: bool = False):
        self.out_dir = out_dir
        self.seconds = seconds
        self.show_preview = show_preview

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = interval_tokens(batch, self.seconds).groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
        counts = counts.withColumn("micro_batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            overwrite_partitions(counts, f"{self.out_dir}/counts", ["micro_batch"])
            preview = top_words(counts, ["batch_start"], PREVIEW_ROWS).select("batch_start", "rank", "word", "count", "micro_batch")
            overwrite_partitions(preview, f"{self.out_dir}/preview", ["micro_batch"])
            if self.show_preview:
                for r in preview.orderBy("batch_start", "rank").toLocalIterator():
                    log.info("%s %d: %s %d", r.batch_start, r.rank, r.word, r["count"])
        finally:
            counts.unpersist()


def read_interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per interval and word over every finished micro-batch."""
    c = read_parquet_or_empty(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    return c.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def count_from_positions(
    stream: DataFrame,
    start_positions: DataFrame,
    out_dir: str,
    checkpoint: str,
    topic: str,
    seconds: int = 6,
    unknown_partitions: str = "all",
) -> None:
    """Count words per interval over records of ``topic`` at or above each partition's start offset.

    ``start_positions`` (topic, partition, start_offset) is read once when the query starts; it is
    one row per partition, so it is joined as a broadcast. ``unknown_partitions`` says what a
    partition without a start does: ``"all"`` counts all of it, ``"none"`` counts nothing (the
    consumer starts at its end).
    """
    s = stream.where(F.col("topic") == F.lit(topic))
    starts = F.broadcast(start_positions.select("topic", "partition", "start_offset"))
    how = "left" if unknown_partitions == "all" else "inner"
    s = s.join(starts, ["topic", "partition"], how).where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    )
    run_until_caught_up(s.drop("start_offset"), checkpoint, once_per_record(IntervalCountWriter(out_dir, seconds), f"{out_dir}/read", checkpoint))


def start_live_counts(
    stream: DataFrame,
    start_positions: DataFrame,
    out_dir: str,
    checkpoint: str,
    topic: str,
    seconds: int = 6,
    interval: str = "6 seconds",
):
    """The continuous form: a micro-batch every ``interval`` of processing time, until stopped.

    Returns the running ``StreamingQuery``; ``stop()`` it to end the job. Restarting with the same
    checkpoint resumes after the last finished batch.
    """
    s = stream.where(F.col("topic") == F.lit(topic))
    starts = F.broadcast(start_positions.select("topic", "partition", "start_offset"))
    s = s.join(starts, ["topic", "partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    )
    return (
        s.drop("start_offset")
        .writeStream.foreachBatch(once_per_record(IntervalCountWriter(out_dir, seconds, show_preview=True), f"{out_dir}/read", checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
