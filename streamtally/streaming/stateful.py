"""Streaming jobs whose results carry over from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.headers import msg_id_from_headers
from streamtally.functions.routing import key_hash_partition
from streamtally.functions.text import decode_utf8
from streamtally.functions.timebuckets import floor_time, utc_day
from streamtally.operators.offsets import current_positions
from streamtally.operators.records import landed_columns
from streamtally.operators.sequence import number_in_order
from streamtally.operators.words import explode_words
from streamtally.sinks.tables import overwrite_partitions
from streamtally.sinks.versioned import VersionedTable
from streamtally.sources.schemas import LOG_SCHEMA
from streamtally.sources.tables import read_ledger, read_parquet_or_empty
from streamtally.streaming.common import continuing, run_until_caught_up
from streamtally.streaming.memory import once_per_record

MIRROR_SCHEMA = (
    "src_partition int, src_offset bigint, topic string, offset bigint, key binary, value binary, "
    "headers array<struct<key:string,value:binary>>, timestamp timestamp, partition int, micro_batch bigint"
)

# Offsets per numbering chunk when mirrored records get target offsets.
MIRROR_CHUNK = 1 << 20


def running_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Totals so far: word, total, last_batch_start (the latest interval in which the word occurred)."""
    combine = {"total": "sum(total)", "last_batch_start": "max(last_batch_start)"}
    return VersionedTable(spark, path, "word string, total bigint, last_batch_start timestamp", ["word"], combine)


def running_totals(stream: DataFrame, out_dir: str, checkpoint: str, topic: str, seconds: int = 6) -> None:
    """Word totals that carry across batches: each batch's counts are merged into the totals under ``out_dir``/totals."""

    def write(batch: DataFrame, number: int) -> None:
        texts = batch.select(floor_time("timestamp", seconds).alias("batch_start"), decode_utf8("value").alias("text"))
        words = explode_words(texts).select("word", F.lit(1).cast("bigint").alias("total"), F.col("batch_start").alias("last_batch_start"))
        running_totals_table(batch.sparkSession, f"{out_dir}/totals").merge(words, (checkpoint, number))

    run_until_caught_up(stream.where(F.col("topic") == F.lit(topic)), checkpoint, once_per_record(write, f"{out_dir}/read", checkpoint))


def windowed_counts(stream: DataFrame, out_dir: str, checkpoint: str, topic: str, seconds: int = 6, watermark: str = "10 minutes") -> None:
    """Event-time window counts with a watermark; records behind the watermark are dropped.

    Windows are written once the watermark passes their end. State is bounded by the watermark, so a stream started
    with a new checkpoint counts afresh; its windows are added to those that an earlier one wrote.

    State holds one row per open window and partition, with the window's records, each once. Their words are counted when
    the window is written, so that no word and no record needs a state row of its own.
    """
    s = stream.where(F.col("topic") == F.lit(topic)).withWatermark("timestamp", watermark)
    records = F.collect_set(F.struct("offset", decode_utf8("value").alias("text"))).alias("records")
    windows = s.groupBy(F.window("timestamp", f"{seconds} seconds"), "partition").agg(records)
    out = windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records.text")

    def write(batch: DataFrame, number: int) -> None:
        words = explode_words(batch.select("window_start", "window_end", F.explode("text").alias("text")))
        counts = words.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))
        overwrite_partitions(counts.withColumn("micro_batch", F.lit(number).cast("bigint")), f"{out_dir}/windows", ["micro_batch"])

    run_until_caught_up(out, checkpoint, continuing(write, checkpoint, f"{out_dir}/windows"))


def first_landings_table(spark: SparkSession, path: str) -> VersionedTable:
    """For every msg_id the smallest (partition, offset) that carries it."""
    return VersionedTable(spark, path, "msg_id bigint, first struct<partition:int,offset:bigint>", ["msg_id"], {"first": "min(first)"})


def first_landing_per_message(stream: DataFrame, out_dir: str, checkpoint: str, topic: str) -> None:
    """Keep the first landing of every msg_id in a table, and write records without a msg_id once each."""
    s = stream.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", msg_id_from_headers("headers").alias("msg_id"))

    def write(batch: DataFrame, number: int) -> None:
        ids = batch.where("msg_id is not null").select("msg_id", F.struct("partition", "offset").alias("first"))
        first_landings_table(batch.sparkSession, f"{out_dir}/ids").merge(ids, (checkpoint, number))
        plain = batch.where("msg_id is null").select("partition", "offset", "msg_id", F.lit(number).cast("bigint").alias("micro_batch"))
        overwrite_partitions(plain, f"{out_dir}/plain", ["micro_batch"])

    run_until_caught_up(s, checkpoint, once_per_record(write, f"{out_dir}/read", checkpoint))


def read_first_landings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records without msg_id plus the current first landing of every msg_id."""
    ids = first_landings_table(spark, f"{out_dir}/ids").read().select("first.partition", "first.offset", "msg_id")
    plain = read_parquet_or_empty(spark, f"{out_dir}/plain", "partition int, offset bigint, msg_id bigint")
    return ids.unionByName(plain.select("partition", "offset", "msg_id"))


class MirrorWriter:
    """foreachBatch body: route records to the mirror topic and give them gap-free target offsets.

    A batch numbers its records after the ends left by earlier batches (a small per-partition table
    written with each batch), so a replayed batch gets the same offsets and overwrites its output.
    """

    def __init__(self, out_dir: str, target_topic: str, partitions: int):
        self.out_dir = out_dir
        self.target_topic = target_topic
        self.partitions = partitions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = batch.select(
            F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
            key_hash_partition(F.col("key"), self.partitions, F.pmod(F.col("partition"), F.lit(self.partitions))).alias("partition"),
            "key",
            "value",
            "headers",
            "timestamp",
        ).withColumn("_chunk", F.floor(F.col("src_offset") / F.lit(MIRROR_CHUNK)).cast("bigint"))
        numbered = number_in_order(routed, ["partition"], ["src_partition", "src_offset"], ["src_partition", "_chunk"])
        ends_path = f"{self.out_dir}/ends"
        ends = read_parquet_or_empty(spark, ends_path, "partition int, end bigint, micro_batch bigint")
        ends = ends.where(F.col("micro_batch") < F.lit(batch_id)).groupBy("partition").agg(F.max("end").alias("base"))
        placed = numbered.join(F.broadcast(ends), "partition", "left").select(
            "src_partition",
            "src_offset",
            F.lit(self.target_topic).alias("topic"),
            "partition",
            (F.coalesce("base", F.lit(0)) + F.col("seq")).cast("bigint").alias("offset"),
            "key",
            "value",
            "headers",
            "timestamp",
            F.lit(batch_id).cast("bigint").alias("micro_batch"),
        )
        placed = placed.persist()
        try:
            overwrite_partitions(placed, f"{self.out_dir}/records", ["micro_batch"])
            new_ends = placed.groupBy("partition", "micro_batch").agg((F.max("offset") + 1).alias("end"))
            overwrite_partitions(new_ends, ends_path, ["micro_batch"])
        finally:
            placed.unpersist()


def mirror(stream: DataFrame, out_dir: str, checkpoint: str, topic: str, target_topic: str, partitions: int = 6) -> None:
    """Copy ``topic`` into ``target_topic`` with key-hash routing and gap-free offsets per partition."""
    writer = once_per_record(MirrorWriter(out_dir, target_topic, partitions), f"{out_dir}/read", checkpoint)
    run_until_caught_up(stream.where(F.col("topic") == F.lit(topic)), checkpoint, writer)


def lag_monitor(stream: DataFrame, ledger_path: str, out_dir: str, checkpoint: str) -> None:
    """Per micro-batch, how far each group's stored position trails the end seen so far.

    The end per partition is a streaming max kept in state (one row per partition); the ledger is
    re-read for every batch, so new commits show up while the stream runs.
    """
    ends = stream.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger = read_ledger(batch.sparkSession, ledger_path)
        pos = current_positions(ledger).select("topic", "group_id", "partition", F.col("until_offset").alias("position"))
        pairs = ledger.select("topic", "group_id").distinct()
        rows = batch.join(pairs, "topic").join(pos, ["topic", "group_id", "partition"], "left")
        rows = rows.select(
            F.lit(batch_id).cast("bigint").alias("micro_batch"),
            "topic",
            "group_id",
            "partition",
            "position",
            "end_offset",
            (F.col("end_offset") - F.col("position")).alias("offset_lag"),
        )
        overwrite_partitions(rows, f"{out_dir}/lag", ["micro_batch"])

    run_until_caught_up(ends, checkpoint, continuing(write, checkpoint, f"{out_dir}/lag"), output_mode="complete")


def reject_other_schemas(batch: DataFrame) -> None:
    """Fail if a file of the batch lacks a column of the log.

    Reads one footer per file in turn; ``max_files_per_trigger`` bounds how many a batch has.
    """
    for row in batch.select("file_path").distinct().toLocalIterator():
        missing = {f.name for f in LOG_SCHEMA.fields} - set(batch.sparkSession.read.parquet(row["file_path"]).columns)
        if missing:
            raise ValueError(f"{row['file_path']} has another schema: no {', '.join(sorted(missing))}")


def land_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Ingest landed files into the clean log table under ``out_dir``/log, partitioned by topic and partition.

    ``stream`` is a file stream. Every record lands once, however many files and streams bring it; a file without the
    log's columns stops the stream before anything of its batch lands.
    """

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.select("topic", "partition", "offset", *landed_columns(), F.lit(number).cast("bigint").alias("micro_batch"))
        overwrite_partitions(rows, f"{out_dir}/log", ["topic", "partition", "micro_batch"])

    land = once_per_record(write, f"{out_dir}/read", checkpoint)

    def checked(batch: DataFrame, batch_id: int) -> None:
        reject_other_schemas(batch)
        land(batch.drop("file_path"), batch_id)

    run_until_caught_up(stream.select("*", "_metadata.file_path"), checkpoint, checked)


def daily_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Totals per topic, UTC day and word. A day's words lie in 16 buckets of their own, so a merge rewrites only days it touches."""
    bucket = "unix_date(day) * 16 + pmod(xxhash64(topic, word), 16)"
    return VersionedTable(spark, path, "topic string, day date, word string, count bigint", ["topic", "day", "word"], {"count": "sum(count)"}, bucket)


def daily_totals(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge every micro-batch's counts into the daily totals table, at most once per batch."""

    def merge(batch: DataFrame, number: int) -> None:
        texts = batch.select("topic", utc_day("timestamp").alias("day"), decode_utf8("value").alias("text"))
        words = explode_words(texts).select("topic", "day", "word", F.lit(1).cast("bigint").alias("count"))
        daily_totals_table(batch.sparkSession, table).merge(words, (checkpoint, number))

    run_until_caught_up(stream, checkpoint, once_per_record(merge, f"{table}-read", checkpoint))
