"""Resumable, rate-capped counting with an offset ledger, over a table or as a stream.

Every unread record gets ``batch_id = base + (offset - start) div cap``, so no batch reads more than ``cap`` offsets of
a partition; ``base`` follows the group's last commit. Counts are written first, each batch to its own partition; then
one file with the ledger rows of these batches appears at once. A crash between the two leaves counts without a ledger
row: readers trust only batches that the ledger holds, and the rerun replaces them.

A table is read from the ledger's positions on. A stream starts there too, but remembers every record it has read, so
records that arrive late, behind the position, still count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, space_split
from streamtally.operators.offsets import lookup_positions, next_commit_seq_by_topic
from streamtally.operators.records import distinct_records, offset_extent
from streamtally.operators.words import top_words
from streamtally.session import cut_lineage
from streamtally.sinks.tables import append_rows, overwrite_partitions
from streamtally.sources.schemas import LEDGER_SCHEMA
from streamtally.sources.tables import path_exists, read_parquet_or_empty
from streamtally.streaming.common import run_until_caught_up
from streamtally.streaming.memory import RecordMemory
from streamtally.streaming.wordcounts import PREVIEW_ROWS

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
# A batch's counts are spread over so many files.
FILES_PER_BATCH = 8
# At least so many capped batches are committed together.
BATCHES_PER_COMMIT = 16
COUNTS_SCHEMA = "word string, count bigint, batch_id bigint"
COMMITS_SCHEMA = "topic string, group_id string, partition int, until_offset bigint, commit_seq bigint"


def start_state(log: DataFrame, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Per partition of ``topic``: where the group resumes (``start``), the log's ``end_offset``, the group's ``position``
    and the next commit number (``base``). One row per partition, computed once at start-up.
    """
    t = log.where(F.col("topic") == F.lit(topic))
    ext = offset_extent(t)
    pos = lookup_positions(ledger, topic, group_id).withColumnRenamed("until_offset", "position")
    base = next_commit_seq_by_topic(ledger, topic, group_id).withColumnRenamed("commit_seq", "base")
    start = F.coalesce(F.greatest("position", "smallest_offset"), F.col("smallest_offset"))
    return ext.join(pos, "partition", "left").join(F.broadcast(base), "topic", "left").select(
        "topic", "partition", start.alias("start"), "end_offset", "position", F.coalesce("base", F.lit(0)).cast("bigint").alias("base")
    )


def capped_batches(log: DataFrame, state: DataFrame, topic: str, cap: int, *cols: str, only: Column | None = None) -> DataFrame:
    """Records of ``topic`` at or above their partition's start: key, ``cols``, ``position`` and their capped ``batch_id``.

    ``only`` picks some of them, by offset and the columns of ``state``.
    """
    t = log.where(F.col("topic") == F.lit(topic))
    recs = distinct_records(t, *cols).join(F.broadcast(state), ["topic", "partition"])
    recs = recs.where((F.col("offset") >= F.col("start")) & (F.lit(True) if only is None else only))
    batch = F.col("base") + F.floor((F.col("offset") - F.col("start")) / F.lit(cap)).cast("bigint")
    return recs.select("topic", "partition", "offset", *cols, "position", batch.alias("batch_id"))


def batch_counts(batches: DataFrame) -> DataFrame:
    """Word counts per capped batch.

    A null word with count 0 stands for records without words, so that every batch has a row and replaces
    what a crashed run may have written under its number.
    """
    texts = batches.select("batch_id", decode_utf8("value").alias("text"))
    words = texts.select("batch_id", F.explode_outer(space_split("text")).alias("word"))
    return words.groupBy("batch_id", "word").agg(F.count("word").alias("count"))


def batch_commits(batches: DataFrame, group_id: str) -> DataFrame:
    """One ledger row per batch and partition read: one past the largest offset read, but never behind the group's position."""
    until = F.greatest(F.max("offset") + 1, F.max("position"))
    return batches.groupBy("topic", "partition", "batch_id").agg(until.alias("until_offset")).select(
        "topic",
        F.lit(group_id).alias("group_id"),
        "partition",
        "until_offset",
        F.col("batch_id").alias("commit_seq"),
    )


def write_counts(batches: DataFrame, out_dir: str) -> None:
    """Write counts and preview of every capped batch, each to its own partition."""
    spread = F.pmod(F.xxhash64("word"), F.lit(FILES_PER_BATCH))
    counts = batch_counts(batches).repartition("batch_id", spread).persist()
    try:
        overwrite_partitions(counts, f"{out_dir}/counts", ["batch_id"])
        overwrite_partitions(top_words(counts.where("word is not null"), ["batch_id"], PREVIEW_ROWS), f"{out_dir}/preview", ["batch_id"])
    finally:
        counts.unpersist()


def append_commits(commits: DataFrame, path: str) -> None:
    """Append ledger rows in one file, one row per batch and partition: either all of them are in the ledger or none."""
    rows = commits.withColumn("committed_at", F.current_timestamp()).select(*LEDGER_COLUMNS)
    append_rows(rows.repartition(1).sortWithinPartitions("commit_seq", "partition"), path)


def run_resumable_count(
    spark: SparkSession, log: DataFrame, ledger: DataFrame, commits_path: str, out_dir: str, topic: str, group_id: str, cap: int
) -> None:
    """Count the group's unread records of a table in capped batches and commit them to the ledger.

    ``ledger`` is read once, at start-up; new commits are appended at ``commits_path`` (which may be
    the ledger table itself). A long backlog is committed in about ten parts, so a crash repeats at most a tenth of it.
    """
    state = cut_lineage(start_state(log, ledger, topic, group_id))
    furthest = F.max(F.ceil((F.col("end_offset") - F.col("start")) / F.lit(cap)))
    total, low, high = state.agg(furthest, F.min("start"), F.max("start")).first()
    total = total or 0
    at_once = max(BATCHES_PER_COMMIT, -(-total // 10))
    for first in range(0, total, at_once):
        place = F.floor((F.col("offset") - F.col("start")) / F.lit(cap))
        # These bounds reach the Parquet scan, which skips what lies before or behind this part in every partition.
        near = log.where((F.col("offset") >= low + first * cap) & (F.col("offset") < high + (first + at_once) * cap))
        part = lambda *cols: capped_batches(near, state, topic, cap, *cols, only=(place >= first) & (place < first + at_once))
        write_counts(part("value"), out_dir)
        append_commits(batch_commits(part(), group_id), commits_path)


class LedgerCountWriter:
    """foreachBatch body: count the records of a micro-batch that the group hasn't read, then commit them.

    Where the group stood when it started is saved under ``out_dir``, and so is every record read since. A replayed
    micro-batch, a copy that lands again and a new checkpoint (which reads the log from its start) find their records
    read; one that arrives late, even behind the group's position, is counted.

    Ledger rows are set aside before their records are remembered and appended after that, so a crash at any
    point leaves either unread records or rows that the next micro-batch, or the next start, appends.
    """

    def __init__(self, ledger_path: str, commits_path: str, out_dir: str, checkpoint: str, topic: str, group_id: str, cap: int):
        self.ledger_paths = sorted({ledger_path, commits_path})
        self.commits_path, self.out_dir, self.checkpoint = commits_path, out_dir, checkpoint
        self.topic, self.group_id, self.cap = topic, group_id, cap

    def _ledger(self, spark: SparkSession) -> DataFrame:
        return reduce(DataFrame.unionByName, [read_commits(spark, path) for path in self.ledger_paths])

    def _first_positions(self, spark: SparkSession) -> DataFrame:
        path = f"{self.out_dir}/started_at"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            lookup_positions(self._ledger(spark), self.topic, self.group_id).write.mode("append").parquet(path)
        return read_parquet_or_empty(spark, path, "partition int, until_offset bigint").groupBy("partition").agg(F.max("until_offset").alias("first"))

    def append_missing_commits(self, spark: SparkSession, number: int) -> None:
        """Append the ledger rows of micro-batch ``number``, whose records are remembered, unless the ledger has them."""
        aside = read_parquet_or_empty(spark, f"{self.out_dir}/commits", f"{COMMITS_SCHEMA}, micro_batch bigint").where(F.col("micro_batch") == number)
        missing = aside.drop("micro_batch").join(self._ledger(spark), ["topic", "group_id", "partition", "commit_seq"], "left_anti")
        if not missing.isEmpty():
            append_commits(missing, self.commits_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        memory = RecordMemory(spark, f"{self.out_dir}/read")
        number = memory.table.version() + 1
        self.append_missing_commits(spark, number - 1)
        if memory.table.merged(self.checkpoint, batch_id):
            return
        wanted = batch.where(F.col("topic") == F.lit(self.topic)).join(F.broadcast(self._first_positions(spark)), "partition", "left")
        wanted = wanted.where("first is null or offset >= first").drop("first").persist()
        new = memory.unread(wanted).persist()
        try:
            if not new.isEmpty():
                self._count(new, number)
                memory.add(new, (self.checkpoint, batch_id))
                self.append_missing_commits(spark, number)
        finally:
            new.unpersist()
            wanted.unpersist()

    def _count(self, new: DataFrame, number: int) -> None:
        # All of ``new`` is unread, so its batches start at its smallest offsets, behind the position or not.
        state = start_state(new, self._ledger(new.sparkSession), self.topic, self.group_id)
        smallest = offset_extent(new).select("partition", F.col("smallest_offset").alias("start"))
        state = cut_lineage(state.drop("start").join(smallest, "partition"))
        write_counts(capped_batches(new, state, self.topic, self.cap, "value"), self.out_dir)
        commits = batch_commits(capped_batches(new, state, self.topic, self.cap), self.group_id)
        overwrite_partitions(commits.withColumn("micro_batch", F.lit(number).cast("bigint")).repartition(1), f"{self.out_dir}/commits", ["micro_batch"])


def stream_from_ledger(
    stream: DataFrame, ledger_path: str, commits_path: str, out_dir: str, checkpoint: str, topic: str, group_id: str, cap: int
) -> None:
    """Count a stream from the group's ledger positions until caught up, committing after each batch's counts.

    ``commits_path`` may be the ledger itself; otherwise both are read for positions.
    """
    writer = LedgerCountWriter(ledger_path, commits_path, out_dir, checkpoint, topic, group_id, cap)
    run_until_caught_up(stream, checkpoint, writer)
    # The last micro-batch may have stopped just before its ledger rows; no later one would append them.
    writer.append_missing_commits(stream.sparkSession, RecordMemory(stream.sparkSession, f"{out_dir}/read").table.version())


def read_commits(spark: SparkSession, commits_path: str) -> DataFrame:
    """Ledger rows appended by the runner."""
    return read_parquet_or_empty(spark, commits_path, LEDGER_SCHEMA)


def committed_counts(spark: SparkSession, out_dir: str, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Counts of the batches the ledger records as committed for the group."""
    done = ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id))).select(
        F.col("commit_seq").alias("batch_id")
    ).distinct()
    counts = read_parquet_or_empty(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    return counts.where("word is not null").join(done, "batch_id", "left_semi").select("batch_id", "word", "count")
