"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from streamtally.sources.tables import path_exists, read_log_stream, read_parquet_or_empty, table_path


def log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log files of a data folder (``log_records*.parquet``) as a file stream."""
    return read_log_stream(spark, table_path(base_dir, "log_records*"), max_files_per_trigger)


def first_output_number(spark: SparkSession, checkpoint: str, table: str) -> int:
    """The number under which a stream with this checkpoint writes its first micro-batch into ``table``.

    One past the largest number there when the checkpoint was new, saved beside the checkpoint, so that a
    stream started anew never overwrites what an earlier one wrote, and a replayed batch replaces itself.
    """
    saved = f"{checkpoint.rstrip('/')}-first-number"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        last = read_parquet_or_empty(spark, table, "micro_batch bigint").agg(F.max("micro_batch")).first()[0]
        number = F.lit(0 if last is None else last + 1).cast("bigint").alias("number")
        spark.range(1).select(number).write.mode("append").parquet(saved)
    return spark.read.parquet(saved).agg(F.min("number")).first()[0]


def continuing(body: Callable[[DataFrame, int], None], checkpoint: str, table: str) -> Callable[[DataFrame, int], None]:
    """``body`` with micro-batch numbers that go on after those already in ``table``."""
    first: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not first:
            first.append(first_output_number(batch.sparkSession, checkpoint, table))
        body(batch, first[0] + batch_id)

    return write


def start_until_caught_up(
    stream: DataFrame, checkpoint: str, body: Callable[[DataFrame, int], None] | None = None, **sink
) -> StreamingQuery:
    """Start a query that reads everything available now, then stops (``trigger(availableNow=True)``).

    With ``body`` the sink is ``foreachBatch``; otherwise ``sink`` holds ``format``, ``path``,
    ``partition_by`` and ``output_mode`` for a built-in sink.
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if body is not None:
        w = w.foreachBatch(body).outputMode(sink.get("output_mode", "append"))
    else:
        w = w.format(sink.get("format", "parquet")).outputMode(sink.get("output_mode", "append"))
        if sink.get("partition_by"):
            w = w.partitionBy(*sink["partition_by"])
        w = w.option("path", sink["path"])
    return w.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, body: Callable[[DataFrame, int], None] | None = None, **sink
) -> None:
    """Run a query over everything available now and wait for it to stop."""
    await_all([start_until_caught_up(stream, checkpoint, body, **sink)])
