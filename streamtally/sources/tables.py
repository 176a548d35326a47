"""Readers for the Parquet form of each table, and the file-stream form of the log.

Every reader applies a fixed schema, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.sources.schemas import (
    CELLS_SCHEMA,
    LEDGER_SCHEMA,
    LOG_SCHEMA,
    OUTGOING_SCHEMA,
    SUBSCRIPTIONS_SCHEMA,
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed log with the fixed log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The offset ledger with its fixed schema."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The offset cells with their fixed schema."""
    return spark.read.schema(CELLS_SCHEMA).parquet(path)


def read_outgoing(spark: SparkSession, path: str) -> DataFrame:
    """Outgoing messages with their fixed schema."""
    return spark.read.schema(OUTGOING_SCHEMA).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Consumer settings with their fixed schema."""
    return spark.read.schema(SUBSCRIPTIONS_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a file stream of Parquet files with the fixed log schema (no inference).

    ``path`` may be a folder or a glob. Each file is read once per checkpoint; new files are picked up
    in modification-time order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("mergeSchema", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by a job, with a fixed schema; empty when the job has written nothing yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
