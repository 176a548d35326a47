"""Each user's messages from all topics as one history in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.operators.records import distinct_records
from streamtally.operators.sequence import number_in_order
from streamtally.sources.tables import read_parquet_or_empty

BUCKETS = 64
_COLUMNS = ["key", "seq", "topic", "partition", "offset", "timestamp", "value"]
_SCHEMA = "key binary, seq bigint, topic string, partition int, offset bigint, timestamp timestamp, value string"


def histories(log: DataFrame) -> DataFrame:
    """Every keyed record with its number, from 1, in its user's history: by timestamp, topic, partition, offset.

    Histories are numbered hour by hour, so a very busy user is spread over many tasks.
    """
    records = distinct_records(log.where("key is not null"), "key", "timestamp", decode_utf8("value").alias("value"))
    numbered = number_in_order(records.withColumn("hour", F.date_trunc("hour", "timestamp")), ["key"], ["timestamp", "topic", "partition", "offset"], ["hour"])
    return numbered.withColumn("seq", F.col("seq") + 1).select(*_COLUMNS)


def write_histories(log: DataFrame, path: str) -> None:
    """Write all histories so that one of them can be read alone: in folders by key hash, in order within files."""
    placed = histories(log).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)))
    # Stretches of a history lie in different files, so a busy user isn't written by one task.
    placed = placed.repartition("bucket", F.floor(F.col("seq") / F.lit(1 << 20))).sortWithinPartitions("bucket", "key", "seq")
    placed.write.mode("append").partitionBy("bucket").parquet(path)


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """All histories."""
    return read_parquet_or_empty(spark, path, f"{_SCHEMA}, bucket bigint").select(*_COLUMNS)


def read_history(spark: SparkSession, path: str, key: bytes) -> DataFrame:
    """One user's history in order. Only its folder is read, and there only the parts that can hold the key."""
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(key)), F.lit(BUCKETS))).first()[0]
    rows = read_parquet_or_empty(spark, path, f"{_SCHEMA}, bucket bigint")
    return rows.where((F.col("bucket") == bucket) & (F.col("key") == F.lit(key))).select(*_COLUMNS).orderBy("seq")
