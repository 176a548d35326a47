"""Compacting a log: only the newest message of every key stays, and a null value deletes its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.sinks.versioned import VersionedTable

_SCHEMA = (
    "topic string, partition int, key binary, offset bigint, value binary, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)
_NEWEST = {"offset": "max(offset)"} | {c: f"max_by({c}, offset)" for c in ("value", "timestamp", "headers")}


class CompactedLog:
    """A table with the newest message of every key of a topic partition, kept up by merging slices of the log.

    Deletions stay in the table as rows with a null value, so that an older message of the key that is merged later
    doesn't bring it back; ``read`` leaves them out. Slices may come in any order and more than once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, ["topic", "partition", "key"], _NEWEST)

    def merge(self, log: DataFrame) -> None:
        """Merge any part of the log. Records without a key are left out; an empty key is a key."""
        self.table.merge(log.where("key is not null").select("topic", "partition", "key", "offset", "value", "timestamp", "headers"))

    def read(self) -> DataFrame:
        return self.table.read().where("value is not null")
