"""Recording how far streams have read, without code in their batch bodies."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from streamtally.sinks.tables import append_rows
from streamtally.sources.tables import read_parquet_or_empty

PROGRESS_SCHEMA = (
    "query string, query_id string, batch_id bigint, finished_at timestamp, source string, input_rows bigint, "
    "end_offset string, topic string, partition int, until_offset bigint"
)
_COLUMNS = [field.split()[0] for field in PROGRESS_SCHEMA.split(", ")]


def positions_in(end_offset: str | None) -> list[tuple[str | None, int | None, int | None]]:
    """Topic, partition and next offset of every partition that a source's end offset names, as Kafka's does.

    Other sources count something else, such as files: one entry without a position.
    """
    parsed = json.loads(end_offset) if end_offset else None
    if isinstance(parsed, dict) and parsed and all(isinstance(partitions, dict) for partitions in parsed.values()):
        return [(topic, int(p), until) for topic, partitions in parsed.items() for p, until in partitions.items()]
    return [(None, None, None)]


class ProgressRecorder(StreamingQueryListener):
    """Appends a row per finished micro-batch, source and partition to the table at ``path``.

    Add it with ``spark.streams.addListener``. It hears of a batch shortly after the batch is done. Only streams in ``queries``
    (their names) are recorded, all if it is None. Micro-batches without new data are left out.
    """

    def __init__(self, spark: SparkSession, path: str, queries: set[str] | None = None):
        self.spark, self.path, self.queries = spark, path, queries

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if not p.numInputRows or (self.queries is not None and p.name not in self.queries):
            return
        about = p.name, str(p.id), p.batchId, p.timestamp
        rows = [(*about, s.description, s.numInputRows, s.endOffset, *position) for s in p.sources for position in positions_in(s.endOffset)]
        found = self.spark.createDataFrame(rows, PROGRESS_SCHEMA.replace("timestamp,", "string,", 1))
        append_rows(found.withColumn("finished_at", F.to_timestamp("finished_at")).coalesce(1), self.path)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """The recorded micro-batches, each once: one that was reported again after a restart counts with its last report."""
    rows = read_parquet_or_empty(spark, path, PROGRESS_SCHEMA)
    key = ["query_id", "batch_id", "source", "topic", "partition"]
    rest = [c for c in _COLUMNS if c not in key]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "finished_at").alias("last"))
    return last.select(*key, "last.*").select(*_COLUMNS)
