"""Option dictionaries for Spark's Kafka source and sink.

The same operators run on a Kafka stream when the ``spark-sql-kafka`` package is on the classpath:
``spark.readStream.format("kafka").options(**kafka_read_options(...)).load()`` yields the log columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

# Position sentinels understood by Spark's Kafka source in startingOffsets JSON.
EARLIEST = -2
LATEST = -1


def starting_offsets_json(positions: Mapping[str, Mapping[int, int]], partitions: Mapping[str, Iterable[int]]) -> str:
    """startingOffsets JSON naming every partition; partitions without a position start at earliest.

    Spark's Kafka source requires every partition of a subscribed topic to appear in the JSON.
    """
    out: dict[str, dict[str, int]] = {}
    for topic, parts in partitions.items():
        known = positions.get(topic, {})
        out[topic] = {str(p): int(known.get(p, EARLIEST)) for p in sorted(parts)}
    return json.dumps(out, sort_keys=True)


def assign_json(topic: str, partitions: Iterable[int]) -> str:
    """``assign`` option value that reads only the given partitions of one topic."""
    return json.dumps({topic: sorted(int(p) for p in partitions)})


def kafka_read_options(
    bootstrap_servers: str,
    topics: Iterable[str] | None = None,
    assign: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> dict[str, str]:
    """Reader options for one of the three start modes: latest, a group's position, explicit offsets.

    ``max_offsets_per_trigger`` is a total per micro-batch that Spark shares among partitions in
    proportion to their backlog; for a per-partition cap pass rate x interval x partitions.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if assign is not None:
        opts["assign"] = assign
    elif topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        raise ValueError("either topics or assign is required")
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    return opts


def kafka_write_options(bootstrap_servers: str, acks: str = "all", retries: int = 0) -> dict[str, str]:
    """Writer options: acknowledgement from all replicas and no retries, as the publisher requires."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": acks,
        "kafka.retries": str(int(retries)),
        "kafka.enable.idempotence": "false",
    }


def kafka_log_columns(raw):
    """Spark's Kafka source columns renamed to the log schema (``timestampType`` -> ``timestamp_type``)."""
    from pyspark.sql import functions as F

    return raw.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        "headers",
    )


def read_kafka_log_stream(spark, options: dict[str, str]):
    """A Kafka topic as a log stream with headers (needs the ``spark-sql-kafka`` package)."""
    raw = spark.readStream.format("kafka").options(**options).option("includeHeaders", "true").load()
    return kafka_log_columns(raw)
