"""Publishing rows through Spark's Kafka sink (needs the ``spark-sql-kafka`` package)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtally.sources.kafka import kafka_write_options


def write_to_kafka(rows: DataFrame, bootstrap_servers: str) -> None:
    """Send published rows (topic, partition, key, value, headers) with acks from all replicas.

    The sink honours the ``partition`` column, so a routing rule chosen on the DataFrame decides the
    partition. Kafka assigns the offsets; reconcile them afterwards with the delivery report.
    """
    cols = [c for c in ("topic", "partition", "key", "value", "headers") if c in rows.columns]
    rows.select(*cols).write.format("kafka").options(**kafka_write_options(bootstrap_servers)).save()
