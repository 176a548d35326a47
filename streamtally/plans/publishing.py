"""Publishing jobs: encode, route, append to the log and reconcile deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.routing import constant_partition, key_hash_partition
from streamtally.operators import publishing as P
from streamtally.plans import common
from streamtally.plans.duck import utf8_repair
from streamtally.session import cut_lineage, new_run_dir
from streamtally.sinks.acknowledged import append_acknowledged
from streamtally.sinks.tables import append_rows
from streamtally.sources.schemas import LOG_SCHEMA
from streamtally.sources.tables import read_parquet_or_empty

HASH_PARTITIONS = 6
# Offsets per file when messages are sent with acknowledgements.
OFFSETS_PER_FILE = 1 << 16
PUBLISHED_SCHEMA = (
    "msg_id bigint, topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)
PUBLISHED_COLUMNS = ["msg_id", "topic", "partition", "offset", "key", "value", "timestamp", "headers"]


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing messages in wire form: key and value as UTF-8 bytes."""
    return P.encode_messages(common.outgoing(spark, base_dir))


ENCODE_MESSAGES_SQL = """
SELECT msg_id, topic, encode(key) AS key, encode(value) AS value FROM outgoing_messages
"""


def route_messages(spark: SparkSession, base_dir: str, partitions: int = HASH_PARTITIONS) -> DataFrame:
    """Each message's partition under the constant rule and under CRC-32 key hashing."""
    return P.route(common.outgoing(spark, base_dir), P.default_rules(partitions))


def _publish_job(spark: SparkSession, base_dir: str, rule, job: str) -> DataFrame:
    out = new_run_dir(spark, job)
    log = common.log(spark, base_dir)
    published = P.publish(common.outgoing(spark, base_dir), log, rule)
    append_rows(published, f"{out}/published", ["topic", "partition"])
    return read_parquet_or_empty(spark, f"{out}/published", PUBLISHED_SCHEMA).select(*PUBLISHED_COLUMNS)


def publish_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outgoing message appended to partition 0 of its topic after the partition's end."""
    return _publish_job(spark, base_dir, constant_partition(0), "publish_messages")


PUBLISH_SQL_TEMPLATE = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM log_records GROUP BY ALL),
m AS (SELECT *, {rule} AS "partition" FROM outgoing_messages)
SELECT m.msg_id, m.topic, m."partition",
       coalesce(e.next_offset, 0) + row_number() OVER (PARTITION BY m.topic, m."partition" ORDER BY m.msg_id) - 1 AS "offset",
       encode(m.key) AS key, encode(m.value) AS value,
       [{{'key': 'msg_id', 'value': encode(CAST(m.msg_id AS VARCHAR))}}] AS headers
FROM m LEFT JOIN ends e ON e.topic = m.topic AND e."partition" = m."partition"
"""
# Publish time is set when the job runs, so this query leaves out the timestamp column.
PUBLISH_MESSAGES_SQL = PUBLISH_SQL_TEMPLATE.format(rule="0")


def publish_routed_messages(spark: SparkSession, base_dir: str, partitions: int = HASH_PARTITIONS) -> DataFrame:
    """Every outgoing message appended to its key-hash partition after the partition's end."""
    rule = key_hash_partition(F.col("key"), partitions)
    return _publish_job(spark, base_dir, rule, "publish_routed_messages").drop("timestamp")


def delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each outgoing message landed, as ``partition---offset``, or ``send Fail``."""
    return P.delivery_report(common.outgoing(spark, base_dir), common.log(spark, base_dir))


DELIVERY_REPORT_SQL = f"""
WITH h AS (
  SELECT topic, "partition", "offset", unnest(list_filter(headers, lambda x: x.key = 'msg_id')) AS h FROM log_records
),
land AS (SELECT topic, "partition", "offset", {utf8_repair('h.value')} AS t FROM h),
first AS (
  SELECT topic, t, arg_min("partition", ("partition", "offset")) AS p, arg_min("offset", ("partition", "offset")) AS o
  FROM land GROUP BY ALL
)
SELECT m.msg_id, f.p AS "partition", f.o AS "offset",
       coalesce(CAST(f.p AS VARCHAR) || '---' || CAST(f.o AS VARCHAR), 'send Fail') AS status
FROM outgoing_messages m LEFT JOIN first f ON f.topic = m.topic AND f.t = CAST(m.msg_id AS VARCHAR)
"""


def deliver_missing(outgoing: DataFrame, log: DataFrame, log_path: str, acks_path: str, run: str) -> DataFrame:
    """Send the messages that ``log`` doesn't hold yet, and report every message's place.

    New records are appended under ``log_path``; ``log`` must include what earlier runs appended there, so a rerun, also
    after a crash, sends only what is still missing. A message counts as sent when the write acknowledged its file.
    Returns msg_id, topic, partition, offset, sent_now and status (``partition---offset`` or ``send Fail``).
    """
    known = outgoing.withColumn("msg_text", F.col("msg_id").cast("string")).join(P.first_landings(log), ["topic", "msg_text"], "left")
    known = cut_lineage(known.drop("msg_text"))
    missing = known.where("first_offset is null").select("msg_id", "topic", "key", "value")
    part = F.xxhash64("topic", "partition", F.floor(F.col("offset") / F.lit(OFFSETS_PER_FILE)))
    placed = cut_lineage(P.publish(missing, log, constant_partition(0)).withColumn("timestamp_type", F.lit(0)).withColumn("part", part))
    written = append_acknowledged(placed.select(*[f.name for f in LOG_SCHEMA.fields], "part"), log_path, acks_path, run)
    sent = placed.join(written.select("part"), "part").select("msg_id", F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))
    places = known.join(sent, "msg_id", "left").select(
        "msg_id",
        "topic",
        F.coalesce("first_partition", "new_partition").alias("partition"),
        F.coalesce("first_offset", "new_offset").alias("offset"),
        F.col("new_offset").isNotNull().alias("sent_now"),
    )
    place = F.concat(F.col("partition").cast("string"), F.lit("---"), F.col("offset").cast("string"))
    return places.withColumn("status", F.coalesce(place, F.lit("send Fail")))


def deliver_missing_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outgoing message's place in the log, after sending those that never landed."""
    out = new_run_dir(spark, "deliver_missing_messages")
    return deliver_missing(common.outgoing(spark, base_dir), common.log(spark, base_dir), f"{out}/log", f"{out}/acknowledgements", "run")


DELIVER_MISSING_MESSAGES_SQL = f"""
WITH h AS (
  SELECT topic, "partition", "offset", unnest(list_filter(headers, lambda x: x.key = 'msg_id')) AS h FROM log_records
),
land AS (SELECT topic, "partition", "offset", {utf8_repair('h.value')} AS t FROM h),
first AS (
  SELECT topic, t, arg_min("partition", ("partition", "offset")) AS p, arg_min("offset", ("partition", "offset")) AS o
  FROM land GROUP BY ALL
),
ends AS (SELECT topic, max("offset") + 1 AS next FROM log_records WHERE "partition" = 0 GROUP BY ALL),
m AS (
  SELECT m.msg_id, m.topic, f.p, f.o, coalesce(e.next, 0) + count(*) FILTER (WHERE f.o IS NULL) OVER (PARTITION BY m.topic ORDER BY m.msg_id) - 1 AS new
  FROM outgoing_messages m LEFT JOIN first f ON f.topic = m.topic AND f.t = CAST(m.msg_id AS VARCHAR) LEFT JOIN ends e ON e.topic = m.topic
)
SELECT msg_id, topic, coalesce(p, 0) AS "partition", coalesce(o, new) AS "offset", o IS NULL AS sent_now,
       CAST(coalesce(p, 0) AS VARCHAR) || '---' || CAST(coalesce(o, new) AS VARCHAR) AS status
FROM m
"""
