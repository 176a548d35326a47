"""Jobs over landed records: decoding, de-duplication, landing, scans, bounds, gaps and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import histories
from streamtally.operators import records as R
from streamtally.operators.compaction import CompactedLog
from streamtally.operators.search_index import MessageIndex
from streamtally.operators.sequence import previous_in_order, running_max_before
from streamtally.operators.sessions import activity_sessions, purchase_funnel
from streamtally.plans import common
from streamtally.plans.duck import floor_ts, utf8_repair
from streamtally.session import new_run_dir
from streamtally.sources.schemas import CLEAN_LOG_SCHEMA, LOG_SCHEMA
from streamtally.sources.tables import read_parquet_or_empty
from streamtally.sinks.tables import write_partitioned, write_text_lines

TEST_TOPIC = "test"
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "headers"]
LANDED_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "msg_id", "malformed"]


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row, repeats included, with key and value as text."""
    return R.decode_log(common.log(spark, base_dir))


DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", {utf8_repair('key')} AS key, {utf8_repair('value')} AS value, "timestamp"
FROM log_records
"""


def write_dedup_log(log: DataFrame, path: str) -> None:
    """Write the de-duplicated log as a table partitioned by topic."""
    write_partitioned(R.dedup_log(log), path, ["topic"])


def dedup_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) with the raw columns, written as a table by topic."""
    out = new_run_dir(spark, "dedup_log")
    write_dedup_log(common.log(spark, base_dir), out)
    return read_parquet_or_empty(spark, out, LOG_SCHEMA).select(*LOG_COLUMNS)


DEDUP_LOG_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type, headers FROM log_records
"""


def land_rows(log: DataFrame) -> DataFrame:
    """Clean rows: decoded, de-duplicated, with msg_id and malformed flag.

    One shuffle keyed by (topic, partition, offset chunk) removes landed copies and groups each
    partition's offsets, so each task writes few, large files per partition directory.
    """
    return R.chunked_records(log, *R.landed_columns()).drop("chunk")


def land_log(log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Land raw records into the clean log table, partitioned by topic and partition.

    Malformed records are also copied to a quarantine table. The write replaces the table, so a
    rerun over the same input leaves it unchanged. The quarantine copy is read back from the landed
    table, so the de-duplicating shuffle runs once.
    """
    spark = log.sparkSession
    write_partitioned(land_rows(log), table_path, ["topic", "partition"])
    landed = read_parquet_or_empty(spark, table_path, CLEAN_LOG_SCHEMA)
    write_partitioned(landed.where(F.col("malformed")), quarantine_path, ["topic", "partition"])


def land_message_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log: decoded, de-duplicated, with msg_id and a malformed flag."""
    out = new_run_dir(spark, "land_message_log")
    land_log(common.log(spark, base_dir), f"{out}/log", f"{out}/quarantine")
    return read_parquet_or_empty(spark, f"{out}/log", CLEAN_LOG_SCHEMA).select(*LANDED_COLUMNS)


LAND_MESSAGE_LOG_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type, headers FROM log_records),
m AS (SELECT *, list_filter(headers, lambda h: h.key = 'msg_id') AS mh FROM r)
SELECT topic, "partition", "offset", {utf8_repair('key')} AS key, {utf8_repair('value')} AS value, "timestamp", timestamp_type,
       CASE WHEN regexp_full_match({utf8_repair('mh[1].value')}, '[+-]?[0-9]+') THEN TRY_CAST({utf8_repair('mh[1].value')} AS BIGINT) END AS msg_id,
       (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS malformed
FROM m
"""


def partition_scan(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, partition: int = 1) -> DataFrame:
    """Only the assigned partition, in offset order, as decoded records."""
    return R.scan_partition(common.log(spark, base_dir), topic, partition)


PARTITION_SCAN_SQL = f"""
SELECT DISTINCT "offset", {utf8_repair('key')} AS key, {utf8_repair('value')} AS value, "timestamp"
FROM log_records WHERE topic = 'test' AND "partition" = 1
"""


def dump_partition(log: DataFrame, topic: str, partition: int, text_path: str | None = None) -> DataFrame:
    """Console-consumer lines of one partition; also written as text in offset order when a path is given."""
    lines = R.dump_lines(R.scan_partition(log, topic, partition))
    if text_path is not None:
        write_text_lines(lines, "line", "offset", text_path)
    return lines


def partition_dump(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, partition: int = 1) -> DataFrame:
    """Every record of partition 1 of topic test as ``offset = N, key = K, value = V``, in offset order."""
    out = new_run_dir(spark, "partition_dump")
    return dump_partition(common.log(spark, base_dir), topic, partition, f"{out}/lines")


PARTITION_DUMP_SQL = f"""
SELECT "offset", 'offset = ' || "offset" || ', key = ' || coalesce({utf8_repair('key')}, 'null') || ', value = ' || coalesce({utf8_repair('value')}, 'null') AS line
FROM (SELECT DISTINCT "offset", key, value FROM log_records WHERE topic = 'test' AND "partition" = 1)
"""


def partition_offset_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and end offsets, record counts and time range of every topic partition."""
    return R.partition_bounds(common.log(spark, base_dir))


PARTITION_OFFSET_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS smallest_offset, max("offset") + 1 AS end_offset, count(*) AS records,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records) GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition."""
    offs = R.chunked_records(common.log(spark, base_dir)).drop("chunk")
    p = previous_in_order(offs, ["topic", "partition"], "offset", ["offset"], R.OFFSET_CHUNK)
    gaps = p.where(F.col("has_prev") & (F.col("offset") > F.col("prev_offset") + 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        F.col("offset").alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def late_records(spark: SparkSession, base_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Records more than a minute earlier than some record before them in the same partition."""
    recs = R.chunked_records(common.log(spark, base_dir), "timestamp").drop("chunk")
    h = running_max_before(recs, ["topic", "partition"], "offset", "timestamp", R.OFFSET_CHUNK)
    lateness = F.unix_micros("high") - F.unix_micros("timestamp")
    return h.where(F.col("high").isNotNull() & (lateness > F.lit(tolerance_s * 1_000_000))).select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_us")
    )


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT topic, "partition", "offset", "timestamp", epoch_us(high) - epoch_us("timestamp") AS lateness_us
FROM h WHERE high IS NOT NULL AND epoch_us(high) - epoch_us("timestamp") > 60000000
"""


def partition_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and bytes per topic partition and minute, to size batch intervals and rate caps."""
    return R.throughput_per_minute(common.log(spark, base_dir))


PARTITION_THROUGHPUT_SQL = f"""
SELECT topic, "partition", {floor_ts('"timestamp"', 60)} AS minute_start, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes, count(*) / 60.0 AS per_second
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM log_records) GROUP BY ALL
"""


def key_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per message key within each topic, its share and the partitions holding it: hot keys."""
    return R.key_skew(common.log(spark, base_dir))


KEY_SKEW_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
k AS (SELECT topic, {utf8_repair('key')} AS key, count(*) AS records, count(DISTINCT "partition") AS partitions FROM r GROUP BY ALL)
SELECT topic, key, records, records / sum(records) OVER (PARTITION BY topic) AS share, partitions FROM k
"""


def message_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, records, repeated rows and the kinds of dirty bodies a word count meets."""
    return R.quality_audit(common.log(spark, base_dir))


MESSAGE_QUALITY_AUDIT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", any_value(value) AS value, any_value(key) AS key, count(*) AS copies
           FROM log_records GROUP BY ALL)
SELECT topic, count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE octet_length(value) > 0 AND regexp_full_match(hex(value), '(20)+')) AS blank_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS malformed_values,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       CAST(coalesce(max(octet_length(value)), 0) AS BIGINT) AS max_value_bytes
FROM r GROUP BY topic
"""


def retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that landed more than once (retried sends), found by their msg_id header."""
    return R.retry_duplicates(common.log(spark, base_dir))


RETRY_DUPLICATES_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", headers FROM log_records),
m AS (SELECT topic, "partition", "offset", {utf8_repair("list_filter(headers, lambda h: h.key = 'msg_id')[1].value")} AS t FROM r),
i AS (SELECT topic, "partition", "offset", TRY_CAST(t AS BIGINT) AS msg_id FROM m WHERE regexp_full_match(t, '[+-]?[0-9]+'))
SELECT topic, msg_id, count(*) AS landings, min("partition") AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       max("offset") FILTER (WHERE "partition" = (SELECT min("partition") FROM i i2 WHERE i2.topic = i.topic AND i2.msg_id = i.msg_id)) AS last_offset
FROM i WHERE msg_id IS NOT NULL GROUP BY topic, msg_id HAVING count(*) >= 2
"""


def key_activity_sessions(spark: SparkSession, base_dir: str, topic: str = "t-behavior", gap_s: int = 1800) -> DataFrame:
    """Each user's actions grouped into sessions ending after 30 minutes without activity."""
    return activity_sessions(common.log(spark, base_dir), topic, gap_s)


KEY_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM log_records
           WHERE topic = 't-behavior' AND key IS NOT NULL),
k AS (SELECT {utf8_repair('key')} AS k, "timestamp" AS ts, starts_with(hex(value), hex('purchase '::BLOB)) AS purchase FROM r),
g AS (SELECT *, lag(ts) OVER (PARTITION BY k ORDER BY ts) AS prev FROM k),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT k AS key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE purchase) AS purchases
FROM s GROUP BY k, sid
"""


def item_purchase_funnel(spark: SparkSession, base_dir: str, topic: str = "t-behavior") -> DataFrame:
    """For every item, how many users viewed it, then put it in the cart, then bought it."""
    return purchase_funnel(common.log(spark, base_dir), topic)


ITEM_PURCHASE_FUNNEL_SQL = f"""
WITH v AS (SELECT key, "timestamp" AS ts, list_filter(string_split({utf8_repair('value')}, ' '), lambda p: p <> '') AS p
           FROM log_records WHERE topic = 't-behavior' AND key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT key, ts, p[1] AS action, p[2] AS item FROM v WHERE len(p) >= 2),
carts AS (SELECT c.key, c.item, min(c.ts) AS ts FROM a c JOIN a v USING (key, item)
          WHERE c.action = 'add_cart' AND v.action = 'view' AND c.ts > v.ts GROUP BY ALL),
buys AS (SELECT DISTINCT b.key, b.item FROM a b JOIN carts c USING (key, item) WHERE b.action = 'purchase' AND b.ts > c.ts)
SELECT item, count(DISTINCT a.key) AS viewers, count(DISTINCT c.key) AS carters, count(DISTINCT b.key) AS buyers
FROM a LEFT JOIN carts c USING (key, item) LEFT JOIN buys b USING (key, item) WHERE action = 'view' GROUP BY item
"""


def compact_keyed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of every key, after merging the log into a compacted table."""
    table = CompactedLog(spark, new_run_dir(spark, "compact_keyed_log"))
    table.merge(common.log(spark, base_dir))
    return table.read().select("topic", "partition", "key", "offset", "value", "timestamp", "headers")


COMPACT_KEYED_LOG_SQL = """
WITH newest AS (SELECT topic, "partition", key, max("offset") AS "offset" FROM log_records WHERE key IS NOT NULL GROUP BY ALL)
SELECT DISTINCT topic, "partition", key, "offset", value, "timestamp", headers
FROM log_records JOIN newest USING (topic, "partition", key, "offset") WHERE value IS NOT NULL
"""


def user_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's messages from all topics, numbered in time order, written as a table that one user can be read from."""
    path = new_run_dir(spark, "user_histories")
    histories.write_histories(common.log(spark, base_dir), path)
    return histories.read_histories(spark, path)


USER_HISTORIES_SQL = f"""
WITH r AS (SELECT DISTINCT key, topic, "partition", "offset", "timestamp", value FROM log_records WHERE key IS NOT NULL)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY "timestamp", topic, "partition", "offset") AS seq,
       topic, "partition", "offset", "timestamp", {utf8_repair('value')} AS value
FROM r
"""


def message_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of a topic partition with the messages that contain it, from an index built over the log."""
    index = MessageIndex(spark, new_run_dir(spark, "message_search_index"))
    index.add(common.log(spark, base_dir))
    return index.words()
