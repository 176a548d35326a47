"""Record-level operators over the landed log.

A record is one (topic, partition, offset). A broker can land the same record twice; the copies are
whole rows, so de-duplicating on any column set that includes the three key columns is exact. Every
operator projects the columns it needs (and derives small per-row features) *before* de-duplicating,
so the de-duplicating shuffle carries only those columns, and uses ``distinct`` so Spark keeps a hash
aggregate with a map-side partial pass rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.headers import msg_id_from_headers
from streamtally.functions.text import decode_utf8, is_malformed_utf8

KEY = ["topic", "partition", "offset"]

# Offsets per chunk when a per-partition computation is split into bounded tasks. A partition of any
# size becomes ceil(range / CHUNK) independent groups, so one hot partition never lands in one task.
OFFSET_CHUNK = 1 << 20


# Rows per task where bodies are split into words.
TEXTS_PER_TASK = 1 << 15


def dealt_by_size(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """``rows``, dealt by the columns ``by`` if ``count`` rows are too many for the session's shuffle partitions.

    The number of tasks then follows the number of rows, so that what one task holds in memory doesn't grow with the log.
    """
    tasks = -(-count // TEXTS_PER_TASK)
    return rows.repartition(tasks, *by) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def distinct_records(log: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per record with the key columns and ``cols`` (names or named expressions)."""
    return log.select(*KEY, *cols).distinct()


def chunked_records(log: DataFrame, *cols: str | Column, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """One row per record, hash-partitioned by (topic, partition, offset chunk).

    The single shuffle both removes landed copies and gathers each partition's offsets into bounded
    chunks, so a partitioned write produces few files per partition directory and no task holds more
    than one chunk's worth of a hot partition.
    """
    chunked = log.select(*KEY, *cols).withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("bigint"))
    return chunked.repartition("topic", "partition", "chunk").distinct()


def decode_records(df: DataFrame) -> DataFrame:
    """Key and value bytes to text; every other column unchanged."""
    out = df
    if "key" in df.columns:
        out = out.withColumn("key", decode_utf8("key"))
    if "value" in df.columns:
        out = out.withColumn("value", decode_utf8("value"))
    return out


def decode_log(log: DataFrame) -> DataFrame:
    """Every landed row, repeats included, with text key and value, position and time."""
    return log.select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp"
    )


def dedup_log(log: DataFrame) -> DataFrame:
    """Remove landed repeats: one row per (topic, partition, offset), raw columns kept."""
    return log.distinct().select(*log.columns)


def landed_columns() -> list[Column]:
    """The clean log's columns after the key: decoded key and value, time, msg_id, malformed flag."""
    return [
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp"),
        F.col("timestamp_type"),
        msg_id_from_headers("headers").alias("msg_id"),
        (is_malformed_utf8("key") | is_malformed_utf8("value")).alias("malformed"),
    ]


def scan_partition(log: DataFrame, topic: str, partition: int) -> DataFrame:
    """Decoded records of one assigned partition, in offset order.

    The topic and partition predicates reach the Parquet scan (row-group statistics, and directory
    pruning when the log is stored partitioned by topic and partition).
    """
    one = log.where((F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition)))
    recs = distinct_records(one, "key", "value", "timestamp")
    return decode_records(recs).select("offset", "key", "value", "timestamp").orderBy("offset")


def dump_lines(scanned: DataFrame) -> DataFrame:
    """Console-consumer lines: ``offset = N, key = K, value = V``; null prints as ``null``."""
    line = F.concat(
        F.lit("offset = "),
        F.col("offset").cast("string"),
        F.lit(", key = "),
        F.coalesce(F.col("key"), F.lit("null")),
        F.lit(", value = "),
        F.coalesce(F.col("value"), F.lit("null")),
    )
    return scanned.select("offset", line.alias("line"))


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per topic partition: smallest_offset, end_offset (largest + 1), records, first/last time."""
    recs = distinct_records(log, "timestamp")
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("smallest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def offset_extent(log: DataFrame) -> DataFrame:
    """Per topic partition: smallest_offset and end_offset. Copies do not change min or max."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("smallest_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def throughput_per_minute(log: DataFrame) -> DataFrame:
    """Records and value bytes per topic partition per UTC minute."""
    from streamtally.functions.timebuckets import floor_time

    recs = distinct_records(log, floor_time("timestamp", 60).alias("minute_start"), F.octet_length("value").alias("nbytes"))
    return recs.groupBy("topic", "partition", "minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("nbytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        (F.count(F.lit(1)) / F.lit(60.0)).alias("per_second"),
    )


def key_skew(log: DataFrame) -> DataFrame:
    """Records per decoded key within each topic, the key's share of the topic, partitions holding it.

    Two aggregations with map-side combining: a hot key collapses to one row per map task before
    any shuffle, so it never concentrates in one reducer.
    """
    recs = distinct_records(log, decode_utf8("key").alias("k"))
    per_part = recs.groupBy("topic", "k", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_part.groupBy("topic", "k").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions")
    )
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return per_key.join(totals, "topic").select(
        "topic",
        F.col("k").alias("key"),
        F.col("records").cast("bigint").alias("records"),
        (F.col("records") / F.col("topic_records")).alias("share"),
        F.col("partitions").cast("bigint").alias("partitions"),
    )


def quality_audit(log: DataFrame) -> DataFrame:
    """Per topic: records, repeated rows and the kinds of dirty bodies a word count meets."""
    v = F.col("value")
    n = F.octet_length(v)
    feats = log.select(
        *KEY,
        v.isNull().alias("null_value"),
        (n == 0).alias("empty_value"),
        ((n > 0) & (F.rtrim(v.cast("string")) == F.lit(""))).alias("blank_value"),
        (v.isNotNull() & ~F.is_valid_utf8(v.cast("string"))).alias("malformed_value"),
        F.col("key").isNull().alias("null_key"),
        n.alias("nbytes"),
    )
    per_record = feats.groupBy(*feats.columns).agg(F.count(F.lit(1)).alias("copies"))

    def flag(c: str) -> Column:
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return per_record.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        flag("null_value").alias("null_values"),
        flag("empty_value").alias("empty_values"),
        flag("blank_value").alias("blank_values"),
        flag("malformed_value").alias("malformed_values"),
        flag("null_key").alias("null_keys"),
        F.coalesce(F.max("nbytes"), F.lit(0)).cast("bigint").alias("max_value_bytes"),
    )


def retry_duplicates(log: DataFrame) -> DataFrame:
    """Messages carried by two or more records of a topic (a retried send), by their msg_id header."""
    recs = distinct_records(log, msg_id_from_headers("headers").alias("msg_id")).where(F.col("msg_id").isNotNull())
    per_part = recs.groupBy("topic", "msg_id", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    per_msg = per_part.groupBy("topic", "msg_id").agg(
        F.sum("n").cast("bigint").alias("landings"),
        F.min("partition").alias("first_partition"),
        F.min_by("lo", "partition").alias("first_offset"),
        F.min_by("hi", "partition").alias("last_offset"),
    )
    return per_msg.where(F.col("landings") >= 2)
