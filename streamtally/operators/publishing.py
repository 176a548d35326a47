"""Routing, publishing and reconciling outgoing messages.

Publishing to a table appends rows to the log: each message gets the next offset of its target
partition. Numbering runs in bounded chunks of ``msg_id`` (see ``operators.sequence.number_in_order``),
so even when every message goes to one partition the work is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.headers import MSG_ID_HEADER, parse_decimal_long
from streamtally.functions.routing import constant_partition, key_hash_partition
from streamtally.functions.text import decode_utf8
from streamtally.operators.sequence import number_in_order

# msg_ids per numbering chunk when offsets are assigned.
MSG_CHUNK = 1 << 20


def encode_messages(outgoing: DataFrame) -> DataFrame:
    """Key and value strings to UTF-8 bytes; null stays null, "" gives empty bytes."""
    return outgoing.select(
        "msg_id", "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def route(outgoing: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per message and rule: msg_id, rule, partition."""
    parts = [outgoing.select("msg_id", F.lit(name).alias("rule"), rule.alias("partition")) for name, rule in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_rules(partitions: int = 6) -> dict[str, Column]:
    """The constant rule (everything to partition 0) and CRC-32 key hashing over ``partitions``."""
    return {"constant": constant_partition(0), "key_hash": key_hash_partition(F.col("key"), partitions)}


def publish(outgoing: DataFrame, log: DataFrame, rule: Column, timestamp: Column | None = None) -> DataFrame:
    """Rows to append to the log: each message at the next offsets of its (topic, routed partition).

    Within a target partition messages take consecutive offsets in msg_id order, starting one past the
    largest offset the log holds there (0 for a new partition). Every message gets a ``msg_id`` header
    so that its landing can be reconciled later.
    """
    routed = outgoing.withColumn("partition", rule).withColumn(
        "_chunk", F.floor(F.col("msg_id") / F.lit(MSG_CHUNK)).cast("bigint")
    )
    numbered = number_in_order(routed, ["topic", "partition"], ["msg_id"], ["_chunk"])
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    placed = numbered.join(ends, ["topic", "partition"], "left")
    header = F.array(
        F.struct(F.lit(MSG_ID_HEADER).alias("key"), F.col("msg_id").cast("string").cast("binary").alias("value"))
    )
    return placed.select(
        "msg_id",
        "topic",
        F.col("partition").cast("int").alias("partition"),
        (F.coalesce("next_offset", F.lit(0)) + F.col("seq")).cast("bigint").alias("offset"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        header.alias("headers"),
    )


def landings(log: DataFrame) -> DataFrame:
    """Every (topic, msg_id text, partition, offset) where a record carries a ``msg_id`` header."""
    h = log.select("topic", "partition", "offset", F.inline(F.filter("headers", lambda x: x["key"] == F.lit(MSG_ID_HEADER))))
    return h.select("topic", "partition", "offset", decode_utf8("value").alias("msg_text"))


def first_landings(log: DataFrame) -> DataFrame:
    """For every topic and msg_id text the smallest partition, then offset, that carries it: first_partition, first_offset."""
    land = landings(log).where(parse_decimal_long(F.col("msg_text")).isNotNull())
    # Smallest (partition, offset) in two hash aggregations with fixed-width buffers.
    per_part = land.groupBy("topic", "msg_text", "partition").agg(F.min("offset").alias("lo"))
    return per_part.groupBy("topic", "msg_text").agg(F.min("partition").alias("first_partition"), F.min_by("lo", "partition").alias("first_offset"))


def delivery_report(outgoing: DataFrame, log: DataFrame) -> DataFrame:
    """Where each outgoing message landed (smallest partition, then offset), or ``send Fail``.

    A landing matches when the header text is exactly the decimal text of msg_id. Landed copies do
    not matter because only the minimum landing is kept.
    """
    first = first_landings(log)
    out = outgoing.select("msg_id", "topic", F.col("msg_id").cast("string").alias("msg_text")).join(
        first, ["topic", "msg_text"], "left"
    )
    status = F.coalesce(
        F.concat(F.col("first_partition").cast("string"), F.lit("---"), F.col("first_offset").cast("string")),
        F.lit("send Fail"),
    )
    return out.select(
        "msg_id", F.col("first_partition").alias("partition"), F.col("first_offset").alias("offset"), status.alias("status")
    )
