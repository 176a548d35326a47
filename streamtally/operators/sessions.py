"""Sessions of user activity: a session ends after a gap of more than ``gap_s`` seconds.

Records are first reduced to one row per (key, minute) holding the minute's first and last time,
action count and purchases. Two records in the same minute are less than a minute apart, so for
gaps of a minute or more they always share a session, and the gap between consecutive minute rows
equals the gap between the records on either side. The per-key window then runs over at most one
row per active minute, however many records a hot key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.functions.timebuckets import floor_time
from streamtally.operators.records import distinct_records

PURCHASE_PREFIX = b"purchase "


def activity_sessions(log: DataFrame, topic: str, gap_s: int = 1800) -> DataFrame:
    """One row per key and session: key, session_start, session_end, actions, purchases."""
    if gap_s < 60:
        raise ValueError("sessions are built from minute summaries and need a gap of at least 60 s")
    t = log.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
    is_purchase = F.coalesce(F.startswith(F.col("value"), F.lit(PURCHASE_PREFIX)), F.lit(False))
    recs = distinct_records(t, decode_utf8("key").alias("k"), "timestamp", is_purchase.alias("purchase"))
    minutes = recs.groupBy("k", floor_time("timestamp", 60).alias("minute")).agg(
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.count(F.lit(1)).alias("actions"),
        F.sum(F.col("purchase").cast("int")).alias("purchases"),
    )
    w = Window.partitionBy("k").orderBy("minute")
    gap = F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(w))
    starts = minutes.withColumn("new", F.when(gap.isNull() | (gap > F.lit(gap_s * 1_000_000)), 1).otherwise(0))
    numbered = starts.withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("k", "sid").agg(
        F.min("lo").alias("session_start"),
        F.max("hi").alias("session_end"),
        F.sum("actions").cast("bigint").alias("actions"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    ).select(F.col("k").alias("key"), "session_start", "session_end", "actions", "purchases")


def purchase_funnel(log: DataFrame, topic: str) -> DataFrame:
    """Per item: users who viewed it, then put it in the cart, then bought it, each at a later time.

    A user's first view, first cart after it and last purchase decide. They come from two aggregations that
    combine per task and that landed copies don't change.
    """
    actions = log.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull() & F.col("value").isNotNull())
    parts = F.filter(F.split(decode_utf8("value"), " "), lambda p: p != "")
    named = actions.select("key", "timestamp", F.get(parts, F.lit(0)).alias("action"), F.get(parts, F.lit(1)).alias("item"))
    named = named.where(F.col("item").isNotNull() & F.col("action").isin("view", "add_cart", "purchase"))

    def times(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("timestamp"))

    views = named.groupBy("item", "key").agg(F.min(times("view")).alias("viewed")).where("viewed is not null")
    later = named.where("action != 'view'").join(views, ["item", "key"]).where("timestamp > viewed")
    carts = later.groupBy("item", "key").agg(F.min(times("add_cart")).alias("carted"), F.max(times("purchase")).alias("bought"))
    users = views.join(carts, ["item", "key"], "left")
    return users.groupBy("item").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count_if(F.col("bought") > F.col("carted")).alias("buyers")
    )
