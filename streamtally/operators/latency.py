"""How long records waited until a consumer group committed past them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timebuckets import floor_time
from streamtally.operators.offsets import COMMIT_CHUNK, SLOT
from streamtally.operators.records import OFFSET_CHUNK, distinct_records
from streamtally.operators.sequence import first_at_or_after, number_in_order, running_max_before
from streamtally.session import cut_lineage

# Waits are ranked within such stretches of time, so the waits of a busy hour are never sorted in one task.
_STRETCH_US = 60_000_000


def advances(ledger: DataFrame, chunk: int = COMMIT_CHUNK) -> DataFrame:
    """The commits that took a group further than any before: topic, group_id, partition, offset (the last one consumed), committed_at.

    Commits count in order of ``commit_seq``, then ``committed_at``. Rewinds and repeated commits advance nothing.
    """
    commits = ledger.select(*SLOT, "commit_seq", "committed_at", "until_offset").distinct()
    commits = commits.withColumn("part", F.floor(F.col("commit_seq") / F.lit(chunk)))
    ordered = number_in_order(commits, SLOT, ["commit_seq", "committed_at", "until_offset"], ["part"])
    before = running_max_before(ordered, SLOT, "seq", "until_offset", chunk)
    further = before.where("high is null or until_offset > high")
    return further.select(*SLOT, (F.col("until_offset") - 1).alias("offset"), "committed_at")


def quantiles(counted: DataFrame, keys: list[str], column: str, percents: list[int]) -> DataFrame:
    """Exact quantiles per key as columns ``p<percent>``: the smallest value that so many per cent of the values don't exceed.

    ``counted`` has each key's values once, with their number ``n``. Sums per stretch of values say in which stretch each
    quantile lies; only the values there are ranked.
    """
    counted = counted.withColumn("stretch", F.floor(F.col(column) / F.lit(_STRETCH_US)))
    by_stretch = counted.groupBy(*keys, "stretch").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy(*keys).orderBy("stretch")
    by_stretch = by_stretch.withColumn("through", F.sum("n").over(so_far)).withColumn("all", F.sum("n").over(Window.partitionBy(*keys)))
    wanted = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(all * {p} + 99) div 100").alias("place")) for p in percents]))
    wanted = by_stretch.select(*keys, "stretch", "n", "through", wanted.alias("q")).where("q.place <= through and q.place > through - n")
    wanted = wanted.select(*keys, "stretch", "q.percent", F.expr("q.place - through + n").alias("place"))
    near = counted.join(wanted.select(*keys, "stretch").distinct(), [*keys, "stretch"], "left_semi")
    near = near.withColumn("through", F.sum("n").over(Window.partitionBy(*keys, "stretch").orderBy(column)))
    found = near.join(wanted, [*keys, "stretch"]).where("place <= through and place > through - n")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("percent") == p, F.col(column))).alias(f"p{p}") for p in percents])


def consumption_latency(log: DataFrame, ledger: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per topic, group and hour of record time: records, how many the group consumed, and how long those waited, in microseconds.

    The first commit past a record consumed it. Every group with ledger rows for a topic is judged on all its records.
    """
    records = distinct_records(log, "timestamp").withColumnRenamed("offset", "pos")
    points = records.join(ledger.select("topic", "group_id").distinct(), "topic")
    key = ["topic", "partition", "group_id"]
    at = first_at_or_after(advances(ledger), points.select(*key, "pos", "timestamp"), "committed_at", chunk, key)
    wait = F.unix_micros("committed_at") - F.unix_micros("timestamp")
    hour = ["topic", "group_id", "hour_start"]
    waits = at.select("topic", "group_id", floor_time("timestamp", 3600).alias("hour_start"), wait.alias("wait"))
    waits = cut_lineage(waits.groupBy(*hour, "wait").agg(F.count("*").alias("n")))
    consumed = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0))
    totals = waits.groupBy(*hour).agg(F.sum("n").alias("records"), consumed.alias("consumed"), F.max("wait").alias("max_us"))
    placed = quantiles(waits.where("wait is not null"), hour, "wait", [50, 95])
    return totals.join(placed, hour, "left").select(*hour, "records", "consumed", F.col("p50").alias("p50_us"), F.col("p95").alias("p95_us"), "max_us")
