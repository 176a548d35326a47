"""Consumer positions: the ledger, the wide-column cell layout, lag and audits.

The ledger is append-only. A group's position in a partition is the ``until_offset`` of its winning
commit: largest ``commit_seq``, then latest ``committed_at``, then largest ``until_offset``. The latest
commit wins even when it moved the position backwards (a rewind), so the largest offset is never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.functions.timebuckets import floor_millis, floor_time
from streamtally.session import cut_lineage
from streamtally.operators.records import OFFSET_CHUNK, distinct_records
from streamtally.operators.sequence import count_below, first_at_or_after, previous_in_order, running_sum_through

PAIR = ["topic", "group_id"]
SLOT = ["topic", "group_id", "partition"]
OFFSET_FAMILY = "offset"

# Commits per chunk when a group's commit history is ordered (see operators.sequence).
COMMIT_CHUNK = 1 << 16


def current_positions(ledger: DataFrame) -> DataFrame:
    """One row per (topic, group_id, partition): until_offset, commit_seq, committed_at of the winner."""
    best = ledger.groupBy(*SLOT).agg(F.max(F.struct("commit_seq", "committed_at", "until_offset")).alias("w"))
    return best.select(
        *SLOT,
        F.col("w.until_offset").alias("until_offset"),
        F.col("w.commit_seq").alias("commit_seq"),
        F.col("w.committed_at").alias("committed_at"),
    )


def lookup_positions(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Current positions of one topic and group (exact match), as the job reads them at start-up."""
    pair = ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
    return current_positions(pair).select("partition", "until_offset")


def collapse_commits(ledger: DataFrame) -> DataFrame:
    """One commit per (topic, group_id, partition, commit_seq): latest committed_at, then largest offset."""
    best = ledger.groupBy(*SLOT, "commit_seq").agg(F.max(F.struct("committed_at", "until_offset")).alias("w"))
    return best.select(
        *SLOT, "commit_seq", F.col("w.until_offset").alias("until_offset"), F.col("w.committed_at").alias("committed_at")
    )


def commits_with_previous(ledger: DataFrame) -> DataFrame:
    """Collapsed commits with ``prev_until_offset`` and ``has_prev`` in commit_seq order per slot."""
    return previous_in_order(collapse_commits(ledger), SLOT, "commit_seq", ["until_offset"], COMMIT_CHUNK)


def rewinds(ledger: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards in a partition."""
    c = commits_with_previous(ledger)
    return c.where(F.col("has_prev") & (F.col("until_offset") < F.col("prev_until_offset"))).select(
        *SLOT, "commit_seq", F.col("prev_until_offset").alias("previous_until"), "until_offset"
    )


def progress_per_hour(ledger: DataFrame) -> DataFrame:
    """Per group and UTC hour of commit time: commits and offsets advanced (negative moves count 0)."""
    c = commits_with_previous(ledger)
    advance = F.when(
        F.col("has_prev") & (F.col("until_offset") > F.col("prev_until_offset")),
        F.col("until_offset") - F.col("prev_until_offset"),
    ).otherwise(F.lit(0))
    return (
        c.select(*PAIR, floor_time("committed_at", 3600).alias("hour_start"), advance.alias("advance"))
        .groupBy(*PAIR, "hour_start")
        .agg(F.count(F.lit(1)).alias("commits"), F.sum("advance").cast("bigint").alias("offsets_advanced"))
    )


def export_cells(ledger: DataFrame) -> DataFrame:
    """Current positions as cells: row ``topic:group_id``, family ``offset``, qualifier = partition."""
    p = current_positions(ledger)
    return p.select(
        F.concat(F.col("topic"), F.lit(":"), F.col("group_id")).alias("row_key"),
        F.lit(OFFSET_FAMILY).alias("family"),
        F.col("partition").cast("string").alias("qualifier"),
        F.col("until_offset").cast("string").alias("value"),
        floor_millis("committed_at").alias("version"),
    )


def _plain_int(text: Column, kind: str) -> Column:
    """Strict decimal parse: optional sign and digits only, within the range of ``kind``."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))


def import_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells to positions, plus the row keys rejected with a reason.

    Cells outside family ``offset`` are skipped before parsing. Per row key and qualifier only the
    newest version counts. A row key with any unparsable current cell yields no positions. The row key
    splits at its first ``:`` into topic and group_id.
    """
    cur = (
        cells.where(F.col("family") == F.lit(OFFSET_FAMILY))
        .groupBy("row_key", "qualifier")
        .agg(F.max(F.struct("version", "value")).alias("w"))
        .select("row_key", "qualifier", F.col("w.value").alias("value"), F.col("w.version").alias("version"))
    )
    sep = F.instr(F.col("row_key"), ":")
    parsed = cur.select(
        "row_key",
        "qualifier",
        "value",
        "version",
        F.when(sep > 0, F.substring_index(F.col("row_key"), ":", 1)).alias("topic"),
        F.when(sep > 0, F.expr("substring(row_key, instr(row_key, ':') + 1)")).alias("group_id"),
        _plain_int(F.col("qualifier"), "int").alias("partition"),
        _plain_int(F.col("value"), "bigint").alias("until_offset"),
    )
    reason = (
        F.when(F.col("topic").isNull(), F.lit("row key has no ':'"))
        .when(F.col("partition").isNull(), F.concat(F.lit("qualifier is not a partition number: "), F.col("qualifier")))
        .when(F.col("until_offset").isNull(), F.concat(F.lit("value is not an offset: "), F.col("value")))
    )
    checked = parsed.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).groupBy("row_key").agg(
        F.min("reason").alias("reason"), F.count(F.lit(1)).alias("bad_cells")
    )
    good = checked.join(rejected.select("row_key"), "row_key", "left_anti")
    # Qualifiers such as 1 and 01 name the same partition: its newest cell counts.
    newest = good.groupBy(*SLOT).agg(F.max(F.struct("version", "until_offset")).alias("w"))
    return newest.select(*SLOT, F.col("w.until_offset").alias("until_offset")), rejected


def clamp(pos: Column, lo: Column, hi: Column) -> Column:
    """Bound ``pos`` to [lo, hi]."""
    return F.least(F.greatest(pos, lo), hi)


def consumer_lag(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """For each ledger group and each partition of its topic: position, end, offset and record lag.

    Extent and record totals come from one aggregation over the distinct records, so the log's
    offset columns feed one de-duplication shared by the totals and the position counts.
    """
    recs = distinct_records(log)
    extent = recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("smallest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    pairs = ledger.select(*PAIR).distinct()
    slots = pairs.join(extent, "topic")
    pos = current_positions(ledger).select(*SLOT, F.col("until_offset").alias("position"))
    slots = slots.join(pos, SLOT, "left")
    start = F.coalesce(clamp(F.col("position"), F.col("smallest_offset"), F.col("end_offset")), F.col("smallest_offset"))
    slots = slots.withColumn("pos", start)
    below = count_below(recs, slots.select("topic", "partition", "pos", "group_id"), OFFSET_CHUNK)
    out = slots.join(below, ["topic", "partition", "group_id", "pos"])
    return out.select(
        *SLOT,
        "position",
        "end_offset",
        (F.col("end_offset") - F.col("pos")).alias("offset_lag"),
        (F.col("records") - F.col("below")).alias("record_lag"),
    )


def stale_positions(ledger: DataFrame, extent: DataFrame) -> DataFrame:
    """Current positions below a partition's first offset or past its end."""
    p = current_positions(ledger).join(extent, ["topic", "partition"])
    state = (
        F.when(F.col("until_offset") < F.col("smallest_offset"), F.lit("below_start"))
        .when(F.col("until_offset") > F.col("end_offset"), F.lit("beyond_end"))
    )
    return p.select(*SLOT, "until_offset", "smallest_offset", "end_offset", state.alias("state")).where(
        F.col("state").isNotNull()
    )


def start_positions(subscriptions: DataFrame, ledger: DataFrame, extent: DataFrame) -> DataFrame:
    """Where each subscription starts every partition of its topic when it has no checkpoint."""
    slots = subscriptions.join(extent, "topic")
    pos = current_positions(ledger).select(*SLOT, F.col("until_offset").alias("stored"))
    slots = slots.join(pos, SLOT, "left")
    stored = F.coalesce(clamp(F.col("stored"), F.col("smallest_offset"), F.col("end_offset")), F.col("smallest_offset"))
    start = (
        F.when(F.col("start_from") == F.lit("earliest"), F.col("smallest_offset"))
        .when(F.col("start_from") == F.lit("latest"), F.col("end_offset"))
        .when(F.col("start_from") == F.lit("stored"), stored)
    )
    return slots.select("*", start.alias("start_offset"))


def catch_up_plan(subscriptions: DataFrame, ledger: DataFrame, extent: DataFrame) -> DataFrame:
    """Batches and seconds each stored-position subscription needs per partition to reach the end."""
    s = start_positions(subscriptions.where(F.col("start_from") == F.lit("stored")), ledger, extent)
    backlog = F.col("end_offset") - F.col("start_offset")
    cap = F.col("max_rate_per_partition").cast("bigint") * F.col("interval_s").cast("bigint")
    batches = F.when(cap.isNull(), F.when(backlog > 0, F.lit(1)).otherwise(F.lit(0))).otherwise(
        F.ceil(backlog / cap)
    ).cast("bigint")
    return s.select(
        "group_id",
        "topic",
        "partition",
        "start_offset",
        "end_offset",
        backlog.alias("backlog"),
        batches.alias("batches"),
        (batches * F.col("interval_s")).cast("bigint").alias("seconds"),
    )


def rewind_to_time(log: DataFrame, ledger: DataFrame, topic: str, group_id: str, at: str) -> DataFrame:
    """New commits moving a group to the first record at or after ``at`` in every partition.

    Partitions with no such record move to their end. All rows share one commit_seq, one past the
    pair's largest.
    """
    t = log.where(F.col("topic") == F.lit(topic))
    ts = F.to_timestamp(F.lit(at))
    per_part = t.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))).alias("first_at"),
        (F.max("offset") + 1).alias("end_offset"),
    )
    seq = next_commit_seq_by_topic(ledger, topic, group_id)
    return per_part.join(F.broadcast(seq), "topic", "left").select(
        "topic",
        F.lit(group_id).alias("group_id"),
        "partition",
        F.coalesce("first_at", "end_offset").alias("until_offset"),
        F.coalesce("commit_seq", F.lit(0)).cast("bigint").alias("commit_seq"),
    )


def next_commit_seq_by_topic(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """At most one row (the topic's): one past the largest commit_seq of the pair; absent when none.

    Joined on ``topic`` with a 0 default, so callers attach it without a cross join.
    """
    pair = ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
    return pair.groupBy("topic").agg((F.max("commit_seq") + 1).cast("bigint").alias("commit_seq"))


def migrate_cells(cells: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Imported cell positions as ledger commits, one commit_seq per (topic, group_id)."""
    positions, rejected = import_cells(cells)
    seqs = ledger.groupBy(*PAIR).agg((F.max("commit_seq") + 1).alias("next_seq"))
    out = positions.join(seqs, PAIR, "left").select(
        *SLOT, "until_offset", F.coalesce("next_seq", F.lit(0)).cast("bigint").alias("commit_seq")
    )
    return out, rejected


def range_audit(ledger: DataFrame, log: DataFrame, extent: DataFrame) -> DataFrame:
    """Per group and partition: commits, rewinds, records consumed at least once and more than once.

    Commit i consumed [u(i-1), u(i)) when it moved forward (u(-1) is the partition's smallest offset).
    Range ends become +1/-1 events; a running sum over the sorted events of a slot gives the coverage
    depth of each elementary segment, and segment sizes in records come from ``count_below``.
    """
    c = commits_with_previous(ledger).join(extent.select("topic", "partition", "smallest_offset"), ["topic", "partition"], "left")
    prev = F.when(F.col("has_prev"), F.col("prev_until_offset")).otherwise(F.col("smallest_offset"))
    # Commit-sized intermediates are checkpointed: each ordered step joins a per-chunk summary back
    # onto its input, and cutting the lineage keeps the plan linear instead of nesting those joins.
    c = cut_lineage(c.withColumn("lo", prev))
    stats = c.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum(F.when(F.coalesce(F.col("until_offset") < F.col("lo"), F.lit(False)), 1).otherwise(0)).cast("bigint").alias("rewinds"),
    )
    fwd = c.where(F.col("until_offset") > F.col("lo"))
    events = fwd.select(*SLOT, F.col("lo").alias("pos"), F.lit(1).alias("d")).unionByName(
        fwd.select(*SLOT, F.col("until_offset").alias("pos"), F.lit(-1).alias("d"))
    )
    events = events.groupBy(*SLOT, "pos").agg(F.sum("d").alias("d"))
    depth = running_sum_through(events, SLOT, "pos", "d", OFFSET_CHUNK)
    # Each event row, paired with the previous one, closes the segment [prev_pos, pos) whose
    # coverage depth is the running sum through prev_pos.
    nxt = previous_in_order(depth.select(*SLOT, "pos", "depth"), SLOT, "pos", ["pos", "depth"], OFFSET_CHUNK)
    segs = cut_lineage(
        nxt.where(F.col("has_prev") & (F.col("prev_depth") > 0)).select(
            *SLOT, F.col("prev_pos").alias("a"), F.col("pos").alias("b"), F.col("prev_depth").alias("depth")
        )
    )
    recs = distinct_records(log)
    pts = (
        segs.select("topic", "partition", F.col("a").alias("pos"), "group_id")
        .unionByName(segs.select("topic", "partition", F.col("b").alias("pos"), "group_id"))
        .distinct()
    )
    below = count_below(recs, pts, OFFSET_CHUNK)
    ba = below.select("topic", "partition", "group_id", F.col("pos").alias("a"), F.col("below").alias("below_a"))
    bb = below.select("topic", "partition", "group_id", F.col("pos").alias("b"), F.col("below").alias("below_b"))
    sized = segs.join(ba, ["topic", "partition", "group_id", "a"]).join(bb, ["topic", "partition", "group_id", "b"])
    sized = sized.withColumn("n", F.col("below_b") - F.col("below_a"))
    cover = sized.groupBy(*SLOT).agg(
        F.sum("n").cast("bigint").alias("consumed_records"),
        F.sum(F.when(F.col("depth") >= 2, F.col("n")).otherwise(0)).cast("bigint").alias("reconsumed_records"),
    )
    out = stats.join(cover, SLOT, "left")
    return out.select(
        *SLOT,
        "commits",
        "rewinds",
        F.coalesce("consumed_records", F.lit(0)).cast("bigint").alias("consumed_records"),
        F.coalesce("reconsumed_records", F.lit(0)).cast("bigint").alias("reconsumed_records"),
    )


def resume_starts(log: DataFrame, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Per partition of ``topic``: the group's position raised to the first offset, or the first offset."""
    t = log.where(F.col("topic") == F.lit(topic))
    ext = t.groupBy("topic", "partition").agg(F.min("offset").alias("smallest_offset"))
    pos = lookup_positions(ledger, topic, group_id)
    start = F.coalesce(F.greatest("until_offset", "smallest_offset"), F.col("smallest_offset"))
    return ext.join(pos, "partition", "left").select("topic", "partition", start.alias("start_offset"))


def resume_scan(log: DataFrame, ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Decoded records the group still has to read: offset at or above its partition's start.

    The start table has one row per partition of the topic, so it is broadcast to the scan.
    """
    starts = resume_starts(log, ledger, topic, group_id)
    t = log.where(F.col("topic") == F.lit(topic))
    recs = distinct_records(t, "key", "value", "timestamp").join(F.broadcast(starts), ["topic", "partition"])
    recs = recs.where(F.col("offset") >= F.col("start_offset"))
    return recs.select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp"
    )


def consumer_time_lag(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """For each ledger group and partition of its topic: how far its position trails in record time.

    The first unread record is found with an as-of lookup at the group's start (position clamped into
    the partition, or its first offset); the lag is the partition's newest record time minus that
    record's time, in seconds, never negative, and 0 when nothing is left to read.
    """
    recs = distinct_records(log, "timestamp")
    bounds = recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("smallest_offset"), (F.max("offset") + 1).alias("end_offset"), F.max("timestamp").alias("last_time")
    )
    pairs = ledger.select(*PAIR).distinct()
    pos = current_positions(ledger).select(*SLOT, F.col("until_offset").alias("position"))
    slots = pairs.join(bounds, "topic").join(pos, SLOT, "left")
    start = F.coalesce(clamp(F.col("position"), F.col("smallest_offset"), F.col("end_offset")), F.col("smallest_offset"))
    slots = slots.withColumn("pos", start)
    first = first_at_or_after(recs, slots.select("topic", "partition", "pos", "group_id"), "timestamp", OFFSET_CHUNK)
    j = slots.join(first.withColumnRenamed("timestamp", "first_unread_time"), ["topic", "partition", "group_id", "pos"])
    lag_us = F.unix_micros("last_time") - F.unix_micros("first_unread_time")
    lag = F.when(F.col("first_unread_time").isNull(), F.lit(0.0)).otherwise(F.greatest(lag_us, F.lit(0)) / F.lit(1e6))
    return j.select(*SLOT, "position", "first_unread_time", "last_time", lag.alias("time_lag_s"))
