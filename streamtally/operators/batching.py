"""Cutting a backlog into capped batches, the table form of a rate-limited stream.

A stream that reads each partition at most ``rate x interval`` offsets per micro-batch assigns offset
``o`` of a partition read from ``start`` to batch ``(o - start) div cap``. On a table this is a column
expression, so every batch of a backlog is computed in one distributed pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.records import OFFSET_CHUNK, distinct_records
from streamtally.operators.sequence import count_below


def capped_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with a rate cap, with ``cap`` = rate x interval offsets per partition per batch."""
    return subscriptions.where(F.col("max_rate_per_partition").isNotNull()).select(
        "group_id",
        "topic",
        (F.col("max_rate_per_partition").cast("bigint") * F.col("interval_s").cast("bigint")).alias("cap"),
    )


def capped_batch_ids(log: DataFrame, subscriptions: DataFrame, extent: DataFrame) -> DataFrame:
    """Each record of each capped subscription's topic with its batch_id, read from the partition start."""
    recs = distinct_records(log)
    subs = capped_subscriptions(subscriptions)
    j = recs.join(extent, ["topic", "partition"]).join(subs, "topic")
    batch = F.floor((F.col("offset") - F.col("smallest_offset")) / F.col("cap")).cast("bigint")
    return j.select("group_id", "topic", "partition", "offset", "smallest_offset", "end_offset", "cap", batch.alias("batch_id"))


def capped_batch_counts(log: DataFrame, subscriptions: DataFrame, extent: DataFrame) -> DataFrame:
    """Records per subscription, partition and capped batch."""
    b = capped_batch_ids(log, subscriptions, extent)
    return b.groupBy("group_id", "topic", "partition", "batch_id").agg(F.count(F.lit(1)).alias("records"))


def capped_offset_ranges(log: DataFrame, subscriptions: DataFrame, extent: DataFrame) -> DataFrame:
    """Half-open offset range each capped batch reads from each partition."""
    b = capped_batch_ids(log, subscriptions, extent)
    per = b.groupBy("group_id", "topic", "partition", "batch_id").agg(
        F.first("smallest_offset").alias("smallest_offset"), F.first("end_offset").alias("end_offset"), F.first("cap").alias("cap")
    )
    frm = F.col("smallest_offset") + F.col("batch_id") * F.col("cap")
    return per.select(
        "group_id",
        "topic",
        "partition",
        "batch_id",
        frm.alias("from_offset"),
        F.least(frm + F.col("cap"), F.col("end_offset")).alias("until_offset"),
    )


def _shared_cap_schedule(pdf: pd.DataFrame, total_cap: int) -> pd.DataFrame:
    """Batches that drain every partition under one total cap shared in proportion to backlog."""
    parts = pdf["partition"].to_numpy()
    pos = pdf["smallest_offset"].to_numpy(dtype=np.int64).copy()
    end = pdf["end_offset"].to_numpy(dtype=np.int64)
    rows = []
    batch = 0
    while True:
        backlog = end - pos
        total = int(backlog.sum())
        if total <= 0:
            break
        if total <= total_cap:
            take = backlog.copy()
        else:
            share = (np.int64(total_cap) * backlog) // np.int64(total)
            take = np.minimum(np.maximum(share, 1), backlog)
        moved = take > 0
        rows.append(
            pd.DataFrame(
                {
                    "batch_id": np.full(int(moved.sum()), batch, dtype=np.int64),
                    "partition": parts[moved].astype(np.int32),
                    "from_offset": pos[moved],
                    "until_offset": pos[moved] + take[moved],
                }
            )
        )
        pos = pos + take
        batch += 1
    if not rows:
        return pd.DataFrame({"batch_id": [], "partition": [], "from_offset": [], "until_offset": []}).astype(
            {"batch_id": "int64", "partition": "int32", "from_offset": "int64", "until_offset": "int64"}
        )
    out = pd.concat(rows, ignore_index=True)
    out.insert(0, "topic", pdf["topic"].iloc[0])
    return out


def shared_cap_batches(log: DataFrame, extent: DataFrame, topic: str, total_cap: int) -> DataFrame:
    """Drain ``topic`` from its earliest offsets under one total cap per batch.

    The schedule depends only on each partition's (smallest, end), so it is planned per topic over
    that small table with ``applyInPandas``; records inside each range are then counted with
    ``count_below`` at the range ends, in distributed chunks.
    """
    ext = extent.where(F.col("topic") == F.lit(topic))
    schedule = ext.groupBy("topic").applyInPandas(
        lambda pdf: _shared_cap_schedule(pdf, total_cap),
        schema="topic string, batch_id bigint, partition int, from_offset bigint, until_offset bigint",
    )
    recs = distinct_records(log.where(F.col("topic") == F.lit(topic)))
    ends = schedule.select("topic", "partition", F.col("from_offset").alias("pos")).unionByName(
        schedule.select("topic", "partition", F.col("until_offset").alias("pos"))
    ).distinct()
    below = count_below(recs, ends, OFFSET_CHUNK)
    lo = below.select("topic", "partition", F.col("pos").alias("from_offset"), F.col("below").alias("b_from"))
    hi = below.select("topic", "partition", F.col("pos").alias("until_offset"), F.col("below").alias("b_until"))
    j = schedule.join(lo, ["topic", "partition", "from_offset"]).join(hi, ["topic", "partition", "until_offset"])
    return j.select(
        "batch_id", "partition", "from_offset", "until_offset", (F.col("b_until") - F.col("b_from")).cast("bigint").alias("records")
    )
