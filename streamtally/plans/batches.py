"""Rate-capped batch plans: how a capped consumer cuts its backlog into micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import batching as B
from streamtally.operators.records import offset_extent
from streamtally.plans import common

SHARED_CAP = 100_000

_CAPPED_SQL = """
extent AS (SELECT topic, "partition", min("offset") AS smallest_offset, max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
subs AS (SELECT group_id, topic, CAST(max_rate_per_partition AS BIGINT) * interval_s AS cap FROM subscriptions WHERE max_rate_per_partition IS NOT NULL),
b AS (
  SELECT s.group_id, r.topic, r."partition", e.smallest_offset, e.end_offset, s.cap,
         CAST(floor((r."offset" - e.smallest_offset) / s.cap) AS BIGINT) AS batch_id
  FROM recs r JOIN extent e USING (topic, "partition") JOIN subs s USING (topic)
)"""


def rate_capped_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per capped subscription, partition and batch."""
    log = common.log(spark, base_dir)
    return B.capped_batch_counts(log, common.subscriptions(spark, base_dir), offset_extent(log))


RATE_CAPPED_BATCHES_SQL = f"""
WITH {_CAPPED_SQL}
SELECT group_id, topic, "partition", batch_id, count(*) AS records FROM b GROUP BY ALL
"""


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The half-open offset range each capped batch reads from each partition."""
    log = common.log(spark, base_dir)
    return B.capped_offset_ranges(log, common.subscriptions(spark, base_dir), offset_extent(log))


OFFSET_RANGES_SQL = f"""
WITH {_CAPPED_SQL}
SELECT DISTINCT group_id, topic, "partition", batch_id, smallest_offset + batch_id * cap AS from_offset,
       least(smallest_offset + batch_id * cap + cap, end_offset) AS until_offset
FROM b
"""


def shared_cap_batches(spark: SparkSession, base_dir: str, topic: str = "test", total_cap: int = SHARED_CAP) -> DataFrame:
    """Drain a topic from its earliest offsets under one total cap shared in proportion to backlog."""
    log = common.log(spark, base_dir)
    return B.shared_cap_batches(log, offset_extent(log), topic, total_cap)
