"""Jobs over consumer positions: lookup, export/import of cells, lag, audits and ledger commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import latency
from streamtally.operators import offsets as O
from streamtally.operators import repartitioning
from streamtally.operators.records import offset_extent
from streamtally.plans import common
from streamtally.plans.duck import utf8_repair
from streamtally.session import cut_lineage, new_run_dir
from streamtally.sources.schemas import LEDGER_SCHEMA
from streamtally.sources.tables import read_parquet_or_empty
from streamtally.sinks.tables import append_rows, overwrite_partitions
from streamtally.sinks.versioned import VersionedTable

TEST_TOPIC = "test"
TEST_GROUP = "test"
REWIND_TIME = "2026-03-06 00:00:00+00:00"

# The winning commit of a (topic, group, partition), in SQL.
_POSITIONS_SQL = """
positions AS (
  SELECT topic, group_id, "partition", arg_max(until_offset, (commit_seq, committed_at, until_offset)) AS until_offset,
         max(commit_seq) AS commit_seq, arg_max(committed_at, (commit_seq, committed_at, until_offset)) AS committed_at
  FROM offset_ledger GROUP BY ALL
)"""
_EXTENT_SQL = """
extent AS (
  SELECT topic, "partition", min("offset") AS smallest_offset, max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL
)"""
_COMMITS_SQL = """
commits AS (
  SELECT topic, group_id, "partition", commit_seq, arg_max(until_offset, (committed_at, until_offset)) AS until_offset,
         max(committed_at) AS committed_at
  FROM offset_ledger GROUP BY ALL
),
ordered AS (
  SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY commit_seq) AS prev FROM commits
)"""


def offset_lookup(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP) -> DataFrame:
    """Current stored position per partition of one topic and group."""
    return O.lookup_positions(common.ledger(spark, base_dir), topic, group_id)


OFFSET_LOOKUP_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT "partition", until_offset FROM positions WHERE topic = 'test' AND group_id = 'test'
"""


def resume_scan(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP) -> DataFrame:
    """The records a group still has to read, from its stored positions onward."""
    return O.resume_scan(common.log(spark, base_dir), common.ledger(spark, base_dir), topic, group_id)


RESUME_SCAN_SQL = f"""
WITH {_POSITIONS_SQL},
ext AS (SELECT "partition", min("offset") AS smallest FROM log_records WHERE topic = 'test' GROUP BY ALL),
st AS (SELECT e."partition", coalesce(greatest(p.until_offset, e.smallest), e.smallest) AS start
       FROM ext e LEFT JOIN positions p ON p.topic = 'test' AND p.group_id = 'test' AND p."partition" = e."partition"),
r AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM log_records WHERE topic = 'test')
SELECT r."partition", r."offset", {utf8_repair('r.key')} AS key, {utf8_repair('r.value')} AS value, r."timestamp"
FROM r JOIN st USING ("partition") WHERE r."offset" >= st.start
"""


def offset_store_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every group's current positions as cells keyed by ``topic:group_id``."""
    return O.export_cells(common.ledger(spark, base_dir))


OFFSET_STORE_EXPORT_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT topic || ':' || group_id AS row_key, 'offset' AS family, CAST("partition" AS VARCHAR) AS qualifier,
       CAST(until_offset AS VARCHAR) AS value, epoch_us(committed_at) // 1000 AS version
FROM positions
"""


def offset_store_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current positions recovered from the cell store; rejected row keys are quarantined with a reason."""
    out = new_run_dir(spark, "offset_store_import")
    positions, rejected = O.import_cells(common.cells(spark, base_dir))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_row_keys")
    return positions


_IMPORT_SQL = """
cur AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value FROM offset_cells WHERE family = 'offset' GROUP BY ALL
),
parsed AS (
  SELECT row_key,
         CASE WHEN strpos(row_key, ':') > 0 THEN split_part(row_key, ':', 1) END AS topic,
         CASE WHEN strpos(row_key, ':') > 0 THEN substr(row_key, strpos(row_key, ':') + 1) END AS group_id,
         CASE WHEN regexp_full_match(qualifier, '[+-]?[0-9]+') THEN TRY_CAST(qualifier AS INTEGER) END AS "partition",
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS until_offset
  FROM cur
),
bad AS (SELECT DISTINCT row_key FROM parsed WHERE topic IS NULL OR "partition" IS NULL OR until_offset IS NULL),
imported AS (SELECT topic, group_id, "partition", until_offset FROM parsed WHERE row_key NOT IN (SELECT row_key FROM bad))"""

OFFSET_STORE_IMPORT_SQL = f"""
WITH {_IMPORT_SQL}
SELECT * FROM imported
"""


def migrate_offset_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell-store positions as new ledger commits, appended to a copy-free ledger table of this run."""
    out = new_run_dir(spark, "migrate_offset_store")
    rows, rejected = O.migrate_cells(common.cells(spark, base_dir), common.ledger(spark, base_dir))
    append_rows(rows.withColumn("committed_at", F.current_timestamp()), f"{out}/ledger_appended")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_row_keys")
    return read_parquet_or_empty(spark, f"{out}/ledger_appended", LEDGER_SCHEMA).select(*O.SLOT, "until_offset", "commit_seq")


MIGRATE_OFFSET_STORE_SQL = f"""
WITH {_IMPORT_SQL},
seqs AS (SELECT topic, group_id, max(commit_seq) + 1 AS next_seq FROM offset_ledger GROUP BY ALL)
SELECT i.topic, i.group_id, i."partition", i.until_offset, coalesce(s.next_seq, 0) AS commit_seq
FROM imported i LEFT JOIN seqs s USING (topic, group_id)
"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each ledger group's position trails the log end, in offsets and in records."""
    return O.consumer_lag(common.ledger(spark, base_dir), common.log(spark, base_dir))


CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS_SQL}, {_EXTENT_SQL},
pairs AS (SELECT DISTINCT topic, group_id FROM offset_ledger),
slots AS (
  SELECT p.topic, p.group_id, e."partition", pos.until_offset AS position, e.end_offset,
         coalesce(least(greatest(pos.until_offset, e.smallest_offset), e.end_offset), e.smallest_offset) AS start
  FROM pairs p JOIN extent e USING (topic)
  LEFT JOIN positions pos ON pos.topic = p.topic AND pos.group_id = p.group_id AND pos."partition" = e."partition"
),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT s.topic, s.group_id, s."partition", s.position, s.end_offset, s.end_offset - s.start AS offset_lag,
       (SELECT count(*) FROM recs r WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start) AS record_lag
FROM slots s
"""


def consumer_time_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many seconds of record time each ledger group's position trails the newest record, per partition."""
    return O.consumer_time_lag(common.ledger(spark, base_dir), common.log(spark, base_dir))


CONSUMER_TIME_LAG_SQL = f"""
WITH {_POSITIONS_SQL},
recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi, max("timestamp") AS last_time FROM recs GROUP BY ALL),
pairs AS (SELECT DISTINCT topic, group_id FROM offset_ledger),
slots AS (
  SELECT p.topic, p.group_id, b."partition", pos.until_offset AS position, b.last_time,
         coalesce(least(greatest(pos.until_offset, b.lo), b.hi), b.lo) AS start
  FROM pairs p JOIN b USING (topic)
  LEFT JOIN positions pos ON pos.topic = p.topic AND pos.group_id = p.group_id AND pos."partition" = b."partition"
),
f AS (
  SELECT s.*, (SELECT arg_min(r."timestamp", r."offset") FROM recs r
               WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start) AS first_unread_time
  FROM slots s
)
SELECT topic, group_id, "partition", position, first_unread_time, last_time,
       CASE WHEN first_unread_time IS NULL THEN 0.0
            ELSE greatest(epoch_us(last_time) - epoch_us(first_unread_time), 0) / 1e6 END AS time_lag_s
FROM f
"""


def offset_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, with the position they replaced."""
    return O.rewinds(common.ledger(spark, base_dir))


OFFSET_REWINDS_SQL = f"""
WITH {_COMMITS_SQL}
SELECT topic, group_id, "partition", commit_seq, prev AS previous_until, until_offset FROM ordered WHERE until_offset < prev
"""


def consumption_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and UTC hour of commit time, commits and offsets advanced."""
    return O.progress_per_hour(common.ledger(spark, base_dir))


CONSUMPTION_PROGRESS_SQL = f"""
WITH {_COMMITS_SQL}
SELECT topic, group_id, to_timestamp((epoch_us(committed_at) // 1000000) - ((epoch_us(committed_at) // 1000000) % 3600)) AS hour_start,
       count(*) AS commits,
       CAST(sum(CASE WHEN prev IS NOT NULL AND until_offset > prev THEN until_offset - prev ELSE 0 END) AS BIGINT) AS offsets_advanced
FROM ordered GROUP BY ALL
"""


def stale_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current positions below a partition's first offset or past its end (data removed or rewritten)."""
    log = common.log(spark, base_dir)
    return O.stale_positions(common.ledger(spark, base_dir), offset_extent(log))


STALE_POSITIONS_SQL = f"""
WITH {_POSITIONS_SQL}, {_EXTENT_SQL}
SELECT p.topic, p.group_id, p."partition", p.until_offset, e.smallest_offset, e.end_offset,
       CASE WHEN p.until_offset < e.smallest_offset THEN 'below_start' ELSE 'beyond_end' END AS state
FROM positions p JOIN extent e USING (topic, "partition")
WHERE p.until_offset < e.smallest_offset OR p.until_offset > e.end_offset
"""


def subscription_start_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each subscribed group starts every partition of its topic, by its start rule."""
    log = common.log(spark, base_dir)
    s = O.start_positions(common.subscriptions(spark, base_dir), common.ledger(spark, base_dir), offset_extent(log))
    return s.select("group_id", "topic", "partition", "start_offset")


SUBSCRIPTION_START_POSITIONS_SQL = f"""
WITH {_POSITIONS_SQL}, {_EXTENT_SQL}
SELECT s.group_id, s.topic, e."partition",
       CASE s.start_from WHEN 'earliest' THEN e.smallest_offset WHEN 'latest' THEN e.end_offset
            ELSE coalesce(least(greatest(p.until_offset, e.smallest_offset), e.end_offset), e.smallest_offset) END AS start_offset
FROM subscriptions s JOIN extent e USING (topic)
LEFT JOIN positions p ON p.topic = s.topic AND p.group_id = s.group_id AND p."partition" = e."partition"
"""


def kafka_start_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscription, the ``startingOffsets`` JSON that starts a Kafka stream where the group starts.

    Every partition of the topic is named (Spark's Kafka source requires it), with the offset chosen
    by the subscription's start rule.
    """
    log = common.log(spark, base_dir)
    s = O.start_positions(common.subscriptions(spark, base_dir), common.ledger(spark, base_dir), offset_extent(log))
    per_group = s.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("partition").cast("string"), "start_offset")))).alias("m")
    )
    return per_group.select(
        "group_id", "topic", F.to_json(F.create_map(F.col("topic"), F.col("m"))).alias("starting_offsets")
    )


def catch_up_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped batches and seconds each stored-position subscription needs per partition to reach the end."""
    log = common.log(spark, base_dir)
    return O.catch_up_plan(common.subscriptions(spark, base_dir), common.ledger(spark, base_dir), offset_extent(log))


CATCH_UP_PLAN_SQL = f"""
WITH {_POSITIONS_SQL}, {_EXTENT_SQL},
s AS (
  SELECT s.group_id, s.topic, e."partition", s.max_rate_per_partition * s.interval_s AS cap, s.interval_s,
         coalesce(least(greatest(p.until_offset, e.smallest_offset), e.end_offset), e.smallest_offset) AS start_offset, e.end_offset
  FROM subscriptions s JOIN extent e USING (topic)
  LEFT JOIN positions p ON p.topic = s.topic AND p.group_id = s.group_id AND p."partition" = e."partition"
  WHERE s.start_from = 'stored'
),
b AS (
  SELECT *, end_offset - start_offset AS backlog,
         CAST(CASE WHEN cap IS NULL THEN (CASE WHEN end_offset - start_offset > 0 THEN 1 ELSE 0 END)
              ELSE ceil((end_offset - start_offset) / cap) END AS BIGINT) AS batches
  FROM s
)
SELECT group_id, topic, "partition", start_offset, end_offset, backlog, batches, CAST(batches * interval_s AS BIGINT) AS seconds FROM b
"""


def rewind_group_to_time(
    spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP, at: str = REWIND_TIME
) -> DataFrame:
    """New commits moving a group back to the first records at or after a time, appended in one write."""
    out = new_run_dir(spark, "rewind_group_to_time")
    rows = O.rewind_to_time(common.log(spark, base_dir), common.ledger(spark, base_dir), topic, group_id, at)
    append_rows(rows.withColumn("committed_at", F.current_timestamp()), f"{out}/ledger_appended")
    return read_parquet_or_empty(spark, f"{out}/ledger_appended", LEDGER_SCHEMA).select(*O.SLOT, "until_offset", "commit_seq")


REWIND_GROUP_TO_TIME_SQL = """
WITH p AS (
  SELECT topic, "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00') AS first_at,
         max("offset") + 1 AS end_offset
  FROM log_records WHERE topic = 'test' GROUP BY ALL
),
s AS (SELECT coalesce(max(commit_seq) + 1, 0) AS commit_seq FROM offset_ledger WHERE topic = 'test' AND group_id = 'test')
SELECT p.topic, 'test' AS group_id, p."partition", coalesce(p.first_at, p.end_offset) AS until_offset, s.commit_seq FROM p, s
"""


def ledger_range_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and partition: records its commits consumed once or more, and more than once."""
    log = common.log(spark, base_dir)
    return O.range_audit(common.ledger(spark, base_dir), log, offset_extent(log))


LEDGER_RANGE_AUDIT_SQL = f"""
WITH {_COMMITS_SQL}, {_EXTENT_SQL},
c AS (SELECT o.*, coalesce(o.prev, e.smallest_offset) AS lo FROM ordered o LEFT JOIN extent e USING (topic, "partition")),
stats AS (SELECT topic, group_id, "partition", count(*) AS commits, count(*) FILTER (WHERE until_offset < lo) AS rewinds FROM c GROUP BY ALL),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
cov AS (
  SELECT c.topic, c.group_id, c."partition", r."offset", count(*) AS n
  FROM c JOIN recs r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.lo AND r."offset" < c.until_offset
  WHERE c.until_offset > c.lo GROUP BY ALL
),
x AS (SELECT topic, group_id, "partition", count(*) AS consumed, count(*) FILTER (WHERE n >= 2) AS reconsumed FROM cov GROUP BY ALL)
SELECT s.topic, s.group_id, s."partition", s.commits, s.rewinds,
       coalesce(x.consumed, 0) AS consumed_records, coalesce(x.reconsumed, 0) AS reconsumed_records
FROM stats s LEFT JOIN x USING (topic, group_id, "partition")
"""


def positions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Current positions: the winning commit of every topic, group and partition."""
    combine = {
        "until_offset": "max_by(until_offset, struct(commit_seq, committed_at, until_offset))",
        "commit_seq": "max(commit_seq)",
        "committed_at": "max_by(committed_at, struct(commit_seq, committed_at))",
    }
    return VersionedTable(spark, path, "topic string, group_id string, partition int, until_offset bigint, commit_seq bigint, committed_at timestamp", O.SLOT, combine)


def positions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-positions table after merging the ledger into it, and merging it again."""
    positions = positions_table(spark, new_run_dir(spark, "positions_upsert"))
    ledger = common.ledger(spark, base_dir)
    positions.merge(ledger)
    positions.merge(ledger)
    return positions.read()


POSITIONS_UPSERT_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT topic, group_id, "partition", until_offset, commit_seq, committed_at FROM positions
"""


def consumption_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long records waited until each group committed past them, per topic, group and hour."""
    return latency.consumption_latency(common.log(spark, base_dir), common.ledger(spark, base_dir))


CONSUMPTION_LATENCY_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
groups AS (SELECT DISTINCT topic, group_id FROM offset_ledger),
commits AS (
  SELECT *, max(until_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY commit_seq, committed_at, until_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM offset_ledger
),
advances AS (SELECT * FROM commits WHERE high IS NULL OR until_offset > high),
points AS (SELECT * FROM records JOIN groups USING (topic)),
waits AS (
  SELECT p.topic, p.group_id, to_timestamp(epoch_us(p."timestamp") // 3600000000 * 3600) AS hour_start,
         epoch_us(a.committed_at) - epoch_us(p."timestamp") AS wait
  FROM points p ASOF LEFT JOIN advances a
    ON p.topic = a.topic AND p.group_id = a.group_id AND p."partition" = a."partition" AND p."offset" < a.until_offset
),
listed AS (
  SELECT topic, group_id, hour_start, count(*) AS records, count(wait) AS consumed, max(wait) AS max_us,
         list_sort(list(wait) FILTER (WHERE wait IS NOT NULL)) AS sorted
  FROM waits GROUP BY ALL
)
SELECT topic, group_id, hour_start, records, consumed, sorted[(consumed * 50 + 99) // 100] AS p50_us,
       sorted[(consumed * 95 + 99) // 100] AS p95_us, max_us
FROM listed
"""


def move_topic(log: DataFrame, ledger: DataFrame, commits_path: str, records_path: str, topic: str, new_topic: str, partitions: int) -> DataFrame:
    """Write ``topic`` as ``new_topic`` with another number of partitions, then commit where every group goes on there.

    ``ledger`` is the ledger so far, new commits included. Groups that have a position in the new topic keep it, and
    records are written to the same places again, so a rerun adds nothing. Returns the new positions.
    """
    places = cut_lineage(repartitioning.new_places(log, topic, partitions))
    overwrite_partitions(repartitioning.moved_records(log, places, topic, new_topic), records_path, ["topic", "partition"])
    positions = cut_lineage(repartitioning.moved_positions(places, ledger, topic))
    commits = positions.select(F.lit(new_topic).alias("topic"), "group_id", "partition", "until_offset").join(ledger, O.SLOT, "left_anti")
    commits = commits.withColumn("commit_seq", F.lit(0).cast("bigint")).withColumn("committed_at", F.current_timestamp())
    append_rows(commits.repartition(1), commits_path)
    return positions


def repartition_topic(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, partitions: int = 12) -> DataFrame:
    """A topic moved to twelve partitions, with every consumer group's position."""
    out = new_run_dir(spark, "repartition_topic")
    return move_topic(common.log(spark, base_dir), common.ledger(spark, base_dir), f"{out}/ledger", f"{out}/log", topic, f"{topic}-{partitions}", partitions)
