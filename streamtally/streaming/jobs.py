"""Streaming jobs over a data folder, each a function of ``(spark, base_dir)``.

Each job streams the folder's landed log files (``log_records*.parquet``) with a fixed schema until
it has caught up (``availableNow``), writes under a fresh folder of the session's checkpoint root,
and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.offsets import lookup_positions, start_positions
from streamtally.operators.records import offset_extent
from streamtally.plans import common
from streamtally.session import cut_lineage, new_run_dir
from streamtally.sources.tables import read_parquet_or_empty, table_path
from streamtally.streaming import resumable, stateful
from streamtally.streaming.common import await_all, log_stream
from streamtally.streaming.subscriptions import start_subscription
from streamtally.streaming.wordcounts import count_from_positions, read_interval_counts

TEST_TOPIC = "test"
TEST_GROUP = "test"
# The live job starts when the log holds exactly the records stamped before this time.
LIVE_START = "2026-03-05 00:00:00+00:00"
RESUMABLE_CAP = 50_000


def live_start_positions(log: DataFrame, topic: str, at: str) -> DataFrame:
    """Each partition's end offset as of ``at``: one past its largest offset stamped before ``at``."""
    t = log.where((F.col("topic") == F.lit(topic)) & (F.col("timestamp") < F.to_timestamp(F.lit(at))))
    return t.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))


def live_word_count(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, at: str = LIVE_START) -> DataFrame:
    """Per-interval counts of records that arrive after a job started at the latest offsets."""
    run = new_run_dir(spark, "live_word_count")
    starts = cut_lineage(live_start_positions(common.log(spark, base_dir), topic, at))
    count_from_positions(log_stream(spark, base_dir), starts, f"{run}/out", f"{run}/checkpoint", topic, 6, "all")
    return read_interval_counts(spark, f"{run}/out")


def group_word_count(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP) -> DataFrame:
    """Per-interval counts for a consumer group from its stored positions; one checkpoint per group.

    The query runs twice on the same checkpoint, as a stop and restart: the second run resumes after
    the last finished batch and adds nothing twice.
    """
    run = new_run_dir(spark, "group_word_count")
    pos = lookup_positions(common.ledger(spark, base_dir), topic, group_id)
    starts = cut_lineage(pos.select(F.lit(topic).alias("topic"), "partition", F.col("until_offset").alias("start_offset")))
    checkpoint = f"{run}/groups/{group_id}/checkpoint"
    for _ in range(2):
        count_from_positions(log_stream(spark, base_dir, 1), starts, f"{run}/out", checkpoint, topic, 6, "none")
    return read_interval_counts(spark, f"{run}/out")


def _resumable_run(spark: SparkSession, base_dir: str, topic: str, group_id: str, cap: int) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, "resumable_word_count")
    ledger = common.ledger(spark, base_dir)
    resumable.run_resumable_count(spark, common.log(spark, base_dir), ledger, f"{run}/ledger", f"{run}/out", topic, group_id, cap)
    return run, resumable.read_commits(spark, f"{run}/ledger")


def resumable_word_count(
    spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP, cap: int = RESUMABLE_CAP
) -> DataFrame:
    """Rate-capped per-batch counts resuming from ledger positions, committed after the counts."""
    run, commits = _resumable_run(spark, base_dir, topic, group_id, cap)
    return resumable.committed_counts(spark, f"{run}/out", commits, topic, group_id)


def resumable_offset_commits(
    spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP, cap: int = RESUMABLE_CAP
) -> DataFrame:
    """The ledger rows the resumable count appends: one per batch and partition read."""
    _, commits = _resumable_run(spark, base_dir, topic, group_id, cap)
    return commits.select("topic", "group_id", "partition", "until_offset", "commit_seq")


def stream_resumable_word_count(
    spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, group_id: str = TEST_GROUP, cap: int = RESUMABLE_CAP
) -> DataFrame:
    """Word counts of a stream that starts from the ledger's positions and commits after each batch's counts."""
    run = new_run_dir(spark, "stream_resumable_word_count")
    ledger, commits = table_path(base_dir, "offset_ledger"), f"{run}/ledger"
    resumable.stream_from_ledger(log_stream(spark, base_dir), ledger, commits, f"{run}/out", f"{run}/checkpoint", topic, group_id, cap)
    counts = resumable.committed_counts(spark, f"{run}/out", resumable.read_commits(spark, commits), topic, group_id)
    return counts.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def running_word_totals(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC) -> DataFrame:
    """Word totals carried across micro-batches, each batch merged into them."""
    run = new_run_dir(spark, "running_word_totals")
    stateful.running_totals(log_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", topic)
    return stateful.running_totals_table(spark, f"{run}/out/totals").read()


def watermarked_window_word_count(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC) -> DataFrame:
    """Event-time 6-second window counts with a 10-minute watermark (late records dropped)."""
    run = new_run_dir(spark, "watermarked_window_word_count")
    stateful.windowed_counts(log_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", topic)
    w = read_parquet_or_empty(spark, f"{run}/out/windows", "window_start timestamp, window_end timestamp, word string, count bigint")
    return w.select("window_start", "window_end", "word", "count")


def stream_dedup_messages(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC) -> DataFrame:
    """Records of a topic without re-landed copies of published messages (first landing kept)."""
    run = new_run_dir(spark, "stream_dedup_messages")
    stateful.first_landing_per_message(log_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", topic)
    return stateful.read_first_landings(spark, f"{run}/out")


def mirror_topic(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, target: str = "test-mirror", partitions: int = 6) -> DataFrame:
    """Topic ``test`` copied into ``test-mirror`` with key-hash routing and gap-free offsets."""
    run = new_run_dir(spark, "mirror_topic")
    for _ in range(2):
        # The second run restarts on the same checkpoint: it finds nothing new and publishes nothing twice.
        stateful.mirror(log_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", topic, target, partitions)
    recs = read_parquet_or_empty(spark, f"{run}/out/records", stateful.MIRROR_SCHEMA)
    return recs.select("src_partition", "src_offset", "partition", "offset", "key", "value")


def streaming_lag_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch, each group's stored position against the log end seen so far."""
    run = new_run_dir(spark, "streaming_lag_monitor")
    stateful.lag_monitor(log_stream(spark, base_dir), table_path(base_dir, "offset_ledger"), f"{run}/out", f"{run}/checkpoint")
    lag = read_parquet_or_empty(
        spark,
        f"{run}/out/lag",
        "topic string, group_id string, partition int, position bigint, end_offset bigint, offset_lag bigint, micro_batch bigint",
    )
    return lag.select("micro_batch", "topic", "group_id", "partition", "position", "end_offset", "offset_lag")


def stream_land_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files ingested as a stream into the clean log table, exactly once across restarts."""
    run = new_run_dir(spark, "stream_land_log")
    for _ in range(2):
        stateful.land_stream(log_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    cols = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "msg_id", "malformed"]
    landed = read_parquet_or_empty(
        spark,
        f"{run}/out/log",
        "key string, value string, offset bigint, timestamp timestamp, timestamp_type int, msg_id bigint, malformed boolean, "
        "topic string, partition int",
    )
    return landed.select(*cols)


def daily_word_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals per topic and UTC day, maintained by merging each batch's counts."""
    run = new_run_dir(spark, "daily_word_totals_upsert")
    for _ in range(2):
        stateful.daily_totals(log_stream(spark, base_dir), f"{run}/totals", f"{run}/checkpoint")
    return stateful.daily_totals_table(spark, f"{run}/totals").read().select("topic", "day", "word", "count")


def subscription_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subscription run as its own stream from its start positions, rate cap per batch."""
    run = new_run_dir(spark, "subscription_word_counts")
    log = common.log(spark, base_dir)
    subs = common.subscriptions(spark, base_dir)
    starts = cut_lineage(start_positions(subs, common.ledger(spark, base_dir), offset_extent(log)))
    groups = [r.group_id for r in subs.select("group_id").orderBy("group_id").toLocalIterator()]
    running = []
    for i, g in enumerate(groups):
        one = starts.where(F.col("group_id") == F.lit(g))
        running.append(start_subscription(log_stream(spark, base_dir), one, f"{run}/out", f"{run}/groups/{i}/read", f"{run}/groups/{i}/checkpoint", g))
    await_all(running)
    counts = read_parquet_or_empty(
        spark, f"{run}/out", "capped_batch bigint, word string, count bigint, group_id string, micro_batch bigint"
    )
    return counts.groupBy("group_id", "word").agg(F.sum("count").cast("bigint").alias("count"))


# DuckDB reference queries for the jobs whose final result is fixed by the data.
_WORDS_CTE = """
records AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM log_records),
texts AS (SELECT *, {text} AS text FROM records),
tokens AS (SELECT topic, "partition", "offset", "timestamp", unnest({split}) AS word FROM texts)"""


def _words_cte() -> str:
    from streamtally.plans.duck import space_split, utf8_repair

    return _WORDS_CTE.format(text=utf8_repair("value"), split=space_split("text"))


_POSITIONS = """
positions AS (
  SELECT topic, group_id, "partition", arg_max(until_offset, (commit_seq, committed_at, until_offset)) AS until_offset
  FROM offset_ledger GROUP BY ALL
)"""

LIVE_WORD_COUNT_SQL = f"""
WITH {_words_cte()},
starts AS (SELECT "partition", max("offset") + 1 AS s FROM log_records
           WHERE topic = 'test' AND "timestamp" < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL)
SELECT to_timestamp((epoch_us(t."timestamp") // 1000000) - ((epoch_us(t."timestamp") // 1000000) % 6)) AS batch_start, word, count(*) AS "count"
FROM tokens t LEFT JOIN starts USING ("partition")
WHERE t.topic = 'test' AND (starts.s IS NULL OR t."offset" >= starts.s) GROUP BY ALL
"""

GROUP_WORD_COUNT_SQL = f"""
WITH {_words_cte()}, {_POSITIONS}
SELECT to_timestamp((epoch_us(t."timestamp") // 1000000) - ((epoch_us(t."timestamp") // 1000000) % 6)) AS batch_start, word, count(*) AS "count"
FROM tokens t JOIN positions p ON p.topic = 'test' AND p.group_id = 'test' AND p."partition" = t."partition"
WHERE t.topic = 'test' AND t."offset" >= p.until_offset GROUP BY ALL
"""

_RESUMABLE_CTE = f"""
{_POSITIONS},
ext AS (SELECT "partition", min("offset") AS smallest FROM log_records WHERE topic = 'test' GROUP BY ALL),
st AS (SELECT e."partition", coalesce(greatest(p.until_offset, e.smallest), e.smallest) AS start
       FROM ext e LEFT JOIN positions p ON p.topic = 'test' AND p.group_id = 'test' AND p."partition" = e."partition"),
base AS (SELECT coalesce(max(commit_seq) + 1, 0) AS base FROM offset_ledger WHERE topic = 'test' AND group_id = 'test')"""

RESUMABLE_WORD_COUNT_SQL = f"""
WITH {_words_cte()}, {_RESUMABLE_CTE}
SELECT CAST(base.base + floor((t."offset" - st.start) / 50000) AS BIGINT) AS batch_id, word, count(*) AS "count"
FROM tokens t JOIN st USING ("partition"), base
WHERE t.topic = 'test' AND t."offset" >= st.start GROUP BY ALL
"""

STREAM_RESUMABLE_WORD_COUNT_SQL = f"""
WITH {_words_cte()}, {_RESUMABLE_CTE}
SELECT word, count(*) AS "count" FROM tokens t JOIN st USING ("partition")
WHERE t.topic = 'test' AND t."offset" >= st.start GROUP BY word
"""

RESUMABLE_OFFSET_COMMITS_SQL = f"""
WITH {_RESUMABLE_CTE}
SELECT 'test' AS topic, 'test' AS group_id, r."partition", max(r."offset") + 1 AS until_offset,
       CAST(base.base + floor((r."offset" - st.start) / 50000) AS BIGINT) AS commit_seq
FROM (SELECT DISTINCT "partition", "offset" FROM log_records WHERE topic = 'test') r JOIN st USING ("partition"), base
WHERE r."offset" >= st.start GROUP BY r."partition", commit_seq
"""

RUNNING_WORD_TOTALS_SQL = f"""
WITH {_words_cte()}
SELECT word, count(*) AS total,
       max(to_timestamp((epoch_us("timestamp") // 1000000) - ((epoch_us("timestamp") // 1000000) % 6))) AS last_batch_start
FROM tokens WHERE topic = 'test' GROUP BY word
"""

STREAM_DEDUP_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", headers FROM log_records WHERE topic = 'test'),
m AS (SELECT "partition", "offset", decode(list_filter(headers, lambda h: h.key = 'msg_id')[1].value) AS t FROM r),
i AS (SELECT "partition", "offset", CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS msg_id FROM m),
f AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY "partition", "offset") AS k FROM i)
SELECT "partition", "offset", msg_id FROM f WHERE msg_id IS NULL OR k = 1
"""

DAILY_WORD_TOTALS_UPSERT_SQL = f"""
WITH {_words_cte()}
SELECT topic, CAST(to_timestamp((epoch_us("timestamp") // 1000000) - ((epoch_us("timestamp") // 1000000) % 86400)) AT TIME ZONE 'UTC' AS DATE) AS day,
       word, count(*) AS "count"
FROM tokens GROUP BY ALL
"""

SUBSCRIPTION_WORD_COUNTS_SQL = f"""
WITH {_words_cte()}, {_POSITIONS},
ext AS (SELECT topic, "partition", min("offset") AS smallest, max("offset") + 1 AS e FROM log_records GROUP BY ALL),
st AS (
  SELECT s.group_id, s.topic, x."partition",
         CASE s.start_from WHEN 'earliest' THEN x.smallest WHEN 'latest' THEN x.e
              ELSE coalesce(least(greatest(p.until_offset, x.smallest), x.e), x.smallest) END AS start
  FROM subscriptions s JOIN ext x USING (topic)
  LEFT JOIN positions p ON p.topic = s.topic AND p.group_id = s.group_id AND p."partition" = x."partition"
)
SELECT st.group_id, t.word, count(*) AS "count"
FROM tokens t JOIN st ON st.topic = t.topic AND st."partition" = t."partition" AND t."offset" >= st.start
GROUP BY ALL
"""
