"""Word-count jobs over the whole landed log.

Every job counts each record once (landed copies are dropped), decodes bodies with UTF-8 repair and
splits them exactly as Java's ``String.split(" ")``. Each ``*_SQL`` constant restates the job for
DuckDB over the same tables, as a reference for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.normalize import needs_nfc, normalized_words
from streamtally.functions.text import decode_utf8
from streamtally.functions.timebuckets import floor_time
from streamtally.operators import words as W
from streamtally.operators.records import distinct_records
from streamtally.plans import common
from streamtally.plans.duck import RECORD_TEXTS, floor_ts, space_split, utf8_repair

TEST_TOPIC = "test"


def tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token with its record position and 0-based index in the body."""
    return W.tokenize(common.log(spark, base_dir))


TOKENIZE_MESSAGES_SQL = f"""
WITH {RECORD_TEXTS},
pos AS (
  SELECT topic, "partition", "offset", unnest(range(len(t))) AS i, t FROM
  (SELECT topic, "partition", "offset", {space_split('text')} AS t FROM texts)
)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS pos, t[i + 1] AS word FROM pos
"""


def whole_log_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word across all topics, as one batch."""
    return W.count_words(common.log(spark, base_dir))


WHOLE_LOG_WORD_COUNT_SQL = f"""
WITH {RECORD_TEXTS}
SELECT word, count(*) AS "count" FROM tokens GROUP BY word
"""


def word_count_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per topic over the whole log."""
    return W.count_words(common.log(spark, base_dir), ["topic"])


WORD_COUNT_BY_TOPIC_SQL = f"""
WITH {RECORD_TEXTS}
SELECT topic, word, count(*) AS "count" FROM tokens GROUP BY topic, word
"""


def word_count_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per topic partition, the unit a consumer reads and its offsets track."""
    return W.count_words(common.log(spark, base_dir), ["topic", "partition"])


WORD_COUNT_BY_PARTITION_SQL = f"""
WITH {RECORD_TEXTS}
SELECT topic, "partition", word, count(*) AS "count" FROM tokens GROUP BY topic, "partition", word
"""


def word_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per topic and decoded key; all null keys form one group."""
    log = common.log(spark, base_dir).withColumn("key", decode_utf8("key"))
    return W.count_words(log, ["topic", "key"])


WORD_COUNT_BY_KEY_SQL = f"""
WITH {RECORD_TEXTS}
SELECT topic, {utf8_repair('key')} AS key, word, count(*) AS "count" FROM tokens GROUP BY ALL
"""


def interval_word_count(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, seconds: int = 6) -> DataFrame:
    """Counts per epoch-aligned interval of record time: the repeatable form of live batches."""
    t = common.log(spark, base_dir).where(F.col("topic") == F.lit(topic))
    return W.interval_counts(t, seconds)


INTERVAL_WORD_COUNT_SQL = f"""
WITH {RECORD_TEXTS}
SELECT {floor_ts('"timestamp"', 6)} AS batch_start, word, count(*) AS "count"
FROM tokens WHERE topic = 'test' GROUP BY ALL
"""


def batch_preview(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, seconds: int = 6, rows: int = 10) -> DataFrame:
    """The ten most frequent words of every interval, count descending then word."""
    counts = interval_word_count(spark, base_dir, topic, seconds)
    return W.top_words(counts, ["batch_start"], rows).select("batch_start", "rank", "word", "count")


BATCH_PREVIEW_SQL = f"""
WITH {RECORD_TEXTS},
c AS (
  SELECT {floor_ts('"timestamp"', 6)} AS batch_start, word, count(*) AS "count"
  FROM tokens WHERE topic = 'test' GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY "count" DESC, word ASC) AS INTEGER) AS rank FROM c
)
SELECT batch_start, rank, word, "count" FROM r WHERE rank <= 10
"""


def sliding_window_word_count(
    spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC, size_s: int = 10, slide_s: int = 5
) -> DataFrame:
    """Counts over 10-second windows sliding every 5 seconds; each record falls in two windows."""
    t = common.log(spark, base_dir).where(F.col("topic") == F.lit(topic))
    return W.sliding_counts(t, size_s, slide_s)


SLIDING_WINDOW_WORD_COUNT_SQL = f"""
WITH {RECORD_TEXTS},
b AS (SELECT {floor_ts('"timestamp"', 5)} AS s, word FROM tokens WHERE topic = 'test')
SELECT window_start, word, count(*) AS "count" FROM (
  SELECT s AS window_start, word FROM b
  UNION ALL
  SELECT s - INTERVAL 5 SECOND AS window_start, word FROM b
) GROUP BY ALL
"""


def top_words_per_hour(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent words of each topic in each UTC hour."""
    log = common.log(spark, base_dir).withColumn("hour_start", floor_time("timestamp", 3600))
    counts = W.count_words(log, ["topic", "hour_start"])
    return W.top_words(counts, ["topic", "hour_start"], k).select("topic", "hour_start", "rank", "word", "count")


TOP_WORDS_PER_HOUR_SQL = f"""
WITH {RECORD_TEXTS},
c AS (SELECT topic, {floor_ts('"timestamp"', 3600)} AS hour_start, word, count(*) AS "count" FROM tokens GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic, hour_start ORDER BY "count" DESC, word) AS INTEGER) AS rank FROM c)
SELECT topic, hour_start, rank, word, "count" FROM r WHERE rank <= 5
"""


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each topic and hour whose use rose most against the 24 hours before."""
    return W.trending(common.log(spark, base_dir))


TRENDING_WORDS_SQL = f"""
WITH {RECORD_TEXTS},
c AS (SELECT topic, epoch_us("timestamp") // 3600000000 AS h, word, count(*) AS a FROM tokens GROUP BY ALL),
w AS (SELECT *, coalesce(sum(a) OVER (PARTITION BY topic, word ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS b FROM c),
t AS (SELECT topic, h, sum(a) AS n FROM c GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY topic ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m FROM t),
r AS (SELECT *, (a + b)::DOUBLE / (n + m) AS r FROM w JOIN s USING (topic, h) WHERE m > 0 AND a * m > b * n),
q AS (SELECT *, 2 * (a * ln(a / (n * r)) + CASE WHEN b > 0 THEN b * ln(b / (m * r)) ELSE 0 END) AS score FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY topic, h ORDER BY score DESC, word) AS rank FROM q)
SELECT topic, to_timestamp(h * 3600) AS hour_start, rank, word, a AS "count", b AS before, score FROM k WHERE rank <= 10
"""


def distinct_words_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary size per topic and UTC minute: records, tokens and distinct words."""
    return W.vocabulary_per_minute(common.log(spark, base_dir))


DISTINCT_WORDS_PER_MINUTE_SQL = f"""
WITH {RECORD_TEXTS},
r AS (SELECT topic, {floor_ts('"timestamp"', 60)} AS minute_start, count(*) AS records FROM texts GROUP BY ALL),
w AS (SELECT topic, {floor_ts('"timestamp"', 60)} AS minute_start, count(*) AS tokens, count(DISTINCT word) AS distinct_words
      FROM tokens GROUP BY ALL)
SELECT r.topic, r.minute_start, r.records, coalesce(w.tokens, 0) AS tokens, coalesce(w.distinct_words, 0) AS distinct_words
FROM r LEFT JOIN w USING (topic, minute_start)
"""


def first_seen_words(spark: SparkSession, base_dir: str, topic: str = TEST_TOPIC) -> DataFrame:
    """When each word of a topic first appeared, where, and how often it occurred."""
    t = common.log(spark, base_dir).where(F.col("topic") == F.lit(topic))
    return W.first_seen(t)


FIRST_SEEN_WORDS_SQL = f"""
WITH {RECORD_TEXTS},
t AS (SELECT * FROM tokens WHERE topic = 'test')
SELECT word,
       min("timestamp") AS first_seen,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS occurrences
FROM t GROUP BY word
"""


def message_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Body length per topic in code points and in tokens."""
    return W.message_length_stats(common.log(spark, base_dir))


MESSAGE_LENGTH_STATS_SQL = f"""
WITH {RECORD_TEXTS}
SELECT topic, count(*) AS "values", min(length(text)) AS min_chars, max(length(text)) AS max_chars,
       avg(length(text)) AS avg_chars, avg(len({space_split('text')})) AS avg_tokens
FROM texts WHERE text IS NOT NULL GROUP BY topic
"""


def normalized_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of canonical word forms: NFC, White_Space splitting, edge punctuation stripped, lower case."""
    recs = distinct_records(common.log(spark, base_dir), "value").select(decode_utf8("value").alias("text"))
    # Only text with characters NFC could change goes through Python; the rest stays in the JVM.
    sensitive = recs.where(needs_nfc(F.col("text"))).select(F.explode(normalized_words(F.col("text"))).alias("word"))
    plain = recs.where(~needs_nfc(F.col("text"))).select(F.explode(normalized_words(F.col("text"), composed=True)).alias("word"))
    words = sensitive.unionByName(plain)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
