"""Word counting.

Counting is ``explode`` of the space-split body followed by a grouped ``count``: Spark plans a partial
count per map task, one exchange on the grouping key, and a final count, so frequent words are
collapsed before the shuffle and never skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, space_split
from streamtally.functions.timebuckets import floor_time
from streamtally.operators.records import KEY, dealt_by_size, distinct_records


def record_texts(log: DataFrame, *cols: str | Column, together: Sequence[str] = KEY) -> DataFrame:
    """One row per record with its decoded body as ``text`` plus ``cols``.

    A large log is dealt to tasks by ``together``: columns in which copies of a record agree.
    """
    rows = dealt_by_size(log.select(*KEY, "value", *cols), log.count(), *together)
    return rows.distinct().withColumn("text", decode_utf8("value")).drop("value")


def explode_words(texts: DataFrame, text_col: str = "text", with_pos: bool = False) -> DataFrame:
    """One row per token of ``text_col`` (``word``, and ``pos`` when asked); other columns kept."""
    keep = [c for c in texts.columns if c != text_col]
    if with_pos:
        return texts.select(*keep, F.posexplode(space_split(text_col)).alias("pos", "word"))
    return texts.select(*keep, F.explode(space_split(text_col)).alias("word"))


def tokenize(log: DataFrame) -> DataFrame:
    """One row per token: topic, partition, offset, pos (0-based), word."""
    texts = record_texts(log)
    return explode_words(texts, with_pos=True).select(
        "topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "word"
    )


def count_words(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Word counts over distinct records, grouped by the log columns ``by`` and the word."""
    by = list(by)
    extra = [c for c in by if c not in ("topic", "partition", "offset")]
    texts = record_texts(log, *extra)
    return explode_words(texts).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def interval_counts(log: DataFrame, seconds: int, name: str = "batch_start") -> DataFrame:
    """Word counts per epoch-aligned interval of record time.

    In a large log the records of an interval meet in one task, so its words are counted without another shuffle.
    """
    texts = record_texts(log, floor_time("timestamp", seconds).alias(name), together=[name])
    return explode_words(texts).groupBy(name, "word").agg(F.count(F.lit(1)).alias("count"))


def sliding_counts(log: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Word counts over windows [s, s + size) for every s a multiple of ``slide_s``.

    Each record's tokens are emitted once per window covering its timestamp (size / slide windows)
    and counted in one aggregation; the partial count per task absorbs the fan-out before the shuffle.
    """
    if size_s % slide_s != 0:
        raise ValueError("window size must be a multiple of the slide")
    k = size_s // slide_s
    texts = record_texts(log, floor_time("timestamp", slide_s).alias("bucket"))
    tokens = explode_words(texts).select("bucket", "word")
    shifts = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("shift")
    fanned = tokens.select("word", "bucket", shifts).select(
        "word", F.timestamp_micros(F.unix_micros("bucket") - F.col("shift") * F.lit(slide_s * 1_000_000)).alias("window_start")
    )
    return fanned.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


# Salt buckets for the first phase of a per-group top-k.
TOP_K_SALTS = 64


def top_words(counts: DataFrame, group: Sequence[str], k: int, salts: int = TOP_K_SALTS, by: str = "count") -> DataFrame:
    """Keep ranks 1..k per group: ``by`` descending, then word ascending in code point order.

    Two phases, so a group with a huge vocabulary is never ranked in one task: words are spread over
    ``salts`` buckets by hash and the top k of each bucket survive; the final ranking sees at most
    ``salts x k`` rows per group. The order is total, so the result equals a single ranking.
    """
    order = [F.col(by).desc(), F.col("word").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("word"), F.lit(salts)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k)


def vocabulary_per_minute(log: DataFrame) -> DataFrame:
    """Per topic and UTC minute: records, tokens and distinct words.

    Records are counted from the key columns alone, so message bodies are read and shuffled once.
    """
    minute = floor_time("timestamp", 60).alias("minute_start")
    texts = record_texts(log, minute)
    per_word = explode_words(texts).groupBy("topic", "minute_start", "word").agg(F.count(F.lit(1)).alias("n"))
    vocab = per_word.groupBy("topic", "minute_start").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    records = distinct_records(log, minute).groupBy("topic", "minute_start").agg(F.count(F.lit(1)).alias("records"))
    return records.join(vocab, ["topic", "minute_start"], "left").select(
        "topic",
        "minute_start",
        "records",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def first_seen(log: DataFrame) -> DataFrame:
    """Per word: first timestamp, its record (ties to smallest partition, then offset), occurrences.

    Tokens are grouped by word at once: each task reduces its own to one row per word before the shuffle.
    """
    tokens = explode_words(record_texts(log, "timestamp"))
    agg = tokens.groupBy("word").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("occurrences")
    )
    return agg.select(
        "word",
        F.col("first.timestamp").alias("first_seen"),
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "occurrences",
    )


def message_length_stats(log: DataFrame) -> DataFrame:
    """Per topic over non-null bodies: count, min/max/avg length in code points, average tokens."""
    text = decode_utf8("value")
    recs = distinct_records(
        log.where(F.col("value").isNotNull()),
        F.char_length(text).alias("chars"),
        F.size(space_split(text)).alias("tokens"),
    )
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("values"),
        F.min("chars").cast("bigint").alias("min_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
        F.avg("chars").alias("avg_chars"),
        F.avg("tokens").alias("avg_tokens"),
    )


def trending(log: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` words of each topic and UTC hour whose share rose most against the ``hours`` before.

    Words are ranked by the log-likelihood ratio of their two counts. A word's earlier count is a running
    sum over its own hours (at most one row per hour of the log), so a frequent word is never sorted whole.
    """
    hourly = count_words(log.withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600)), ["topic", "hour"])
    before = Window.orderBy("hour").rangeBetween(-hours, -1)
    words = hourly.withColumn("before", F.coalesce(F.sum("count").over(before.partitionBy("topic", "word")), F.lit(0)))
    sizes = hourly.groupBy("topic", "hour").agg(F.sum("count").alias("n"))
    sizes = sizes.withColumn("m", F.sum("n").over(before.partitionBy("topic"))).where("m > 0")
    a, b, n, m = (F.col(c).cast("double") for c in ("count", "before", "n", "m"))
    rate = (a + b) / (n + m)
    earlier = F.when(F.col("before") > 0, b * F.ln(b / (m * rate))).otherwise(0.0)
    risen = words.join(sizes, ["topic", "hour"]).where(a / n > b / m)
    scored = risen.withColumn("score", 2 * (a * F.ln(a / (n * rate)) + earlier))
    hour_start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
    return top_words(scored, ["topic", "hour"], k, by="score").select("topic", hour_start, "rank", "word", "count", "before", "score")
