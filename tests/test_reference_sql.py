"""Every job that has a DuckDB reference query returns the same rows on the small tables."""

import pytest

from streamtally.plans import batches, offsets, publishing, records, words
from streamtally.streaming import jobs as streams
from tests.helpers import assert_same, duck

CASES = [
    (words.tokenize_messages, words.TOKENIZE_MESSAGES_SQL),
    (words.whole_log_word_count, words.WHOLE_LOG_WORD_COUNT_SQL),
    (words.word_count_by_topic, words.WORD_COUNT_BY_TOPIC_SQL),
    (words.word_count_by_partition, words.WORD_COUNT_BY_PARTITION_SQL),
    (words.word_count_by_key, words.WORD_COUNT_BY_KEY_SQL),
    (words.interval_word_count, words.INTERVAL_WORD_COUNT_SQL),
    (words.batch_preview, words.BATCH_PREVIEW_SQL),
    (words.sliding_window_word_count, words.SLIDING_WINDOW_WORD_COUNT_SQL),
    (words.top_words_per_hour, words.TOP_WORDS_PER_HOUR_SQL),
    (words.trending_words, words.TRENDING_WORDS_SQL),
    (words.distinct_words_per_minute, words.DISTINCT_WORDS_PER_MINUTE_SQL),
    (words.first_seen_words, words.FIRST_SEEN_WORDS_SQL),
    (words.message_length_stats, words.MESSAGE_LENGTH_STATS_SQL),
    (records.decode_messages, records.DECODE_MESSAGES_SQL),
    (records.dedup_log, records.DEDUP_LOG_SQL),
    (records.land_message_log, records.LAND_MESSAGE_LOG_SQL),
    (records.partition_scan, records.PARTITION_SCAN_SQL),
    (records.partition_dump, records.PARTITION_DUMP_SQL),
    (records.partition_offset_bounds, records.PARTITION_OFFSET_BOUNDS_SQL),
    (records.offset_gaps, records.OFFSET_GAPS_SQL),
    (records.late_records, records.LATE_RECORDS_SQL),
    (records.partition_throughput, records.PARTITION_THROUGHPUT_SQL),
    (records.key_skew, records.KEY_SKEW_SQL),
    (records.message_quality_audit, records.MESSAGE_QUALITY_AUDIT_SQL),
    (records.retry_duplicates, records.RETRY_DUPLICATES_SQL),
    (records.key_activity_sessions, records.KEY_ACTIVITY_SESSIONS_SQL),
    (records.item_purchase_funnel, records.ITEM_PURCHASE_FUNNEL_SQL),
    (offsets.offset_lookup, offsets.OFFSET_LOOKUP_SQL),
    (offsets.resume_scan, offsets.RESUME_SCAN_SQL),
    (offsets.offset_store_export, offsets.OFFSET_STORE_EXPORT_SQL),
    (offsets.offset_store_import, offsets.OFFSET_STORE_IMPORT_SQL),
    (offsets.migrate_offset_store, offsets.MIGRATE_OFFSET_STORE_SQL),
    (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (offsets.consumer_time_lag, offsets.CONSUMER_TIME_LAG_SQL),
    (offsets.offset_rewinds, offsets.OFFSET_REWINDS_SQL),
    (offsets.consumption_progress, offsets.CONSUMPTION_PROGRESS_SQL),
    (offsets.stale_positions, offsets.STALE_POSITIONS_SQL),
    (offsets.subscription_start_positions, offsets.SUBSCRIPTION_START_POSITIONS_SQL),
    (offsets.catch_up_plan, offsets.CATCH_UP_PLAN_SQL),
    (offsets.rewind_group_to_time, offsets.REWIND_GROUP_TO_TIME_SQL),
    (offsets.positions_upsert, offsets.POSITIONS_UPSERT_SQL),
    (offsets.ledger_range_audit, offsets.LEDGER_RANGE_AUDIT_SQL),
    (batches.rate_capped_batches, batches.RATE_CAPPED_BATCHES_SQL),
    (batches.offset_ranges, batches.OFFSET_RANGES_SQL),
    (publishing.encode_messages, publishing.ENCODE_MESSAGES_SQL),
    (publishing.delivery_report, publishing.DELIVERY_REPORT_SQL),
    (streams.live_word_count, streams.LIVE_WORD_COUNT_SQL),
    (streams.group_word_count, streams.GROUP_WORD_COUNT_SQL),
    (streams.resumable_word_count, streams.RESUMABLE_WORD_COUNT_SQL),
    (streams.resumable_offset_commits, streams.RESUMABLE_OFFSET_COMMITS_SQL),
    (streams.stream_resumable_word_count, streams.STREAM_RESUMABLE_WORD_COUNT_SQL),
    (streams.running_word_totals, streams.RUNNING_WORD_TOTALS_SQL),
    (streams.stream_dedup_messages, streams.STREAM_DEDUP_MESSAGES_SQL),
    (streams.stream_land_log, records.LAND_MESSAGE_LOG_SQL),
    (streams.daily_word_totals_upsert, streams.DAILY_WORD_TOTALS_UPSERT_SQL),
    (streams.subscription_word_counts, streams.SUBSCRIPTION_WORD_COUNTS_SQL),
]

FAST = {"whole_log_word_count", "late_records", "offset_gaps", "consumer_lag", "ledger_range_audit",
        "land_message_log", "consumer_time_lag", "offset_store_import", "delivery_report", "key_activity_sessions", "resume_scan",
        "word_count_by_key", "message_quality_audit", "retry_duplicates", "offset_rewinds", "partition_dump", "trending_words", "item_purchase_funnel"}


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in FAST], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
