"""Jobs over a made-up data folder where there is nothing left to read return empty results."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamtally.streaming import jobs
from tests.test_streams import ARROW_LOG

T0 = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


@pytest.fixture
def quiet_dir(scratch):
    """Records of topic test stamped before the live start, all behind group test's stored position."""
    rows = [("test", 0, o, None, None if o % 2 else b"", T0 + dt.timedelta(seconds=o), 0, None) for o in range(10, 20)]
    pq.write_table(pa.Table.from_pylist([dict(zip(ARROW_LOG.names, r)) for r in rows], schema=ARROW_LOG),
                   os.path.join(scratch, "log_records.parquet"))
    ledger = pa.table({
        "topic": ["test"], "group_id": ["test"], "partition": pa.array([0], pa.int32()),
        "until_offset": pa.array([20], pa.int64()), "commit_seq": pa.array([3], pa.int64()),
        "committed_at": pa.array([T0], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(ledger, os.path.join(scratch, "offset_ledger.parquet"))
    subs = pa.table({
        "group_id": ["late"], "topic": ["test"], "start_from": ["latest"],
        "max_rate_per_partition": pa.array([None], pa.int32()), "interval_s": pa.array([5], pa.int32()),
    })
    pq.write_table(subs, os.path.join(scratch, "subscriptions.parquet"))
    return scratch


@pytest.mark.parametrize("job", [
    jobs.group_word_count,
    jobs.live_word_count,
    jobs.resumable_word_count,
    jobs.resumable_offset_commits,
    jobs.stream_resumable_word_count,
    jobs.subscription_word_counts,
    jobs.daily_word_totals_upsert,
    jobs.running_word_totals,
])
def test_nothing_to_read(spark, quiet_dir, job):
    # Null and empty bodies only, positions at the end, a subscription starting at the latest offset.
    out = job(spark, quiet_dir)
    if job is jobs.daily_word_totals_upsert or job is jobs.running_word_totals:
        # Empty bodies still yield the empty word; null bodies yield nothing.
        assert {r.word for r in out.collect()} <= {""}
    else:
        assert out.count() == 0


def test_mirror_of_an_absent_topic_is_empty(spark, quiet_dir):
    assert jobs.mirror_topic(spark, quiet_dir, topic="absent").count() == 0
    assert jobs.stream_dedup_messages(spark, quiet_dir, topic="absent").count() == 0
