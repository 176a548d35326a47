"""Stream behaviour over small landed files: reset per batch, restart, replay after a failure.

All records here are made up for the tests.
"""

import datetime as dt
import os
from inspect import signature

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.operators.offsets import current_positions
from streamtally.plans.offsets import positions_table
from streamtally.sources.schemas import LEDGER_SCHEMA
from streamtally.sources.tables import read_log_stream
from streamtally.streaming import resumable, stateful
from streamtally.streaming.wordcounts import IntervalCountWriter, count_from_positions, read_interval_counts
from streamtally.streaming.common import run_until_caught_up
from streamtally.streaming.memory import RecordMemory, once_per_record

ARROW_LOG = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestamp_type", pa.int32()),
        ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
    ]
)
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(folder, name, rows):
    """Write one landed file: rows of (partition, offset, value text, bytes or None, seconds after T0)."""
    os.makedirs(folder, exist_ok=True)
    data = {
        "topic": ["test"] * len(rows),
        "partition": [r[0] for r in rows],
        "offset": [r[1] for r in rows],
        "key": [None] * len(rows),
        "value": [r[2] if r[2] is None or isinstance(r[2], bytes) else r[2].encode() for r in rows],
        "timestamp": [T0 + dt.timedelta(seconds=r[3]) for r in rows],
        "timestamp_type": [0] * len(rows),
        "headers": [None] * len(rows),
    }
    path = os.path.join(folder, name)
    pq.write_table(pa.table(data, schema=ARROW_LOG), path)
    # Streams take files by time of change; files landed in the same instant would come in any order.
    changed = os.path.getmtime(path) - 1000 + len(os.listdir(folder))
    os.utime(path, (changed, changed))


def batch_counts(spark, out_dir):
    c = spark.read.parquet(f"{out_dir}/counts")
    return {
        (r.micro_batch, r.word): r.n
        for r in c.groupBy("micro_batch", "word").agg(F.sum("count").alias("n")).collect()
    }


def run_counts(spark, src, out, ck, writer=None):
    stream = read_log_stream(spark, src, max_files_per_trigger=1)
    if writer is None:
        starts = spark.createDataFrame([], "topic string, partition int, start_offset bigint")
        count_from_positions(stream, starts, out, ck, "test", 6, "all")
    else:
        run_until_caught_up(stream.where(F.col("topic") == "test"), ck, once_per_record(writer, f"{out}/read", ck))


def test_counts_reset_every_batch_and_restart_resumes(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(src, "a.parquet", [(0, 0, "three one one one two two two", 0)])
    run_counts(spark, src, out, ck)
    land(src, "b.parquet", [(0, 1, "one two", 1)])
    run_counts(spark, src, out, ck)
    got = batch_counts(spark, out)
    assert got == {(0, "three"): 1, (0, "one"): 3, (0, "two"): 3, (1, "one"): 1, (1, "two"): 1}
    # Idle: nothing new, no new batch.
    run_counts(spark, src, out, ck)
    assert batch_counts(spark, out) == got


def test_copies_in_later_files_and_null_values(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(src, "a.parquet", [(0, 0, "x y", 0), (0, 1, None, 0)])
    land(src, "b.parquet", [(0, 0, "x y", 0), (0, 2, "y", 7)])
    run_counts(spark, src, out, ck)
    totals = {(r.batch_start, r.word): r["count"] for r in read_interval_counts(spark, out).collect()}
    assert sum(totals.values()) == 3
    assert sorted(w for _, w in totals) == ["x", "y", "y"]


class FailingOnce(IntervalCountWriter):
    """Writes a batch's counts, then fails before the batch is marked done."""

    def __init__(self, out_dir, fail_batch):
        super().__init__(out_dir, 6)
        self.fail_batch = fail_batch

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == self.fail_batch:
            raise RuntimeError("injected failure after the counts were written")


def test_failure_after_write_replays_without_duplicates(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(src, "a.parquet", [(0, 0, "three one one one two two two", 0)])
    land(src, "b.parquet", [(0, 1, "one two", 1)])
    with pytest.raises(Exception):
        run_counts(spark, src, out, ck, FailingOnce(out, 1))
    run_counts(spark, src, out, ck, IntervalCountWriter(out, 6))
    assert batch_counts(spark, out) == {(0, "three"): 1, (0, "one"): 3, (0, "two"): 3, (1, "one"): 1, (1, "two"): 1}


def test_resumable_count_commits_after_counts_and_resumes(spark, scratch):
    src = f"{scratch}/in"
    land(src, "a.parquet", [(0, o, f"w{o % 3}", o) for o in range(10)] + [(1, o, "z", o) for o in range(5, 8)])
    log = spark.read.schema(stateful_log_schema()).parquet(src)
    ledger_path = f"{scratch}/ledger"
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    resumable.run_resumable_count(spark, log, empty, ledger_path, f"{scratch}/out", "test", "g", 4)
    commits = resumable.read_commits(spark, ledger_path)
    pos = {r.partition: r.until_offset for r in current_positions(commits).collect()}
    assert pos == {0: 10, 1: 8}
    per_batch = {(r.partition, r.commit_seq): r.until_offset for r in commits.collect()}
    assert per_batch == {(0, 0): 4, (0, 1): 8, (0, 2): 10, (1, 0): 8}
    # A second run finds nothing new: no new commits, counts unchanged.
    resumable.run_resumable_count(spark, log, commits, ledger_path, f"{scratch}/out", "test", "g", 4)
    assert resumable.read_commits(spark, ledger_path).count() == 4
    counts = resumable.committed_counts(spark, f"{scratch}/out", resumable.read_commits(spark, ledger_path), "test", "g")
    assert sum(r["count"] for r in counts.collect()) == 13


def stateful_log_schema():
    from streamtally.sources.schemas import LOG_SCHEMA

    return LOG_SCHEMA


def test_daily_merge_is_idempotent_per_batch(spark, scratch, monkeypatch):
    src, table, ck = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ck"
    land(src, "a.parquet", [(0, 0, "a b a", 0), (0, 1, "b", 90000)])

    def stop(*_):
        raise RuntimeError("stopped after the merge")

    with monkeypatch.context() as m:
        m.setattr(RecordMemory, "add", stop)
        with pytest.raises(Exception, match="stopped after the merge"):
            stateful.daily_totals(read_log_stream(spark, src), table, ck)
    stateful.daily_totals(read_log_stream(spark, src), table, ck)
    land(src, "b.parquet", [(0, 1, "b", 90000), (0, 2, "b", 90001)])
    stateful.daily_totals(read_log_stream(spark, src), table, ck)
    got = {(str(r.day), r.word): r["count"] for r in stateful.daily_totals_table(spark, table).read().collect()}
    assert got == {("2026-03-02", "a"): 2, ("2026-03-02", "b"): 1, ("2026-03-03", "b"): 2}


def test_positions_upsert_in_slices_equals_one_merge(spark, scratch):
    rows = [
        ("t", "g", 0, 50, 0, T0),
        ("t", "g", 0, 100, 1, T0),
        ("t", "g", 1, 300, 0, T0),
        ("t", "g", 1, 200, 1, T0),
        ("t", "g", 1, 200, 1, T0 + dt.timedelta(seconds=5)),
        ("t", "other", 2, 333, 0, T0),
    ]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    one, sliced = (positions_table(spark, f"{scratch}/{name}") for name in ("one", "sliced"))
    one.merge(ledger)
    for i in (3, 0, 5, 1, 4, 2):
        sliced.merge(ledger.where(F.col("until_offset") == rows[i][3]))
    sliced.merge(ledger)
    cols = ["topic", "group_id", "partition", "until_offset", "commit_seq", "committed_at"]
    a = sorted(tuple(r) for r in one.read().select(*cols).collect())
    b = sorted(tuple(r) for r in sliced.read().select(*cols).collect())
    assert a == b
    assert {(r[2], r[3]) for r in a} == {(0, 100), (1, 200), (2, 333)}


def test_land_stream_rejects_files_without_log_columns(spark, scratch):
    src = f"{scratch}/in"
    land(src, "a.parquet", [(0, 0, "ok", 0)])
    pq.write_table(pa.table({"something": ["else"]}), os.path.join(src, "b.parquet"))
    with pytest.raises(Exception, match="has another schema"):
        stateful.land_stream(read_log_stream(spark, src), f"{scratch}/out", f"{scratch}/ck")


def test_live_counts_with_processing_time_trigger(spark, scratch):
    from streamtally.streaming.wordcounts import start_live_counts

    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(src, "a.parquet", [(0, 0, "old words", 0), (0, 1, "new new", 6)])
    starts = spark.createDataFrame([("test", 0, 1)], "topic string, partition int, start_offset bigint")
    q = start_live_counts(read_log_stream(spark, src), starts, out, ck, "test", interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = {r.word: r["count"] for r in read_interval_counts(spark, out).collect()}
    assert got == {"new": 2}


def test_resumable_crash_between_counts_and_ledger_replays_once(spark, scratch, monkeypatch):
    src = f"{scratch}/in"
    land(src, "a.parquet", [(0, o, f"w{o % 2}", o) for o in range(9)])
    log = spark.read.schema(stateful_log_schema()).parquet(src)
    ledger_path, out = f"{scratch}/ledger", f"{scratch}/out"
    empty = spark.createDataFrame([], LEDGER_SCHEMA)

    real_append = resumable.append_rows
    def crash(df, path, partition_by=()):
        raise RuntimeError("injected failure between the counts and their ledger commit")

    monkeypatch.setattr(resumable, "append_rows", crash)
    with pytest.raises(RuntimeError):
        resumable.run_resumable_count(spark, log, empty, ledger_path, out, "test", "g", 4)
    monkeypatch.setattr(resumable, "append_rows", real_append)
    assert resumable.read_commits(spark, ledger_path).isEmpty()
    # Restart: read the ledger once more; the counts of the crashed run are replaced.
    resumable.run_resumable_count(spark, log, resumable.read_commits(spark, ledger_path), ledger_path, out, "test", "g", 4)
    commits = resumable.read_commits(spark, ledger_path)
    assert sorted((r.commit_seq, r.until_offset) for r in commits.collect()) == [(0, 4), (1, 8), (2, 9)]
    counts = resumable.committed_counts(spark, out, commits, "test", "g").collect()
    assert sum(r["count"] for r in counts) == 9
    assert {(r.batch_id, r.word): r["count"] for r in counts} == {(0, "w0"): 2, (0, "w1"): 2, (1, "w0"): 2, (1, "w1"): 2, (2, "w0"): 1}


def test_landing_rerun_leaves_table_unchanged(spark, scratch):
    from streamtally.plans.records import land_log

    src = f"{scratch}/in"
    # Made-up records: one malformed body, one landed copy.
    land(src, "a.parquet", [(0, 0, "ok", 0), (0, 1, b"bad \xff", 1), (0, 0, "ok", 0)])
    log = spark.read.schema(stateful_log_schema()).parquet(src)
    land_log(log, f"{scratch}/t", f"{scratch}/q")
    first = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect())
    land_log(log, f"{scratch}/t", f"{scratch}/q")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()) == first
    assert len(first) == 2
    quarantined = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.offset, r.value, r.malformed) for r in quarantined] == [(1, "bad \ufffd", True)]


def test_no_time_limit_on_counted_records():
    """A watermark on the de-duplication would drop late records that are no copies."""
    for job in (once_per_record, count_from_positions):
        assert not [name for name in signature(job).parameters if "horizon" in name]
