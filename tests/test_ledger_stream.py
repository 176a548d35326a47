"""A stream that starts from the ledger and commits after its counts. All records are made up."""

import pytest

from streamtally.operators.offsets import lookup_positions
from streamtally.sources.tables import read_log_stream
from streamtally.streaming import resumable
from tests.test_streams import land


def run(spark, scratch, checkpoint, cap=2):
    stream = read_log_stream(spark, f"{scratch}/log", 1)
    ledger = f"{scratch}/ledger"
    resumable.stream_from_ledger(stream, ledger, ledger, f"{scratch}/out", f"{scratch}/{checkpoint}", "test", "g", cap)


def totals(spark, scratch):
    found = {}
    for r in resumable.committed_counts(spark, f"{scratch}/out", resumable.read_commits(spark, f"{scratch}/ledger"), "test", "g").collect():
        found[r.word] = found.get(r.word, 0) + r["count"]
    return found


def position(spark, scratch):
    ledger = resumable.read_commits(spark, f"{scratch}/ledger")
    return {r.partition: r.until_offset for r in lookup_positions(ledger, "test", "g").collect()}


def test_goes_on_from_the_ledger_with_a_new_checkpoint(spark, scratch):
    land(f"{scratch}/log", "a.parquet", [(0, 10, "red", 0), (0, 11, "red blue", 1), (0, 12, None, 2), (1, 5, "blue", 3)])
    run(spark, scratch, "first")
    assert totals(spark, scratch) == {"red": 2, "blue": 2}
    assert position(spark, scratch) == {0: 13, 1: 6}
    land(f"{scratch}/log", "b.parquet", [(0, 11, "red blue", 1), (0, 13, "green", 4)])
    run(spark, scratch, "second")
    assert totals(spark, scratch) == {"red": 2, "blue": 2, "green": 1}
    assert position(spark, scratch) == {0: 14, 1: 6}


def test_no_batch_reads_more_than_its_cap(spark, scratch):
    land(f"{scratch}/log", "a.parquet", [(p, o, "x", o) for p in (0, 1) for o in range(7 + p)])
    run(spark, scratch, "first", cap=3)
    commits = resumable.read_commits(spark, f"{scratch}/ledger").orderBy("partition", "commit_seq").collect()
    assert [(r.partition, r.commit_seq, r.until_offset) for r in commits] == [(0, 0, 3), (0, 1, 6), (0, 2, 7), (1, 0, 3), (1, 1, 6), (1, 2, 8)]
    preview = spark.read.parquet(f"{scratch}/out/preview").orderBy("batch_id").collect()
    assert [(r.batch_id, r["rank"], r.word, r["count"]) for r in preview] == [(0, 1, "x", 6), (1, 1, "x", 6), (2, 1, "x", 3)]


def test_crash_between_counts_and_commit(spark, scratch, monkeypatch):
    land(f"{scratch}/log", "a.parquet", [(0, 0, "red", 0), (0, 1, "blue", 1), (0, 2, None, 2)])

    def crash(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(resumable, "append_rows", crash)
        with pytest.raises(Exception, match="stopped before the commit"):
            run(spark, scratch, "first")
    assert totals(spark, scratch) == {}
    assert spark.read.parquet(f"{scratch}/out/counts").where("word is not null").count() == 2
    run(spark, scratch, "first")
    assert totals(spark, scratch) == {"red": 1, "blue": 1}
    run(spark, scratch, "second")
    assert totals(spark, scratch) == {"red": 1, "blue": 1}


def test_records_that_arrive_late_count_once(spark, scratch):
    made_up = {"a": [(0, 10, "red", 0), (0, 15, "blue", 5)], "b": [(0, 12, "late", 2), (0, 15, "blue", 5)], "c": [(0, 3, "later", 1), (0, 12, "late", 2)]}
    for name, rows in made_up.items():
        land(f"{scratch}/log", f"{name}.parquet", rows)
        run(spark, scratch, "first" if name < "c" else "second")
        assert position(spark, scratch) == {0: 16}
    assert totals(spark, scratch) == {"red": 1, "blue": 1, "late": 1, "later": 1}


def test_a_long_backlog_is_committed_in_parts(spark, scratch, monkeypatch):
    land(f"{scratch}/log", "a.parquet", [(p, o, f"w{o}", o) for p in (0, 1) for o in range(12 - p)])
    log = spark.read.parquet(f"{scratch}/log")
    monkeypatch.setattr(resumable, "BATCHES_PER_COMMIT", 2)
    append, appended = resumable.append_rows, []

    def crash_at_third(*args):
        if len(appended) == 2:
            raise RuntimeError("stopped in the third part")
        appended.append(append(*args))

    def count():
        ledger = resumable.read_commits(spark, f"{scratch}/ledger")
        resumable.run_resumable_count(spark, log, ledger, f"{scratch}/ledger", f"{scratch}/out", "test", "g", 2)

    with monkeypatch.context() as m:
        m.setattr(resumable, "append_rows", crash_at_third)
        with pytest.raises(RuntimeError, match="third part"):
            count()
    assert position(spark, scratch) == {0: 8, 1: 8}
    count()
    assert position(spark, scratch) == {0: 12, 1: 11}
    assert totals(spark, scratch) == {f"w{o}": 2 if o < 11 else 1 for o in range(12)}
