"""Sending missing messages with acknowledgements. All messages are made up."""

import os

from streamtally.plans import publishing
from streamtally.sources.schemas import LOG_SCHEMA, OUTGOING_SCHEMA
from streamtally.sources.tables import read_log


def test_failed_parts_are_reported_and_sent_by_the_next_run(spark, scratch, monkeypatch):
    monkeypatch.setattr(publishing, "OFFSETS_PER_FILE", 4)
    log_path = f"{scratch}/log"
    landed = [("test", 1, 5, None, b"old", None, 0, [("msg_id", b"3")]), ("test", 0, 9, None, b"old", None, 0, [("msg_id", b"04")])]
    spark.createDataFrame(landed, LOG_SCHEMA).write.parquet(log_path)
    outgoing = spark.createDataFrame([(i, "test" if i < 12 else "new", None if i % 2 else "k", None if i == 5 else "v") for i in range(15)], OUTGOING_SCHEMA)

    def run(name):
        report = publishing.deliver_missing(outgoing, read_log(spark, log_path), log_path, f"{scratch}/acks", name)
        return {r.msg_id: tuple(r)[1:] for r in report.collect()}

    # A folder in the place of a part's file makes its write fail.
    part = spark.sql("select xxhash64('test', 0, 3L)").first()[0]
    os.makedirs(f"{log_path}/first-{part}.parquet/_in_the_way")
    first = run("first")
    os.rename(f"{log_path}/first-{part}.parquet", f"{scratch}/moved")
    sending = [i for i in range(12) if i != 3]
    planned = dict(zip(sending, range(10, 21), strict=True))
    failed = {i for i, offset in planned.items() if offset // 4 == 3}
    assert len(failed) == 4
    for i, offset in planned.items():
        assert first[i] == (("test", None, None, False, "send Fail") if i in failed else ("test", 0, offset, True, f"0---{offset}"))
    assert first[3] == ("test", 1, 5, False, "1---5")
    assert [first[i][2] for i in (12, 13, 14)] == [0, 1, 2]
    second, third = run("second"), run("third")
    assert {i for i, r in second.items() if r[3]} == failed
    assert not any(r[3] for r in third.values())
    assert {i: r[:3] for i, r in second.items()} == {i: r[:3] for i, r in third.items()}
    assert read_log(spark, log_path).count() == 2 + 14
