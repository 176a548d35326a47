"""The lag monitor over two micro-batches. All records and commits are made up."""

from streamtally.sources.schemas import LEDGER_SCHEMA
from streamtally.sources.tables import read_log_stream
from streamtally.streaming.stateful import lag_monitor
from tests.test_streams import T0, land


def test_lag_against_the_end_seen_so_far(spark, scratch):
    commits = [("test", "g", 0, 3, 0, T0), ("test", "g", 0, 2, 1, T0), ("test", "h", 1, 9, 0, T0), ("chat", "g", 0, 1, 0, T0)]
    spark.createDataFrame(commits, LEDGER_SCHEMA).write.parquet(f"{scratch}/ledger")
    land(f"{scratch}/log", "a.parquet", [(0, 4, "x", 0), (1, 8, "x", 0)])
    land(f"{scratch}/log", "b.parquet", [(0, 9, "x", 1), (0, 5, "x", 1)])
    lag_monitor(read_log_stream(spark, f"{scratch}/log", 1), f"{scratch}/ledger", f"{scratch}/out", f"{scratch}/checkpoint")
    found = {(r.micro_batch, r.group_id, r.partition): (r.position, r.end_offset, r.offset_lag) for r in spark.read.parquet(f"{scratch}/out/lag").collect()}
    assert found == {
        (0, "g", 0): (2, 5, 3), (0, "g", 1): (None, 9, None), (0, "h", 0): (None, 5, None), (0, "h", 1): (9, 9, 0),
        (1, "g", 0): (2, 10, 8), (1, "g", 1): (None, 9, None), (1, "h", 0): (None, 10, None), (1, "h", 1): (9, 9, 0),
    }
