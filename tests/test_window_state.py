"""An open window keeps one state row for each partition. All records are made up."""

from streamtally.sources.tables import read_log_stream
from streamtally.streaming import common, stateful
from tests.test_streams import land


def test_an_open_window_has_one_state_row(spark, scratch, monkeypatch):
    found = []

    def run(stream, checkpoint, body):
        query = common.start_until_caught_up(stream, checkpoint, body)
        query.awaitTermination()
        found.extend(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress)

    monkeypatch.setattr(stateful, "run_until_caught_up", run)
    land(f"{scratch}/log", "a.parquet", [(0, i, f"word{i} red", 1) for i in range(50)] + [(0, 3, "word3 red", 1), (0, 60, "late", 5000)])
    stateful.windowed_counts(read_log_stream(spark, f"{scratch}/log"), f"{scratch}/out", f"{scratch}/checkpoint", "test")
    assert max(found) == 2
    counts = {r.word: r["count"] for r in spark.read.parquet(f"{scratch}/out/windows").collect()}
    assert counts == {"red": 50} | {f"word{i}": 1 for i in range(50)}
