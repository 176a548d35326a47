"""Recorded progress of streams. All records are made up."""

import time

from streamtally.sources.tables import read_log_stream
from streamtally.streaming.progress import ProgressRecorder, positions_in, read_progress
from tests.test_streams import land


def test_positions_of_kafka_and_other_sources():
    assert positions_in('{"test":{"0":12,"1":7},"chat":{"0":1}}') == [("test", 0, 12), ("test", 1, 7), ("chat", 0, 1)]
    assert positions_in('{"logOffset":3}') == positions_in("{}") == positions_in("7") == positions_in(None) == [(None, None, None)]


def test_progress_is_recorded_over_restarts(spark, scratch):
    recorder = ProgressRecorder(spark, f"{scratch}/progress", {"recorded"})
    spark.streams.addListener(recorder)
    try:
        for run, name in enumerate(["recorded", "recorded", "other"]):
            land(f"{scratch}/log", f"{run}.parquet", [(0, 10 * run + k, "x", k) for k in range(run + 1)])
            stream = read_log_stream(spark, f"{scratch}/log").writeStream.queryName(name).format("noop")
            stream.option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
        until = time.time() + 30
        while read_progress(spark, f"{scratch}/progress").count() < 2 and time.time() < until:
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(recorder)
    found = read_progress(spark, f"{scratch}/progress").orderBy("batch_id").collect()
    assert [(r["query"], r.batch_id, r.input_rows, r.until_offset) for r in found] == [("recorded", 0, 1, None), ("recorded", 1, 2, None)]
