"""Message search and user histories against plain Python."""

from collections import Counter

from streamtally.operators.histories import read_history, write_histories
from streamtally.plans import common


def test_one_history_is_read_alone(spark, small_dir, scratch):
    log = common.log(spark, small_dir)
    write_histories(log, f"{scratch}/histories")
    records = {(r.timestamp, r.topic, r.partition, r.offset): bytes(r.key) for r in log.where("key is not null").collect()}
    busiest = Counter(records.values()).most_common(1)[0][0]
    one = read_history(spark, f"{scratch}/histories", busiest)
    assert [(r.seq, (r.timestamp, r.topic, r.partition, r.offset)) for r in one.collect()] == list(enumerate(sorted(k for k, key in records.items() if key == busiest), 1))
    assert "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().toString()
