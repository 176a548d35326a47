"""Remembering which records were read, in any order and over chunk borders. All records are made up."""

import random

from streamtally.streaming.memory import CHUNK, RecordMemory

SCHEMA = "topic string, partition int, offset bigint, value string"


def test_every_record_is_new_exactly_once(spark, scratch):
    rng = random.Random(4)
    offsets = [0, 1, 7, 8, CHUNK - 1, CHUNK, 16 * CHUNK - 1, 16 * CHUNK, 5 * CHUNK + 3, 1 << 40]
    records = [(t, p, o, "x") for t in "ab" for p in (0, 1) for o in offsets]
    memory, seen = RecordMemory(spark, f"{scratch}/read"), set()
    for step in range(5):
        batch = rng.choices(records, k=15)
        new = memory.unread(spark.createDataFrame(batch, SCHEMA))
        assert new.columns == ["topic", "partition", "offset", "value"]
        assert sorted(tuple(r) for r in new.collect()) == sorted(set(batch) - seen)
        memory.add(new, ("job", step))
        seen |= set(batch)
