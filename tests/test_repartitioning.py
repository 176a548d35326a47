"""Moving a topic to other partitions, and waits of consumers, against plain Python. All rows are made up."""

import datetime as dt
import random
import zlib
from math import ceil

from streamtally.operators.latency import consumption_latency
from streamtally.operators.repartitioning import moved_positions, new_places
from streamtally.plans.offsets import move_topic
from streamtally.sources.schemas import LEDGER_SCHEMA, LOG_SCHEMA
from streamtally.sources.tables import read_ledger

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up(spark):
    rng = random.Random(8)
    log = []
    for partition in (0, 1):
        for offset in range(5, 65):
            # One record far ahead of its time: all later ones share its reach.
            seconds = 9000 if offset == 40 else offset * 7 + rng.randint(-30, 30)
            log.append(("test", partition, offset, rng.choice([None, b"", b"a", b"b", b"c"]), b"v", T0 + dt.timedelta(seconds=seconds), 0, None))
    ledger = [("test", g, p, rng.randint(0, 70), s // 2, T0 + dt.timedelta(seconds=60 * s)) for g in "gh" for p in (0, 1) for s in range(9) if (g, p) != ("h", 1)]
    ledger.append(("other", "g", 0, 5, 0, T0))
    return log, ledger, spark.createDataFrame(log + log[:9], LOG_SCHEMA), spark.createDataFrame(ledger + ledger[:3], LEDGER_SCHEMA)


def plain_places(log, partitions):
    rows = []
    for partition in (0, 1):
        reach = T0 - dt.timedelta(days=1)
        for r in sorted((r for r in log if r[1] == partition), key=lambda r: r[2]):
            reach = max(reach, r[5])
            target = r[2] % partitions if r[3] is None else zlib.crc32(r[3]) % partitions
            rows.append((target, reach, partition, r[2]))
    found = {}
    for target in range(partitions):
        for new, row in enumerate(sorted(r for r in rows if r[0] == target)):
            found[row[2], row[3]] = (target, new)
    return found


def test_places_and_positions(spark):
    log, ledger, log_table, ledger_table = made_up(spark)
    want = plain_places(log, 5)
    places = new_places(log_table, "test", 5, chunk=4)
    assert {(r.partition, r.offset): (r.new_partition, r.new_offset) for r in places.collect()} == want
    newest = {}
    for row in sorted((r for r in ledger if r[0] == "test"), key=lambda r: (r[4], r[5], r[3])):
        newest[row[1], row[2]] = row[3]
    expected = set()
    for group in "gh":
        for target in {t for t, _ in want.values()}:
            lane = {new: offset < newest.get((group, partition), 0) for (partition, offset), (t, new) in want.items() if t == target}
            until = min((new for new, read in lane.items() if not read), default=len(lane))
            expected.add((group, target, until, sum(read for new, read in lane.items() if new >= until)))
    assert {tuple(r) for r in moved_positions(places, ledger_table, "test", chunk=4).collect()} == expected


def test_moving_again_adds_nothing(spark, scratch):
    log, _, log_table, ledger_table = made_up(spark)
    ledger_table.write.parquet(f"{scratch}/ledger")
    seen = []
    for _ in range(2):
        move_topic(log_table, read_ledger(spark, f"{scratch}/ledger"), f"{scratch}/ledger", f"{scratch}/log", "test", "test-5", 5)
        moved = spark.read.parquet(f"{scratch}/log")
        seen.append((moved.count(), moved.select("partition", "offset").distinct().count(), read_ledger(spark, f"{scratch}/ledger").count()))
    assert seen[0] == seen[1]
    assert seen[0][:2] == (len(log), len(log))


def test_waits_of_consumers(spark):
    log, ledger, log_table, ledger_table = made_up(spark)
    waits = {}
    for _, partition, offset, _, _, at, *_ in log:
        for group in "gh":
            past = [(s, c) for t, g, p, until, s, c in ledger if (t, g, p) == ("test", group, partition) and until > offset]
            hour = at.replace(minute=0, second=0, microsecond=0)
            waits.setdefault((group, hour), []).append(round((min(past)[1] - at).total_seconds() * 1e6) if past else None)
    expected = {}
    for key, found in waits.items():
        known = sorted(w for w in found if w is not None)
        at = lambda percent: known[ceil(len(known) * percent / 100) - 1] if known else None
        expected[key] = (len(found), len(known), at(50), at(95), at(100))
    got = {(r.group_id, r.hour_start.astimezone(dt.timezone.utc)): tuple(r)[3:] for r in consumption_latency(log_table, ledger_table, chunk=4).collect()}
    assert got == expected
