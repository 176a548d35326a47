"""Jobs without a SQL statement of their result, checked against brute force or their bounds."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.operators.batching import _shared_cap_schedule
from streamtally.plans import batches, publishing, words
from streamtally.sources.tables import table_path
from streamtally.streaming import jobs as streams
from tests.helpers import java_split


def _records(base_dir):
    """Distinct records of the log as Python dicts (brute-force side)."""
    t = pq.read_table(table_path(base_dir, "log_records")).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _words(recs):
    c = Counter()
    for r in recs:
        v = r["value"]
        if v is not None:
            c.update(java_split(bytes(v).decode("utf-8", "replace")))
    return c


def test_route_messages(spark, small_dir):
    out = {(r.msg_id, r.rule): r.partition for r in publishing.route_messages(spark, small_dir).collect()}
    for m in pq.read_table(table_path(small_dir, "outgoing_messages")).to_pylist():
        assert out[(m["msg_id"], "constant")] == 0
        want = 0 if m["key"] is None else zlib.crc32(m["key"].encode("utf-8")) % 6
        assert out[(m["msg_id"], "key_hash")] == want


@pytest.mark.parametrize("job,rule", [
    (publishing.publish_messages, lambda k: 0),
    (publishing.publish_routed_messages, lambda k: 0 if k is None else zlib.crc32(k.encode("utf-8")) % 6),
])
def test_publish_offsets(spark, small_dir, job, rule):
    recs = _records(small_dir)
    ends = {}
    for r in recs:
        k = (r["topic"], r["partition"])
        ends[k] = max(ends.get(k, -1), r["offset"])
    out = {r.msg_id: r for r in job(spark, small_dir).collect()}
    nxt = {}
    for m in sorted(pq.read_table(table_path(small_dir, "outgoing_messages")).to_pylist(), key=lambda m: m["msg_id"]):
        k = (m["topic"], rule(m["key"]))
        off = nxt.get(k, ends.get(k, -1) + 1)
        nxt[k] = off + 1
        got = out[m["msg_id"]]
        assert (got.partition, got.offset) == k[1:] + (off,)
        assert got.value == (None if m["value"] is None else m["value"].encode("utf-8"))
        assert [(h.key, bytes(h.value)) for h in got.headers] == [("msg_id", str(m["msg_id"]).encode())]
    landed = {(r["topic"], r["partition"], r["offset"]) for r in recs}
    assert not landed & {(r.topic, r.partition, r.offset) for r in out.values()}


def test_shared_cap_schedule_drains_every_partition():
    import pandas as pd

    pdf = pd.DataFrame({"topic": ["t"] * 3, "partition": [0, 1, 2], "smallest_offset": [0, 10, 5], "end_offset": [1000, 11, 305]})
    s = _shared_cap_schedule(pdf, 100)
    for p, lo, hi in [(0, 0, 1000), (1, 10, 11), (2, 5, 305)]:
        part = s[s.partition == p].sort_values("batch_id")
        assert part.from_offset.iloc[0] == lo and part.until_offset.iloc[-1] == hi
        assert (part.from_offset.iloc[1:].values == part.until_offset.iloc[:-1].values).all()
    per_batch = s.assign(n=s.until_offset - s.from_offset).groupby("batch_id").n.sum()
    # Only the final batch may exceed nothing: every batch reads at most the cap plus one per partition.
    assert (per_batch <= 100 + 3).all()


def test_shared_cap_batches_count_records(spark, small_dir):
    recs = _records(small_dir)
    out = batches.shared_cap_batches(spark, small_dir).collect()
    for r in out:
        want = sum(1 for x in recs if x["topic"] == "test" and x["partition"] == r.partition and r.from_offset <= x["offset"] < r.until_offset)
        assert r.records == want
    total = sum(r.records for r in out)
    assert total == sum(1 for x in recs if x["topic"] == "test")


def test_normalized_counts_are_case_and_form_insensitive(spark, small_dir):
    got = {r.word: r["count"] for r in words.normalized_word_count(spark, small_dir).collect()}
    assert all(w == w.lower() and w.strip() == w and w for w in got)
    assert sum(got.values()) > 0


def test_mirror_offsets_are_dense(spark, small_dir):
    rows = streams.mirror_topic(spark, small_dir).collect()
    recs = [r for r in _records(small_dir) if r["topic"] == "test"]
    assert len(rows) == len(recs)
    by_part = {}
    for r in rows:
        want = (zlib.crc32(bytes(r.key)) % 6) if r.key is not None else r.src_partition % 6
        assert r.partition == want
        by_part.setdefault(r.partition, []).append(r)
    for p, rs in by_part.items():
        assert sorted(r.offset for r in rs) == list(range(len(rs)))
        for sp in {r.src_partition for r in rs}:
            seq = sorted((r.offset, r.src_offset) for r in rs if r.src_partition == sp)
            assert [s for _, s in seq] == sorted(s for _, s in seq)


def test_watermarked_windows_never_exceed_exact(spark, small_dir):
    got = streams.watermarked_window_word_count(spark, small_dir)
    exact = words.interval_word_count(spark, small_dir)
    j = got.join(exact.withColumnRenamed("count", "exact").withColumnRenamed("batch_start", "window_start"), ["window_start", "word"], "left")
    assert j.where(F.col("exact").isNull() | (F.col("count") > F.col("exact"))).count() == 0


WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _normalized(text):
    import re
    import unicodedata

    out = []
    for piece in re.split("[" + re.escape(WHITE_SPACE) + "]+", unicodedata.normalize("NFC", text)):
        a, b = 0, len(piece)
        while a < b and unicodedata.category(piece[a]).startswith("P"):
            a += 1
        while b > a and unicodedata.category(piece[b - 1]).startswith("P"):
            b -= 1
        w = piece[a:b].lower()
        if w:
            out.append(w)
    return out


def test_normalized_word_count_matches_python(spark, small_dir):
    want = Counter()
    for r in _records(small_dir):
        if r["value"] is not None:
            want.update(_normalized(bytes(r["value"]).decode("utf-8", "replace")))
    got = {r.word: r["count"] for r in words.normalized_word_count(spark, small_dir).collect()}
    assert got == dict(want)


def test_kafka_start_offsets_round_trip(spark, small_dir):
    import json

    from streamtally.plans import offsets

    starts = {(r.group_id, r.partition): r.start_offset for r in offsets.subscription_start_positions(spark, small_dir).collect()}
    rows = offsets.kafka_start_offsets(spark, small_dir).collect()
    seen = set()
    for r in rows:
        js = json.loads(r.starting_offsets)
        assert list(js) == [r.topic]
        for p, off in js[r.topic].items():
            assert starts[(r.group_id, int(p))] == off
            seen.add((r.group_id, int(p)))
    assert seen == set(starts)


def test_merge_by_key_keeps_the_largest_winner_per_key(spark):
    from streamtally.sinks.tables import merge_by_key

    # One hot key with many updates (some with null ordering fields), plus keys only in one side.
    current = [("a", 1, 5, "x"), ("b", 2, 1, "y"), ("c", None, 9, "z")]
    updates = [("a", i % 7, i, f"u{i}") for i in range(200)] + [("a", None, 999, "n"), ("d", 3, 0, None), ("c", 0, 1, "w")]
    schema = "k string, seq int, at int, v string"
    got = merge_by_key(spark.createDataFrame(current, schema), spark.createDataFrame(updates, schema), ["k"], ["seq", "at"])
    assert got.columns == ["k", "seq", "at", "v"]

    def order(r):
        # Descending winner order with nulls last: a null field never wins over a value.
        return tuple((x is not None, x if x is not None else 0) for x in r[1:3]) + ((r[3] is not None, r[3] or ""),)

    best = {}
    for r in current + updates:
        if r[0] not in best or order(r) > order(best[r[0]]):
            best[r[0]] = r
    assert sorted(tuple(r) for r in got.collect()) == sorted(best.values())
