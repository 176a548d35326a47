"""The chunked sequence helpers equal plain per-key computations, including across chunk borders.

Tiny chunk sizes force every key to span many chunks, with empty chunks in between.
"""

import random

import pytest
from pyspark.sql import functions as F

from streamtally.operators.sequence import (
    count_below,
    number_in_order,
    previous_in_order,
    running_max_before,
    running_sum_through,
)


def _rows(seed=7, keys=3, n=60):
    rnd = random.Random(seed)
    out = []
    for k in range(keys):
        offs = sorted(rnd.sample(range(0, 400), n))
        for o in offs:
            out.append(("t", k, o, rnd.randint(-5, 50)))
    return out


@pytest.mark.parametrize("chunk", [1, 3, 16, 1 << 20])
def test_previous_in_order(spark, chunk):
    rows = _rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint")
    got = {
        (r.partition, r.offset): (r.has_prev, r.prev_offset, r.prev_v)
        for r in previous_in_order(df, ["topic", "partition"], "offset", ["offset", "v"], chunk).collect()
    }
    by_key = {}
    for _, p, o, v in sorted(rows, key=lambda x: (x[1], x[2])):
        prev = by_key.get(p)
        assert got[(p, o)] == ((prev is not None), prev[0] if prev else None, prev[1] if prev else None)
        by_key[p] = (o, v)


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_running_max_and_sum(spark, chunk):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint")
    highs = {(r.partition, r.offset): r.high for r in running_max_before(df, ["topic", "partition"], "offset", "v", chunk).collect()}
    sums = {(r.partition, r.offset): r.depth for r in running_sum_through(df, ["topic", "partition"], "offset", "v", chunk).collect()}
    for p in {r[1] for r in rows}:
        seq = sorted((o, v) for _, q, o, v in rows if q == p)
        for i, (o, v) in enumerate(seq):
            before = [x for _, x in seq[:i]]
            assert highs[(p, o)] == (max(before) if before else None)
            assert sums[(p, o)] == sum(x for _, x in seq[: i + 1])


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_count_below(spark, chunk):
    rows = _rows(seed=11)
    recs = spark.createDataFrame([(t, p, o) for t, p, o, _ in rows], "topic string, partition int, offset bigint")
    pts = [("t", p, x, f"g{i % 3}") for i, (p, x) in enumerate([(p, x) for p in range(4) for x in (-3, 0, 17, 200, 399, 400, 1000)])]
    points = spark.createDataFrame(pts, "topic string, partition int, pos bigint, group_id string")
    got = {(r.partition, r.pos, r.group_id): r.below for r in count_below(recs, points, chunk).collect()}
    for _, p, x, g in pts:
        want = sum(1 for _, q, o, _ in rows if q == p and o < x)
        assert got[(p, x, g)] == want


@pytest.mark.parametrize("chunk", [1, 4, 1 << 20])
def test_number_in_order(spark, chunk):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint").withColumn(
        "c", F.floor(F.col("offset") / F.lit(chunk)).cast("bigint")
    )
    got = {(r.partition, r.offset): r.seq for r in number_in_order(df, ["partition"], ["offset"], ["c"]).collect()}
    for p in {r[1] for r in rows}:
        for i, o in enumerate(sorted(o for _, q, o, _ in rows if q == p)):
            assert got[(p, o)] == i


@pytest.mark.parametrize("salts", [1, 2, 7, 64])
def test_salted_top_words_equals_plain_ranking(spark, salts):
    from streamtally.operators.words import top_words

    rnd = random.Random(salts)
    rows = [(g, f"w{rnd.randint(0, 40)}", rnd.randint(1, 6)) for g in range(3) for _ in range(80)]
    agg = {}
    for g, w, c in rows:
        agg[(g, w)] = agg.get((g, w), 0) + c
    df = spark.createDataFrame([(g, w, c) for (g, w), c in agg.items()], "g int, word string, count bigint")
    got = {(r.g, r.rank): (r.word, r["count"]) for r in top_words(df, ["g"], 5, salts).collect()}
    for g in range(3):
        ranked = sorted(((w, c) for (h, w), c in agg.items() if h == g), key=lambda x: (-x[1], x[0]))[:5]
        assert [got[(g, i + 1)] for i in range(len(ranked))] == ranked


@pytest.mark.parametrize("chunk", [1, 6, 50, 1 << 20])
def test_first_at_or_after(spark, chunk):
    from streamtally.operators.sequence import first_at_or_after

    rows = _rows(seed=13, n=30)
    recs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint")
    pts = [("t", p, x, i) for i, (p, x) in enumerate([(p, x) for p in range(4) for x in (-5, 0, 33, 150, 398, 399, 400, 999)])]
    points = spark.createDataFrame(pts, "topic string, partition int, pos bigint, id int")
    got = {r.id: r.v for r in first_at_or_after(recs, points, "v", chunk).collect()}
    for _, p, x, i in pts:
        later = sorted((o, v) for _, q, o, v in rows if q == p and o >= x)
        assert got[i] == (later[0][1] if later else None), (p, x)
