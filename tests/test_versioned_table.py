"""Merging into versioned tables: slices in any order, repeated steps, and merges that stop halfway. All rows are made up."""

import random

import pytest

from streamtally.operators.compaction import CompactedLog


def rows(spark, *found):
    return spark.createDataFrame(list(found), "word string, n bigint")


def content(table):
    return {r.word: r.n for r in table.read().collect()}


LOG = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def test_compacted_log_in_slices_of_any_order(spark, scratch):
    rng = random.Random(2)
    made_up = [("t", p, o, rng.choice([None, b"", b"k", b"\xff", b"long"]), rng.choice([None, b"", b"v"]), None, None) for p in (0, 1) for o in range(40)]
    newest = {}
    for r in made_up:
        if r[3] is not None:
            newest[r[1], r[3]] = r
    want = sorted((r[1], bytes(r[3]), r[2]) for r in newest.values() if r[4] is not None)
    found = []
    for name in ("whole", "sliced"):
        rng.shuffle(made_up)
        log = CompactedLog(spark, f"{scratch}/{name}")
        step = len(made_up) if name == "whole" else 17
        for at in [*range(0, len(made_up), step), 0]:
            log.merge(spark.createDataFrame(made_up[at : at + step], LOG))
        found.append(sorted((r.partition, bytes(r.key), r.offset) for r in log.read().collect()))
    assert found == [want, want]
