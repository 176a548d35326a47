"""Hard negatives against sorting all scores, on made-up vectors."""

import random
from math import floor, inf, isfinite, nan

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm import hard_negatives as mining

SCHEMA = "vec_id long, label double, embedding array<float>, score int, id string"


def made_up_rows(count):
    rng = random.Random(3)
    rows = [(i, float(rng.choice([1, 1, 1, 2, 3])), [rng.choice([-1.5, -0.1, 0.25, 0.5, 1.0]) for _ in range(rng.choice([10, 10, 3]))], 0, "") for i in range(count)]
    odd = [(None, [1.0]), (1.0, None), (1.0, [None, 1.0]), (2.0, [nan]), (2.0, [inf]), (nan, [1.0]), (1.0, []), (9.0, [0.0] * 20)]
    return rows + [(count + i, label, vector, 0, "") for i, (label, vector) in enumerate(odd)]


def expected(rows, step, positives=5, negatives=5):
    kept = {i: (label, [floor(256 * np.float64(np.float32(x))) for x in v]) for i, label, v, *_ in rows if label is not None and isfinite(label) and v is not None and all(x is not None and isfinite(x) for x in v)}
    found = set()
    for anchor in [i for i in kept if i % step == 0]:
        label, own = kept[anchor]
        score = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in kept.items()}
        ranked = sorted(kept, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != anchor and kept[i][0] == label][:positives]:
            fits = [i for i in ranked if kept[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives])}
    return found


def test_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 16)
    monkeypatch.setattr(mining, "_ANCHORS_AT_ONCE", 5)
    monkeypatch.setattr(mining, "_CANDIDATES_AT_ONCE", 50)
    rows = made_up_rows(300)
    frame = spark.createDataFrame(rows + rows[:40], SCHEMA)
    got = [tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 10)


def test_no_rows_and_no_anchors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mining.hard_negatives(spark.createDataFrame(made_up_rows(5), SCHEMA), F.lit(False)).count() == 0


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(4)
    anchors, vectors = rng.integers(-300, 300, (7, 24)), rng.integers(-1000, 900, (50, 24))
    assert (mining.scores(mining.subset_sums(anchors), mining.bit_planes(vectors)) == vectors @ anchors.T).all()
