"""Periodic runs against a plain search over all periods, on made-up texts."""

import random

import numpy as np

from streamtally.llm.periodic_runs import COVER, PERIOD, Agreement, collapse_periodic_runs

SCHEMA = "doc_id long, text string, runs int, n_words string"


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(7)
    texts = [None, "", " \n ", "one", "la " * 500, "a\vb " * 6, "ab ab\u00a0ab " * 9, "x" * 5000]
    for _ in range(150):
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.choice([11, 12, 40, 200]))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 20)
            words = [words[min(i, start + (i - start) % period)] if i > start else words[i] for i in range(len(words))]
        texts.append(rng.choice([" ", "\t", "  \n"]).join(words))
    return texts


def test_runs_and_collapsed_texts(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate([*made_up_texts(), "la " * 500])]
    got = {r.doc_id: r for r in collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].n_words == len(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_no_documents(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_any_two_positions_reach_samples_together():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


def test_agreement_of_any_two_positions():
    symbols = np.random.default_rng(2).integers(0, 2, 400)
    symbols[150:350] = symbols[100:300]
    i, j = (x.ravel() for x in np.meshgrid(np.arange(400), np.arange(400)))
    i, j = i[i != j], j[i != j]
    found = Agreement(symbols)(i, j)
    for a, b, n in zip(i[::37], j[::37], found[::37], strict=True):
        assert (symbols[a : a + n] == symbols[b : b + n]).all()
        assert max(a, b) + n == 400 or symbols[a + n] != symbols[b + n]
