"""Finding stretches of words that repeat with a fixed period, and cutting them down to one period.

Whole texts lie end to end as word numbers, each followed by a number of its own. For every period q, words on
the grid 0, q, 2q, ... are compared with the next grid point: a run of at least two periods covers both points
of some such pair. How far the words agree from there, forwards and backwards, gives the run.

How far two positions agree is answered without reading on: of every 31 positions, six are samples, chosen so
that any two positions reach samples together within 30 steps. Only samples' suffixes are sorted; the shortest
agreement between neighbours in that order, looked up in a sparse table, is the agreement of any two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtally.llm.arrays import name_spans, pieces, text_bytes, word_spans

# A difference cover: every difference modulo 31 is one between two of these numbers.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
_SYNCHRONISED = np.zeros(PERIOD, np.int64)
_SYNCHRONISED[(COVER - COVER[:, None]) % PERIOD] = COVER[:, None]

_PIECE_BYTES = 1 << 22
_PAIRS = 1 << 20
_RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Agreement:
    """For any two positions of a sequence, the number of equal symbols from there on.

    Symbols are non-negative 32-bit numbers.
    """

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        blocks = -(-self.n // PERIOD) + 1
        # Past the end no two symbols are equal, so no agreement reaches beyond it and no two suffixes tie.
        self.symbols = -np.arange(1, (blocks + 1) * PERIOD + 1, dtype=np.int32)
        self.symbols[: self.n] = symbols
        samples = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(self.symbols, PERIOD)[samples]
        names = np.unique(np.ascontiguousarray(windows).view(f"V{4 * PERIOD}").ravel(), return_inverse=True)[1].ravel()
        del windows
        # Prefix doubling: samples a multiple of 31 apart are a multiple of six apart in this array.
        levels = [names]
        while names.max() + 1 < len(names):
            step = len(COVER) << (len(levels) - 1)
            later = np.zeros(len(names), np.int64)
            later[: max(0, len(names) - step)] = names[step:] + 1
            names = np.unique(names * (len(names) + 1) + later, return_inverse=True)[1]
            levels.append(names)
        self.rank = names
        order = np.argsort(names)
        self.smallest = [self._between_neighbours(samples, levels, order)]
        width = 1
        while 2 * width < len(order):
            last = self.smallest[-1]
            self.smallest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _between_neighbours(self, samples: np.ndarray, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        left, right = order[:-1].copy(), order[1:].copy()
        for k in reversed(range(len(levels))):
            inside = np.flatnonzero(np.maximum(left, right) < len(order))
            same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
            left[same] += len(COVER) << k
            right[same] += len(COVER) << k
        base = left // len(COVER) * PERIOD + COVER[left % len(COVER)]
        other = right // len(COVER) * PERIOD + COVER[right % len(COVER)]
        return (base - samples[order[:-1]] + self.directly(base, other, np.full(len(base), PERIOD))).astype(np.int32)

    def directly(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal symbols from i and j on, reading at most ``most`` of them."""
        found = np.zeros(len(i), np.int64)
        active = np.flatnonzero(most > 0)
        last = len(self.symbols) - 1
        for step in range(int(most.max(initial=0))):
            active = active[most[active] > step]
            at, other = i[active] + step, j[active] + step
            inside = np.maximum(at, other) <= last
            active = active[inside & (self.symbols[np.minimum(at, last)] == self.symbols[np.minimum(other, last)])]
            if not len(active):
                break
            found[active] = step + 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal symbols from i and j on; i and j differ."""
        steps = (_SYNCHRONISED[(j - i) % PERIOD] - i) % PERIOD
        found = self.directly(i, j, steps)
        on = np.flatnonzero(found == steps)
        place = np.zeros(PERIOD, np.int64)
        place[COVER] = np.arange(len(COVER))
        a, b = ((x[on] + steps[on]) // PERIOD * len(COVER) + place[(x[on] + steps[on]) % PERIOD] for x in (i, j))
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.smallest[k]
            found[on[here]] += np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return found


def _grid_pairs(symbols: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods at which a word equals the word one period later in the same text, a share at a time."""
    points, periods, held = [], [], 0
    for q in range(1, longest // 2 + 1):
        grid = symbols[::q]
        i = np.flatnonzero(grid[:-1] == grid[1:]) * q
        i = i[text[i] == text[i + q]]
        if len(i):
            points.append(i)
            periods.append(np.full(len(i), q))
            held += len(i)
        if held > _PAIRS:
            yield np.concatenate(points), np.concatenate(periods)
            points, periods, held = [], [], 0
    if held:
        yield np.concatenate(points), np.concatenate(periods)


def _near_matches(symbols: np.ndarray, i: np.ndarray, q: np.ndarray, least: int) -> np.ndarray:
    """Whether at least ``least`` neighbouring words around each grid point equal the words one period later."""
    total, n = np.zeros(len(i), np.int64), len(symbols)
    for way, first in ((1, 0), (-1, 1)):
        active = np.arange(len(i))
        for step in range(first, least + first):
            at = i[active] + way * step
            active, at = active[(at >= 0) & (at + q[active] < n)], at[(at >= 0) & (at + q[active] < n)]
            active = active[symbols[at] == symbols[at + q[active]]]
            total[active] += 1
    return total >= least


def text_runs(words: np.ndarray, borders: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, given as names of words end to end and the borders between texts.

    Returns the number of each run's text, and (start, length, period) with starts counted within the text.
    A run is at least ``least`` words and two periods long, its period is the smallest, and no neighbouring word extends it.
    """
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    sizes = np.diff(borders)
    text = np.repeat(np.arange(len(sizes)), sizes)
    suspects = np.zeros(len(sizes), bool)
    for i, q in _grid_pairs(words, text, int(sizes.max(initial=0))):
        suspects[text[i[_near_matches(words, i, q, least // 2)]]] = True
    chosen = np.flatnonzero(suspects)
    if not len(chosen):
        return none
    # The texts left, each word as a small number and each text ended by a number that no other place has.
    numbers = np.unique(words[suspects[text]], return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes[chosen])])
    symbols = np.insert(numbers, starts[1:], numbers.max() + 1 + np.arange(len(chosen))).astype(np.int32)
    starts = starts[:-1] + np.arange(len(chosen))
    text = np.repeat(np.arange(len(chosen)), sizes[chosen] + 1)
    forwards, backwards, n = Agreement(symbols), Agreement(symbols[::-1]), len(symbols)
    found = [np.zeros((0, 3), np.int64)]
    for i, q in _grid_pairs(symbols, text, int(sizes[chosen].max())):
        near = _near_matches(symbols, i, q, least // 2)
        i, q = i[near], q[near]
        first = i - backwards(n - 1 - i, n - 1 - i - q) + 1
        length = i + q + forwards(i, i + q) - first
        whole = length >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack([first, length, q], axis=1)[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also appears with multiples of its period, which sort behind it.
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([np.ones(min(1, len(runs)), bool), ~again])]
    owner = text[runs[:, 0]]
    runs[:, 0] -= starts[owner]
    return chosen[owner], runs


def _judge(doc_ids: pa.Array, data: np.ndarray, borders: np.ndarray, least: int) -> pa.RecordBatch:
    starts, ends, by_text = word_spans(data, borders)
    owner, runs = text_runs(name_spans(data, starts, ends), by_text, least)
    cuts = np.searchsorted(owner, np.arange(len(doc_ids) + 1))
    texts = []
    for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
        words = data[a:b].tobytes().split()
        own = runs[cuts[k] : cuts[k + 1]]
        if len(own):
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, own[:, 0] + own[:, 2], 1)
            np.subtract.at(steps, own[:, 0] + own[:, 1], 1)
            words = compress(words, np.cumsum(steps[:-1]) == 0)
        texts.append(b" ".join(words))
    fields = [pa.array(np.ascontiguousarray(runs[:, k])) for k in range(3)]
    listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    columns = [doc_ids, pa.array(np.diff(by_text)), listed, pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.record_batch(columns, names=["doc_id", "n_words", "runs", "text"])


def collapse_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Every document's periodic runs, and its words without the repeats.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of characters other than space and
    U+0009 to U+000D, compared exactly. Returns doc_id, n_words, runs (start, length and period in words, by start,
    then period) and text: the words joined by one space, without those that some run holds after its first period.
    A null or blank text has no words and no runs; repeated rows are judged one by one.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = text_bytes(batch["text"])
            for a, b in pieces(borders, _PIECE_BYTES):
                yield _judge(batch["doc_id"][a:b], data[borders[a] : borders[b]], borders[a : b + 1] - borders[a], least)

    return docs.select("doc_id", "text").mapInArrow(judge, _RESULT)
