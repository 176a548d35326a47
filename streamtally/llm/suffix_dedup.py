"""Removing repeated byte strings, found by prefix doubling as for a suffix array.

Positions are named by the bytes that follow them, for doubling lengths: the name for 2n bytes is made of
the names for n bytes at two positions n apart. Equal strings get equal names in every task, which takes
the place of a global rank. After half of the wanted length, positions whose names occur once in the whole
table drop out; only the rest are compared at full length. Different strings can share a 64-bit name, so
all are compared by two names, made in different ways.

Long copies are settled before that. Texts are cut into stretches at places that depend only on the bytes
there, so a copied passage is cut like its original. All strings in a stretch that also stands earlier do so
too; and the first occurrence of any string is in a stretch that doesn't, so only those are read further.

Half-length names are not needed for every position. A window's position is the one with the smallest
16-byte name inside it, which is the same wherever the window occurs, so neighbouring windows share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtally.llm.arrays import covered, distinct, name_spans, pieces, scramble, sums_by_text, text_bytes, window_fits
from streamtally.llm.exchange import Answers, ask_all, by_id, lookup, repeated

_SEED = 16
_PIECE = 1 << 18
# One place in so many starts a new stretch.
_STRETCH = 64
_RANDOM = np.random.default_rng(7)
_BYTE_NAMES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


def name_prefixes(data: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """Names of the strings of each width at every position where one fits, by doubling."""
    levels = [_BYTE_NAMES[data]]
    while (2 << len(levels)) // 2 <= max(widths):
        size = 1 << (len(levels) - 1)
        levels.append(levels[-1][:-size] * _FACTORS[len(levels)] + levels[-1][size:])
    found = []
    for width in widths:
        count, at, named = len(data) - width + 1, 0, None
        for k in reversed(range(width.bit_length())):
            if width >> k & 1:
                part = levels[k][at : at + count]
                named = part if named is None else named * _FACTORS[32 + k] + part
                at += 1 << k
        found.append(named)
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _chosen(seeds: np.ndarray, width: int) -> np.ndarray:
    """For each window, where the half-length string that stands for it starts."""
    place = np.arange(len(seeds), dtype=np.uint64)
    least = _smallest((seeds & np.uint64(0xFFFFFFFF00000000)) | place, width - _SEED + 1)
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.where(at - np.arange(len(at)) <= width - width // 2, at, at - width // 2)


def _second_names(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Names of the strings that start at ``at``, made from eight bytes at a time and not by doubling."""
    found = np.zeros(len(at), np.uint64)
    if not len(at):
        return found
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    for i in range(0, len(at), _PIECE):
        starts, names = at[i : i + _PIECE], found[i : i + _PIECE]
        for step in (*range(0, width - 8, 8), width - 8):
            names[:] = scramble((names ^ lanes[starts + step]) * _FACTORS[0])
    return found


def _stretches(data: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches; each window of ``width`` bytes lies in the one in which it starts."""
    cuts = [borders[:-1]]
    if len(data) >= 8:
        lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        often = np.uint64((1 << 64) // _STRETCH)
        cuts += [np.flatnonzero(lanes[i : i + _PIECE] * _FACTORS[1] < often) + i for i in range(0, len(lanes), _PIECE)]
    starts = distinct(np.concatenate(cuts))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)) + width - 1, borders[np.searchsorted(borders, starts, "right")])
    long = ends - starts >= width
    return starts[long], ends[long]


class _Block:
    """The names of a block's strings: stretches, half-length ones where they stand for windows, and full-length ones."""

    def __init__(self, docs: pa.Table, width: int):
        self.docs = by_id(docs.sort_by("text"))
        self.data, self.borders = text_bytes(self.docs["text"])
        self.width = width
        self.starts, self.ends = _stretches(self.data, self.borders, width)
        # Strings that differ only in their first eight bytes never share the first name, others are named twice.
        self.first, self.second = (name_spans(self.data, self.starts + skip, self.ends) for skip in (0, 8))
        self.known: np.ndarray | None = None
        self.open_windows: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def stretches(self) -> np.ndarray:
        """Both names of every stretch."""
        return np.concatenate([self.first, self.second])

    def halves(self, answers: Answers) -> np.ndarray:
        """Names of half-length strings, from the stretches that have no earlier copy."""
        if self.known is None:
            _, at, back = np.unique(self.first, return_index=True, return_inverse=True)
            here = at[back]
            self.known = (here < np.arange(len(here))) & (self.second[here] == self.second)
            self.known |= lookup(self.first, answers[0]) & lookup(self.second, answers[0])
            self._read(self.starts[~self.known], self.ends[~self.known])
        return self.half_names

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Name the strings in these stretches. Neighbours are joined, then each is read like a text of its own."""
        opens = np.ones(len(starts), bool)
        opens[1:] = starts[1:] != ends[:-1] - self.width + 1
        starts, ends = starts[opens], ends[np.append(opens[1:], True)[: len(ends)]]
        self.new = np.concatenate([self.data[:0], *(self.data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True))])
        borders = np.concatenate([[0], np.cumsum(ends - starts)])
        self.moved = starts - borders[:-1], borders
        halves, self.parts, count = [np.zeros(0, np.uint64)], [], 0
        for first, last in pieces(borders, _PIECE):
            part = self.new[borders[first] : borders[last]]
            seeds, half, full = name_prefixes(part, [_SEED, self.width // 2, self.width])
            at = _chosen(seeds, self.width)
            fits = np.flatnonzero(window_fits(borders[first : last + 1] - borders[first], self.width))
            used = np.zeros(len(half), bool)
            used[at[fits]] = True
            number = np.cumsum(used, dtype=np.int32) + np.int32(count - 1)
            halves.append(scramble(half[used]))
            count += len(halves[-1])
            self.parts.append((int(borders[first]), fits.astype(np.int32), number[at[fits]], full[fits]))
        self.half_names = np.concatenate(halves)

    def windows(self, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and both names of all windows whose half-length string occurs more than once."""
        if not self.open_windows:
            halves = self.halves(answers)
            shared = lookup(halves, answers[1]) | repeated(halves)
            starts, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for first, at, half, full in self.parts:
                open_ = shared[half]
                starts.append(at[open_].astype(np.int64) + first)
                names.append(scramble(full[open_]))
            self.parts = []
            at, (moved, borders) = np.concatenate(starts), self.moved
            second = _second_names(self.new, at, self.width)
            at = at + moved[np.searchsorted(borders, at, "right") - 1] if len(at) else at
            self.open_windows = at, np.concatenate(names), second
        return self.open_windows


def remove_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes that also starts earlier in the table.

    Earlier means in a document with a smaller doc_id, or sooner in the same document. ``docs`` has doc_id
    and text; other columns are ignored. Strings are judged on the texts as given and never cross
    documents. Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and as text the bytes that stay (binary, as a cut may split a character). A null text is empty;
    a null doc_id comes before all others; rows with equal doc_id are taken in a repeatable order by text.
    ``width`` is 34 or more. Strings are compared by two independent 64-bit names.
    """
    if width < 2 * _SEED + 2:
        raise ValueError("width must be 34 or more")

    def remove(block: _Block, answers: Answers) -> pa.Table:
        at, first, second = block.windows(answers)
        seen = np.ones(len(at), bool)
        seen[np.unique(second, return_index=True)[1]] = False
        seen |= lookup(first, answers[2]) & lookup(second, answers[2])
        data, borders = block.data, block.borders
        copies = block.starts[block.known]
        gone = covered(at[seen], width, len(data)) | covered(copies, block.ends[block.known] - copies, len(data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = borders[borders < len(data)]
        opens[inner] = gone[inner]
        texts = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "n_bytes": pa.array(np.diff(borders), pa.int64()),
                "n_removed": pa.array(sums_by_text(gone, borders), pa.int64()),
                "n_spans": pa.array(sums_by_text(opens, borders), pa.int64()),
                "text": pa.array(texts, pa.binary()),
            }
        )

    questions = [
        (lambda block, _: block.stretches(), True),
        (lambda block, answers: block.halves(answers), False),
        (lambda block, answers: np.concatenate(block.windows(answers)[1:]), True),
    ]
    return ask_all(docs.select("doc_id", "text"), lambda docs: _Block(docs, width), questions, remove, _RESULT)
