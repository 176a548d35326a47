"""Removing repeated word passages, found by recompression.

Recompression shortens a text in rounds: runs of one symbol, then pairs of neighbouring symbols, become
single symbols. A symbol's name depends only on what it stands for, and whether a run or pair is formed
depends only on its neighbours, so equal passages get equal symbols in their interior wherever they
occur. Symbols that no other text shares rule out every window around them; the windows that are left
are compared in full.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtally.llm.arrays import (
    covered,
    name_pair,
    name_spans,
    name_windows,
    sums_by_text,
    text_bytes,
    window_fits,
    word_spans,
)
from streamtally.llm.exchange import Answers, ask_all, by_id, lookup, repeated

_FAR = 1 << 40
_RESULT = "doc_id long, n_words long, n_removed long, text string"


class _Symbols:
    """Symbols of a block of texts, and the words [first, last) that decide each of them."""

    def __init__(self, names: np.ndarray, text: np.ndarray):
        self.names, self.text = names, text
        self.first = np.arange(len(names))
        self.last = self.first + 1

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word deciding the symbol before, and the last deciding the one after; far off at text ends."""
        before, after = np.full(len(self.names), -_FAR), np.full(len(self.names), _FAR)
        joined = self.text[1:] == self.text[:-1]
        before[1:][joined] = self.first[:-1][joined]
        after[:-1][joined] = self.last[1:][joined]
        return before, after

    def _keep(self, at: np.ndarray, names: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        self.names, self.text, self.first, self.last = names, self.text[at], first, last

    def name_runs(self) -> None:
        """Every maximal run of one symbol becomes one symbol; its borders are decided by its neighbours."""
        if not len(self.names):
            return
        before, after = self._neighbours()
        fresh = np.ones(len(self.names), bool)
        fresh[1:] = (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])
        at = np.flatnonzero(fresh)
        end = np.append(at[1:], len(self.names)) - 1
        length = (end - at + 1).astype(np.uint64)
        names = np.where(length > 1, name_pair(self.names[at], length), self.names[at])
        self._keep(at, names, before[at], after[end])

    def name_pairs(self, turn: int) -> None:
        """A left symbol followed by a right one becomes one symbol; a bit of the name says which side it is on."""
        if not len(self.names):
            return
        before, after = self._neighbours()
        right = ((self.names >> np.uint64(7 + turn)) & np.uint64(1)).astype(bool)
        paired = np.zeros(len(self.names), bool)
        paired[:-1] = ~right[:-1] & right[1:] & (self.text[1:] == self.text[:-1])
        second = np.zeros(len(self.names), bool)
        second[1:] = paired[:-1]
        at = np.flatnonzero(~second)
        pair, other = paired[at], np.minimum(at + 1, len(self.names) - 1)
        names = np.where(pair, name_pair(self.names[at], self.names[other]), self.names[at])
        first = np.where(pair | ~right[at], self.first[at], np.minimum(before[at], self.first[at]))
        last = np.where(pair, self.last[other], np.where(right[at], self.last[at], np.maximum(after[at], self.last[at])))
        self._keep(at, names, first, last)


class _Block:
    """The words of a block of documents in id order."""

    def __init__(self, docs: pa.Table):
        self.docs = by_id(docs)
        self.data, self.bytes = text_bytes(self.docs["text"])
        starts, ends, self.borders = word_spans(self.data, self.bytes)
        self.words = name_spans(self.data, starts, ends)
        self.named: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        self.open_windows: tuple[np.ndarray, np.ndarray] | None = None

    def symbols(self, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names of neighbouring pairs of the last round's symbols, with the words that decide each."""
        if self.named:
            return self.named
        text = np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))
        symbols = _Symbols(self.words, text)
        for turn in range(rounds):
            symbols.name_runs()
            symbols.name_pairs(turn)
        first, last = np.minimum(symbols.first[:-1], symbols.first[1:]), np.maximum(symbols.last[:-1], symbols.last[1:])
        inner = (symbols.text[1:] == symbols.text[:-1]) & (first >= 0) & (last < _FAR)
        self.named = name_pair(symbols.names[:-1], symbols.names[1:])[inner], first[inner], last[inner]
        return self.named

    def windows(self, width: int, rounds: int, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows in which no symbol is known to be without a second occurrence."""
        if self.open_windows:
            return self.open_windows
        names, first, last = self.symbols(rounds)
        alone = ~(lookup(names, answers[0]) | repeated(names)) & (last - first <= width)
        open_ = window_fits(self.borders, width)
        ruled_out = np.zeros(len(open_) + 1, np.int64)
        np.add.at(ruled_out, np.clip(last[alone] - width, 0, len(open_)), 1)
        np.subtract.at(ruled_out, np.clip(first[alone] + 1, 0, len(open_)), 1)
        at = np.flatnonzero(open_ & (np.cumsum(ruled_out)[:-1] == 0))
        self.open_windows = at, name_windows(self.words, width)[at]
        return self.open_windows


def _first_ids(ids: pa.ChunkedArray) -> np.ndarray:
    """For documents in id order, a number that only documents with equal ids share."""
    values = ids.to_pandas().astype("object").where(ids.is_valid().to_pandas(), None).tolist()
    return np.cumsum([0] + [int(a != b) for a, b in zip(values[1:], values[:-1], strict=True)]) if values else np.zeros(0, int)


def remove_repeated_passages(docs: DataFrame, width: int = 13, rounds: int = 2) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that a document with a smaller doc_id holds too.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of characters other than space
    and U+0009 to U+000D. Windows are judged on the texts as given. Returns one row per row of ``docs``:
    doc_id, n_words, n_removed, and as text the words that stay, joined by one space. A null text has no
    words; a null doc_id counts as smaller than any other; rows with equal doc_id don't affect each other.
    Texts are compared by 64-bit names of their windows, after the shared symbols have singled them out.
    """

    def symbols(block: _Block, _: Answers) -> np.ndarray:
        return block.symbols(rounds)[0]

    def windows(block: _Block, answers: Answers) -> np.ndarray:
        return block.windows(width, rounds, answers)[1]

    def remove(block: _Block, answers: Answers) -> pa.Table:
        at, names = block.windows(width, rounds, answers)
        document = _first_ids(block.docs["doc_id"])[np.searchsorted(block.borders, at, "right") - 1]
        order = np.argsort(names, kind="stable")
        fresh = np.ones(len(at), bool)
        fresh[1:] = names[order][1:] != names[order][:-1]
        first = document[order][np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        seen = lookup(names, answers[1])
        seen[order] |= document[order] > first
        gone = covered(at[seen], width, len(block.words))
        texts = []
        for i, text in enumerate(block.docs["text"].cast(pa.binary()).to_pylist()):
            a, b = block.borders[i : i + 2]
            texts.append(b" ".join(compress((text or b"").split(), (~gone[a:b]).tolist())))
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "n_words": pa.array(np.diff(block.borders), pa.int64()),
                "n_removed": pa.array(sums_by_text(gone, block.borders), pa.int64()),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    return ask_all(docs.select("doc_id", "text"), _Block, [(symbols, False), (windows, True)], remove, _RESULT)
