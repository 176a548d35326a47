"""Whole texts as numpy arrays: words, 64-bit names of words and of runs of symbols.

Everything works on one Arrow column at a time, as the bytes of all its texts end to end, so the cost
per word is a few array operations rather than a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_C = np.uint64(0xD6E8FEB86659FD93)
_LONG = 512
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 borders between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    borders = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[borders[0] : borders[-1]], borders - borders[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z as a-z and every other byte unchanged."""
    return np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)


def pieces(borders: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``most`` bytes together (a longer text alone)."""
    first, n = 0, len(borders) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


def word_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 borders between the texts' words.

    Words are runs of bytes other than space and U+0009 to U+000D; no word crosses two texts.
    """
    return spans((data != 32) & ((data - np.uint8(9)) >= 5), borders)


def spans(inside: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of true values within one text, and the n + 1 borders between the texts' runs."""
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    cuts = borders[(borders > 0) & (borders < len(inside))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, borders)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for 64-bit names, sorting is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= _C
    x ^= x >> np.uint64(29)
    x *= _B
    x ^= x >> np.uint64(32)
    return x


def name_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name per ordered pair: equal pairs get equal names in every task."""
    return scramble(left * _A + (right ^ _B) * _C)


def name_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name per byte span, eight bytes at a time; spans over 512 bytes by BLAKE2."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    names = length.astype(np.uint64) * _A
    short = np.flatnonzero(length <= _LONG)
    at, left = starts[short], length[short]
    while len(short):
        lane = lanes[at] & _LOW_BYTES[np.minimum(left, 8)]
        names[short] = scramble((names[short] ^ lane) * _A + _B)
        more = left > 8
        short, at, left = short[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > _LONG):
        names[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return names


def name_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """A name for each run of ``width`` consecutive symbols, from names of runs of doubling length."""
    count = len(symbols) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    level, size, at, named = symbols, 1, 0, None
    while size <= width:
        if width & size:
            part = level[at : at + count]
            named = part if named is None else name_pair(named, part)
            at += size
        if size * 2 <= width:
            level = name_pair(level[:-size], level[size:])
        size *= 2
    return named


def window_fits(borders: np.ndarray, width: int) -> np.ndarray:
    """For each of the n - width + 1 window starts: whether the window stays inside one text."""
    n = int(borders[-1])
    fits = np.ones(max(0, n - width + 1), bool)
    for back in range(1, width):
        at = borders[1:-1] - back
        fits[at[(at >= 0) & (at < len(fits))]] = False
    return fits


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in at least one window of ``width`` (one for all, or one each) from the given starts."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:n], dtype=np.int32) > 0


def sums_by_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of the values between each two borders."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[borders[1:]] - total[borders[:-1]]
