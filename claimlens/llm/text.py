"""Word and shingle hashes of whole Arrow text columns, without a Python loop per word.

A word is a maximal run of bytes other than space and the controls 9 to 13, which never
occur inside a multi-byte UTF-8 character.  A word's hash is a sum over its bytes of a
fixed random number per byte value times a power per position, finished by a mixing
step; equal words get equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(_STEP * np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(n: int) -> np.ndarray:
    table = np.full(n, _STEP | np.uint64(1), dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's text as one byte array and where each row starts in it; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data and data.size else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row starts) of consecutive rows of about ``CHUNK_BYTES``."""
    data, starts = utf8(column)
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def words(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, first byte of each word, index of each row's first word)."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    of_row = np.searchsorted(at, starts)
    if not len(at):
        return np.zeros(0, np.uint64), at, of_row
    place = np.arange(len(data))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    place[~inside] = 0
    part = (_BYTE_LOWER if lower else _BYTE)[data]
    part *= _powers(int(place.max()) + 1)[place]
    part[~inside] = 0
    return mix(np.add.reduceat(part, at)), at, of_row


def windows(word: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive words starting at each word that has so many."""
    weight = _powers(size + 1)[1:]
    n = len(word) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = word[:n] * weight[0]
    for k in range(1, size):
        total += word[k : k + n] * weight[k]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row its distinct ``size``-word shingles, sorted; a text with fewer words
    is one shingle, a text without words none."""
    for _, data, starts in chunks(column):
        word, _, of_row = words(data, starts)
        every = windows(word, size)
        for a, b in zip(of_row[:-1], of_row[1:], strict=True):
            yield np.unique(every[a : b - size + 1]) if b - a >= size else windows(word[a:b], int(b - a)) if b > a else every[:0]
