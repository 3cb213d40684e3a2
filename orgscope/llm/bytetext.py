"""Words and shingles of whole text columns as numpy arrays, without a Python loop per word.

Tasks receive text columns as Arrow arrays. Their bytes lie in one buffer, so the
words of a whole batch are found and hashed at once. A word is a run of bytes other
than ASCII white space; A-Z may be lower-cased first. Hashes are 64-bit and depend on
the word alone, so every executor and every attempt computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _ODD
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows of about ``max_bytes`` each.

    A longer text forms a run of its own. Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, word offsets of the rows)."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, rows
    at = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    at[space] = 0
    value = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    value *= _powers(int(at.max()) + 1)[at]
    value[space] = 0
    return mix(np.add.reduceat(value, starts)), starts, rows


def shingles(hashes: np.ndarray, rows: np.ndarray, k: int = 5) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its k-word shingles.

    A row with fewer than k words has its whole word sequence as its only shingle;
    a row without words has none.
    """
    weights = _powers(k + 1)[1:]
    windows = np.zeros(max(len(hashes) - k + 1, 0), dtype=np.uint64)
    for i in range(k):
        windows += hashes[i:i + len(windows)] * weights[i]
    windows = mix(windows)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= k:
            s = np.sort(windows[a:b - k + 1])
            keep = np.empty(len(s), dtype=bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            yield mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]
