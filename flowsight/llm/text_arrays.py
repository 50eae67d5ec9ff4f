"""Whole texts as NumPy byte arrays: words, their hashes and slices of bounded size.

A batch of texts is one array of UTF-8 bytes, so words are found and hashed by
array operations instead of a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes anywhere."""
    up, down = _powers(_ODD, len(data)), _powers(pow(_ODD, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def slices(column: pa.Array, most_bytes: int = 1 << 20,
           most_rows: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole rows: (first row, bytes, row offsets into them).

    A run has at most ``most_bytes`` bytes, or one longer text, and at most ``most_rows``
    rows.  NULL is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, side="right")) - 1)
        last = min(last, first + (most_rows or len(column)))
        yield first, raw[at[first]: at[last]], at[first: last + 1] - at[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each row (with a closing entry).

    Words are what ASCII white space (space, tab to carriage return) separates.
    """
    ink = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True  # a row's end also ends its last word
    before = np.concatenate(([False], ink))
    after = np.concatenate((ink, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, rows)
