"""Words of many texts at once, as flat NumPy arrays over an Arrow string column.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Nothing here builds a Python string per word:
a text column's own UTF-8 buffer is scanned as one array, so the cost per word
is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text worked on at a time; the arrays made from them are small enough for a processor's cache.
SLICE = 1 << 18
_CHUNK = 1 << 20
_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def packed_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[ends[i]:ends[i + 1]]``, one after another."""
    at = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(values.tobytes())])


@dataclass
class Texts:
    """Some rows of a text column: their bytes, and where each row begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array, max_bytes: int = SLICE) -> Iterator[Texts]:
    """The rows of ``column`` in order, in slices of about ``max_bytes`` (one row at least).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = min(n, max(lo + 1, int(np.searchsorted(at, at[lo] + max_bytes, side="right")) - 1))
        yield Texts(raw[at[lo] : at[hi]], at[lo : hi + 1] - at[lo], lo)
        lo = hi


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``, and for each text its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        lo = 0
        while lo < len(out):
            hi = max(lo + 1, int(np.searchsorted(self.ends, self.starts[lo] + _CHUNK)))
            a, b = self.starts[lo:hi], self.ends[lo:hi]
            base = a[0]
            place = np.arange(b[-1] - base, dtype=np.int64)
            place -= np.repeat(a - base, np.diff(np.append(a, b[-1])))
            code = _BYTE_CODES[self.data[base : b[-1]]] * (_PLACE_CODES[place & 4095] + (place >> 12).astype(np.uint64) * np.uint64(2))
            code[BLANK[self.data[base : b[-1]]]] = 0
            out[lo:hi] = np.add.reduceat(code, a - base) + (b - a).astype(np.uint64)
            lo = hi
        return mix(out)


def words(part: Texts, lower: bool = True, breaks: np.ndarray | None = None) -> Words:
    """The words of ``part``, with A-Z lower-cased if ``lower``.

    ``breaks`` gives the ranges to report ``bounds`` for, when they are finer
    than the texts (lines, say).
    """
    edges = part.offsets if breaks is None else breaks
    data = LOWER[part.data] if lower else part.data
    solid = ~BLANK[data]
    size = len(data)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = part.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    begins[cuts] = solid[cuts]
    finish = solid.copy()
    finish[:-1] &= ~solid[1:]
    finish[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finish) + 1
    return Words(data, starts, ends, np.searchsorted(starts, edges))


def shingle_sets(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each text as sorted 64-bit hashes, and each text's range.

    A text with fewer than ``k`` words has its whole sequence as one shingle,
    a text without words has none.
    """
    each = found.hashes()
    n = np.diff(found.bounds)
    total = len(each)
    rolled = np.zeros(total, np.uint64)
    for j in range(min(k, total)):
        rolled[: total - j] += each[j:] * _PLACE_CODES[j]
    rolled = mix(rolled)
    sets = []
    for a, size in zip(found.bounds[:-1].tolist(), n.tolist(), strict=True):
        if size >= k:
            own = rolled[a : a + size - k + 1]
            own.sort()
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif size:
            with np.errstate(over="ignore"):
                sets.append(mix(np.array([(each[a : a + size] * _PLACE_CODES[k : k + size]).sum() + np.uint64(size)], np.uint64)))
        else:
            sets.append(rolled[:0])
    sizes = np.array([len(x) for x in sets], np.int64)
    return (np.concatenate(sets) if sets else rolled[:0]), np.concatenate([[0], np.cumsum(sizes)])
