"""Vectorised views of Arrow text columns: words, lines and n-gram hashes with numpy.

Texts are handled as UTF-8 bytes, many rows at a time. A word is a maximal run
of bytes other than space and the control characters from tab to carriage
return. Hashes are 64-bit and depend only on the bytes they cover, so they can
be compared between rows, tasks and tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows are handled together up to about this many bytes; a longer text is handled alone.
#: Hashes and places take many times the memory of the text at hand, and each worker keeps what it once needed.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of letters and digits; every byte outside ASCII counts as one.
LETTER = np.ones(256, bool)
LETTER[:128] = [chr(i).isalnum() for i in range(128)]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for k, base in enumerate((_BASE, _INVERSE)):
            grown = np.full(size, base, np.uint64)
            grown[0] = 1
            _powers[k] = np.cumprod(grown)
    return _powers[0][:n], _powers[1][:n]


class Prefix:
    """Hashes of any byte range of ``data`` in constant time per range."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` bytes, before its bits are spread with :func:`mix`."""
        n = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:n]) * self.down[:n]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, row bounds) for runs of rows; NULL counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[
        column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between consecutive bounds, 0 for an empty range."""
    total = np.zeros(len(flags) + 1, np.float64 if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def pieces(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of ``inside`` bytes, cut at row bounds, and where each row's runs begin."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    start = np.flatnonzero(inside & (before | cut[:n]))
    end = np.flatnonzero(inside & (after | cut[1:])) + 1
    return start, end, np.searchsorted(start, bounds)


def grams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` items within a row: (hash, first item, bounds of each row's runs)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    row_bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(row_bounds[-1]) + np.repeat(bounds[:-1] - row_bounds[:-1], counts)
    return mix(out[first]), first, row_bounds


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row number of each item between ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
