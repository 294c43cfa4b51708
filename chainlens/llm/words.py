"""Words of whole Arrow string columns as numpy arrays.

The text operators read documents in Arrow batches. Here a slice of such a batch
becomes flat arrays (one entry per word, all documents in one array), so that
hashing, windows and counts run as vector operations instead of a Python loop
over words. A null text is read as an empty one.

Words are maximal runs of bytes of a class. All separators are ASCII, so a class
defined on bytes splits UTF-8 text exactly as one defined on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text handled at once. The arrays below take about 40 bytes per byte of text.
SLICE_BYTES = 2 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def bytes_except(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Everything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = bytes_except([0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = bytes_except([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                            *range(0x7B, 0x80)])
#: Everything but the line feed.
LINE = bytes_except([0x0A])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2^64."""
    base = 0xD1342543DE82EF95
    up, down = np.full(n, base, dtype=np.uint64), np.full(n, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) of a string column with at most max_bytes of text
    each; a longer text has a range of its own."""
    import pyarrow.compute as pc

    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    total, first = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and total + size > max_bytes:
            yield first, i
            total, first = 0, i
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def blank_separated(column: pa.Array, lower: bool = False) -> list[list[bytes]]:
    """The words between ASCII white space of each text, as UTF-8; ``lower`` maps A-Z
    to a-z. For operators that look words up by name."""
    texts = column.cast(pa.binary()).to_pylist()
    return [(t or b"").lower().split() if lower else (t or b"").split() for t in texts]


@dataclass
class Texts:
    """The bytes of some texts, end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        import pyarrow.compute as pc

        column = pc.fill_null(column.cast(pa.large_string()), "")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        n = len(column)
        if not n:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
        return cls(_LOWER[raw] if lower else raw, bounds - bounds[0])

    def words(self, byte_class: np.ndarray) -> Words:
        inside = byte_class[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """Byte ranges of the words of some texts; those of text i are the entries
    first[i] up to first[i + 1]."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes (or of those up to ``ends``); the same
        word has the same hash everywhere."""
        data, n = self.texts.data, len(self.texts.data)
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        up, down = _powers(1 << max(22, int(n).bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
        return mix((sums[self.ends if ends is None else ends] - sums[self.starts]) * down[self.starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive entries, len(hashes) - size + 1
    of them; runs that cross from one text into the next are for the caller to drop."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _PRIME
        out += hashes[k:k + n]
    return mix(out)
